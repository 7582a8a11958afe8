"""Login analytics: approximate results against exact ones, held-out scoring, sessions."""

import math

import pandas as pd

from tests.helpers import table, ts
from vellum.operators import activity as ops
from vellum.plans import activity, throughput
from vellum.sources.tables import read_table


def _logins_pdf(spark, root):
    a = read_table(spark, root, "settings_audit").filter(
        "object_type = 2 AND event_type = 3 AND object_name IS NOT NULL").select(
        "audit_id", "object_name", "event_logged_date").toPandas()
    a["name_key"] = a.object_name.str.rstrip(" ").str.lower()
    return a.drop_duplicates("audit_id")


def test_daily_active_users_within_tolerance(spark, sf001):
    a = _logins_pdf(spark, sf001).dropna(subset=["event_logged_date"])
    exact = a.groupby(a.event_logged_date.dt.date).name_key.nunique()
    got = {r.event_day: r.approx_users for r in activity.approx_daily_active_users(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    errs = [abs(got[d] - v) / v for d, v in exact.items()]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_heavy_hitters_bounds(spark, sf001):
    a = _logins_pdf(spark, sf001)
    counts = a.groupby("name_key").audit_id.nunique()
    n = counts.sum()
    got = {r.name_key: r.approx_logins for r in activity.approx_top_login_names(spark, sf001).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.008 * n:
            assert k not in got
    for k, v in got.items():
        assert abs(v - counts[k]) <= 0.001 * n
    top = activity.top_login_names(spark, sf001).collect()
    assert top[0].name_key == "svc_capture" and [r.rank for r in top] == list(range(1, 21))


def test_doc_size_quantile_ranks(spark, sf001):
    d = read_table(spark, sf001, "cabinet_docs").select("doc_type", "dwdocsize").toPandas()
    got = {r.doc_type: r for r in throughput.approx_doc_size_quantiles(spark, sf001).collect()}
    for key, grp in d.groupby(d.doc_type.fillna("<none>")):
        r = got[None if key == "<none>" else key]
        s = sorted(grp.dwdocsize)
        n = len(s)
        assert r.documents == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_sessions_pair_logins_with_the_closing_logout(spark):
    audit = table(spark, "settings_audit", [
        (1, 2, 3, "ann", "a", ts(0), None), (2, 2, 4, "ANN ", "a", ts(0, 1), None),
        (3, 2, 3, "ann", "a", ts(0, 3), None), (4, 2, 3, "ann", "a", ts(0, 4), None),
        (5, 2, 4, "ann", "a", ts(1, 2), None), (5, 2, 4, "ann", "a", ts(1, 2), None),
        (6, 2, 3, "bob", "a", None, None), (7, 2, 3, "bob", "a", ts(2), None)])
    got = {r.login_audit_id: (r.logout_at, r.duration_seconds)
           for r in ops.login_sessions(audit).collect()}
    assert got == {1: (ts(0, 1), 3600), 3: (None, None), 4: (ts(1, 2), 79200), 7: (None, None)}


def test_rollup_levels(spark):
    audit = table(spark, "settings_audit", [
        (1, 2, 3, "a", "x", ts(0), None), (1, 2, 3, "a", "x", ts(0), None),
        (2, 2, 4, "a", "x", ts(0), None), (3, 1, 3, "a", "x", None, None)])
    got = sorted((r.level, str(r.event_day), r.object_type, r.event_type, r.events)
                 for r in ops.audit_event_rollup(audit).collect())
    assert ("all", "None", None, None, 3) in got
    assert ("day", "None", None, None, 1) in got and ("detail", "None", 1, 3, 1) in got
    assert ("day", str(ts(0).date()), None, None, 2) in got


def test_hour_anomalies_flag_rare_hours(spark):
    rows = [(i, 2, 3, "ann", "x", ts(i, 0) .replace(hour=9), None) for i in range(40)]
    rows.append((100, 2, 3, "ann", "x", ts(3).replace(hour=3), None))
    got = ops.login_hour_anomalies(table(spark, "settings_audit", rows)).collect()
    assert [(r.login_audit_id, r.login_hour) for r in got] == [(100, 3)]


def test_hour_anomalies_judge_names_with_few_logins(spark):
    rows = [(i, 2, 3, f"n{i % 50}", "x", ts(1 + i % 20).replace(hour=9), None) for i in range(500)]
    rows += [(1000 + i, 2, 3, "bob", "x", ts(1 + i).replace(hour=9), None) for i in range(4)]
    rows.append((2000, 2, 3, "bob", "x", ts(9).replace(hour=3), None))
    got = ops.login_hour_anomalies(table(spark, "settings_audit", rows)).collect()
    assert [(r.name_key, r.login_audit_id, r.user_logins) for r in got] == [("bob", 2000, 5)]


def test_inactive_scoring_is_held_out_accurate_and_repeatable(spark, sf001):
    s1 = activity.inactive_account_scoring(spark, sf001)
    acc = read_table(spark, sf001, "accounts").select("uid", "active")
    pdf = s1.join(acc, "uid").toPandas()
    assert len(pdf) == acc.count() and pdf.inactive_score.between(0, 1).all()
    lab = pdf[pdf.active.notna()]
    y = lab.active == 0
    r = lab.inactive_score.rank()
    auc = (r[y].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (~y).sum())
    assert auc >= 0.75
    s2 = activity.inactive_account_scoring(spark, sf001).toPandas()
    m = pdf.merge(s2, on="uid")
    assert (m.inactive_score_x == m.inactive_score_y).all()


def test_forecast_covers_the_horizon(spark, sf001):
    f = throughput.import_volume_forecast(spark, sf001).toPandas()
    assert len(f) == 7 * 24 and (f.forecast_files >= 0).all()
    assert f.forecast_hour.is_monotonic_increasing
    assert pd.Series(f.forecast_hour).diff().dropna().eq(pd.Timedelta(hours=1)).all()


def test_forecast_counts_old_imports_less_but_never_drops_them(spark):
    import datetime as dt
    from vellum.operators.throughput import import_volume_forecast
    last = dt.datetime(2024, 5, 6, 10)  # a Monday; the other import is 20 weeks and an hour older
    docs = spark.createDataFrame([(last,)] * 4 + [(last - dt.timedelta(weeks=20, hours=1),)] * 32,
                                 "dwstoredatetime timestamp_ntz")
    f = {r.forecast_hour: r for r in import_volume_forecast(docs).collect()}
    week = dt.timedelta(weeks=1)
    # 32 imports after five half-lives weigh like one: the last week's 4 are shared 4 to 1.
    assert f[last + week].forecast_files == 3.2
    assert f[last + week - dt.timedelta(hours=1)].forecast_files == 0.8
    assert f[last + week].history_weeks == 21


def test_forecast_beats_a_flat_mean_on_a_held_out_week(spark, data_dir):
    import datetime as dt
    import os
    from vellum.operators.throughput import hourly_imports, import_volume_forecast
    docs = read_table(spark, os.path.join(data_dir, "sf0.1"), "cabinet_docs")
    hourly = hourly_imports(docs).toPandas().set_index("hour_start").files
    cut = hourly.index.max() - dt.timedelta(days=7)
    f = import_volume_forecast(docs, as_of=cut.to_pydatetime()).toPandas().set_index("forecast_hour")
    actual = hourly.reindex(f.index, fill_value=0)
    past = hourly[(hourly.index <= cut) & (hourly.index > cut - dt.timedelta(weeks=8))]
    flat = past.sum() / (8 * 7 * 24)
    mae_model = (f.forecast_files - actual).abs().mean()
    mae_flat = (flat - actual).abs().mean()
    assert mae_model < mae_flat


def test_hour_anomalies_match_brute_force(spark, sf001):
    a = read_table(spark, sf001, "settings_audit").filter(
        "object_type = 2 AND event_type = 3 AND object_name IS NOT NULL "
        "AND event_logged_date IS NOT NULL").toPandas().drop_duplicates("audit_id")
    a["name_key"] = a.object_name.str.rstrip(" ").str.lower()
    a["hour"] = a.event_logged_date.dt.hour
    want = set()
    overall = a.hour.value_counts()
    for k, g in a.groupby("name_key"):
        n = len(g)
        counts = g.hour.value_counts()
        for r in g.itertuples():
            near = sum(counts.get((r.hour + d) % 24, 0) for d in (-1, 0, 1))
            usual = sum(overall.get((r.hour + d) % 24, 0) for d in (-1, 0, 1)) / len(a)
            if (near - 1 + 5 * usual) / (n - 1 + 5) < 0.03:
                want.add((k, r.audit_id))
    got = {(r.name_key, r.login_audit_id)
           for r in ops.login_hour_anomalies(read_table(spark, sf001, "settings_audit")).collect()}
    assert got == want and got
