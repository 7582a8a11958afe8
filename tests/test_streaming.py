"""Streams stopped and restarted on the same checkpoint: nothing lost, nothing counted twice."""

import datetime as dt

from tests.helpers import table, ts
from vellum.operators import health
from vellum.session import new_run_dir
from vellum.streaming import jobs


def _append(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_login_activity_survives_restart_with_resent_and_late_rows(spark):
    src, out = new_run_dir(spark, "src"), new_run_dir(spark, "out")
    first = [(1, 2, 3, "Ann", "x", ts(2), None), (1, 2, 3, "Ann", "x", ts(2), None),
             (2, 2, 4, "ann ", "x", ts(3), None), (3, 2, 3, None, "x", ts(3), None),
             (4, 1, 3, "ann", "x", ts(3), None)]
    second = [(2, 2, 4, "ann ", "x", ts(3), None),  # re-sent copy of an earlier row
              (5, 2, 3, "ann", "x", ts(0), None),   # late: earlier event time
              (6, 2, 3, "bob", "x", None, None)]
    _append(table(spark, "settings_audit", first), src)
    r1 = {r.name_key: tuple(r)[1:] for r in jobs.login_activity_stream(spark, src, out).collect()}
    assert r1 == {"ann": (1, 1, ts(2), ts(3))}
    _append(table(spark, "settings_audit", second), src)
    r2 = {r.name_key: tuple(r)[1:] for r in jobs.login_activity_stream(spark, src, out).collect()}
    assert r2 == {"ann": (2, 1, ts(2), ts(3)), "bob": (1, 0, None, None)}
    r3 = {r.name_key: tuple(r)[1:] for r in jobs.login_activity_stream(spark, src, out).collect()}
    assert r3 == r2


def test_hourly_counts_fold_late_rows_into_their_hour(spark):
    src, out = new_run_dir(spark, "src"), new_run_dir(spark, "out")
    _append(table(spark, "settings_audit", [(1, 2, 3, "a", "x", ts(1, 0, 10), None),
                                            (2, 2, 4, "a", "x", ts(1, 0, 20), None)]), src)
    jobs.login_hourly_counts_stream(spark, src, out)
    _append(table(spark, "settings_audit", [(3, 2, 3, "a", "x", ts(1, 0, 50), None),
                                            (4, 2, 3, "a", "x", ts(0, 0, 5), None),
                                            (5, 2, 3, "a", "x", None, None)]), src)
    got = {r.hour_start: (r.logins, r.logouts)
           for r in jobs.login_hourly_counts_stream(spark, src, out).collect()}
    assert got == {ts(1): (2, 1), ts(0): (1, 0)}


def test_import_stream_updates_hours_that_late_documents_change(spark):
    src, out = new_run_dir(spark, "src"), new_run_dir(spark, "out")
    since = dt.datetime(2025, 1, 1)
    def doc(i, t):
        return (i, t, "svc", None, None, "pdf", 1, 10, None, None)
    _append(table(spark, "cabinet_docs", [doc(1, ts(1, 5)), doc(2, ts(1, 5, 30))]), src)
    jobs.import_throughput_stream(spark, src, out, since)
    _append(table(spark, "cabinet_docs", [doc(3, ts(1, 5, 59)), doc(4, None),
                                          doc(5, dt.datetime(2024, 6, 1))]), src)
    got = [tuple(r) for r in jobs.import_throughput_stream(spark, src, out, since).collect()]
    assert len(got) == 1 and got[0][2] == 3 and float(got[0][3]) == round(3 / 3600, 6)


def test_log_digest_stream_appends_exactly_once(spark):
    src, out = new_run_dir(spark, "src"), new_run_dir(spark, "out")
    t = dt.datetime(2025, 1, 1)
    _append(table(spark, "server_log", [(t, "s", "Server is listening on [ 'any' <ipv4> 1433].")]), src)
    jobs.log_digest_stream(spark, src, out)
    _append(table(spark, "server_log", [(t, "s", "Server is listening on [ 'any' <ipv4> 1433]."),
                                        (t, "s", "noise")]), src)
    (r,) = jobs.log_digest_stream(spark, src, out).collect()
    (r2,) = jobs.log_digest_stream(spark, src, out).collect()
    assert r.Info == r2.Info == "\r\n".join(["Server is listening on [ 'any' <ipv4> 1433]."] * 2)
    assert health.DIGEST_NOT_FOUND != r.Info


def test_out_of_order_new_ids_count_and_late_copies_do_not(spark):
    src, out = new_run_dir(spark, "src"), new_run_dir(spark, "out")
    _append(table(spark, "settings_audit", [(10, 2, 3, "ann", "x", ts(1), None),
                                            (20, 2, 3, "ann", "x", ts(2), None)]), src)
    jobs.login_activity_stream(spark, src, out)
    _append(table(spark, "settings_audit", [(30, 2, 4, "ann", "x", ts(3), None)]), src)
    jobs.login_activity_stream(spark, src, out)
    # An id below everything counted so far that was never seen, and a late copy of id 10.
    _append(table(spark, "settings_audit", [(5, 2, 3, "ann", "x", ts(0), None),
                                            (10, 2, 3, "ann", "x", ts(1), None)]), src)
    (r,) = jobs.login_activity_stream(spark, src, out).collect()
    assert (r.logins, r.logouts, r.last_login) == (3, 1, ts(2))


def test_id_store_compacts_and_stays_exact(spark):
    from vellum.sources.versioned import VersionedTable
    src, out = new_run_dir(spark, "src"), new_run_dir(spark, "out")
    for i in range(5):
        rows = [(10 * i + 1, 2, 3, "ann", "x", ts(i), None), (10 * i + 2, 2, 4, "ann", "x", ts(i), None)]
        if i:
            rows.append((10 * (i - 1) + 1, 2, 3, "ann", "x", ts(i - 1), None))  # re-sent copy
        _append(table(spark, "settings_audit", rows), src)
        (r,) = jobs.login_activity_stream(spark, src, out, merge_after=2).collect()
        assert (r.logins, r.logouts) == (i + 1, i + 1)
    result = VersionedTable(spark, f"{out}/result")
    meta = result.meta(result.newest())
    assert len(meta["id_parts"]) <= 3 and len(meta["result_parts"]) <= 3
