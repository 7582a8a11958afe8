"""XML-dependent identity jobs against the brute-force restatement, over sf0.01 and the odd tables."""

import os

import pandas as pd
import pytest

from tests import identity_rules as rules
from vellum.functions.xml import is_well_formed
from vellum.plans import audit_log, identity
from vellum.sources.tables import read_table


def _pdf(spark, root, name):
    df = read_table(spark, root, name).toPandas()
    return df.astype(object).where(df.notna(), None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _ts(v):
    if v is None:
        return None
    return v.to_pydatetime() if isinstance(v, pd.Timestamp) else v


def test_rename_history_and_aliases(spark, root):
    acc, audit = _pdf(spark, root, "accounts"), _pdf(spark, root, "settings_audit")
    got = {tuple(r) for r in identity.rename_history(spark, root).collect()}
    assert got == rules.rename_history(acc, audit) and got
    got = {tuple(r) for r in identity.user_aliases(spark, root).collect()}
    assert got == rules.user_aliases(acc, audit)


def test_user_activity(spark, root):
    acc, audit = _pdf(spark, root, "accounts"), _pdf(spark, root, "settings_audit")
    want = rules.user_activity(acc, audit)
    got = {r.uid: r for r in identity.user_activity(spark, root).collect()}
    assert set(got) == set(want)
    for uid, w in want.items():
        g = got[uid]
        assert (g.LastLogin_UTC, g.LastLogout_UTC, g.CreationDate_UTC) == (
            _ts(w["login"]), _ts(w["logout"]), _ts(w["created"]))
        assert (g.CreationMatchedObjectName, g.CreationInitiatedBy) == (w["cobj"], w["cinit"])


def test_rename_chains_and_components(spark, root):
    acc, audit = _pdf(spark, root, "accounts"), _pdf(spark, root, "settings_audit")
    got = {tuple(r) for r in identity.rename_chain_resolution(spark, root).collect()}
    assert got == rules.rename_chains(acc, audit)
    got = {tuple(r) for r in identity.alias_collision_components(spark, root).collect()}
    assert got == rules.components(rules.user_aliases(acc, audit))


def test_audit_ingest_keeps_distinct_well_formed_rows(spark, root):
    audit = _pdf(spark, root, "settings_audit")
    distinct = audit.drop_duplicates()
    ok = distinct[distinct.event_data.map(lambda d: d is None or is_well_formed(d))]
    res = audit_log.ingest_audit_log(spark, root, _new_dir(spark))
    assert res.clean.count() == len(ok)
    assert res.clean.count() + res.quarantine.count() == len(distinct)
    assert res.quarantine.filter("reason IS NULL").count() == 0
    (c,) = res.counts.collect()
    assert (c.input_rows, c.output_rows) == (len(audit), len(ok))
    days = {r.event_day for r in res.clean.select("event_day").distinct().collect()}
    want = {None if t is None else t.date() for t in ok.event_logged_date}
    assert days == want


def _new_dir(spark):
    from vellum.session import new_run_dir
    return new_run_dir(spark, "ingest-test")


def test_collisions_and_components_where_names_repeat(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    acc, audit = _pdf(spark, root, "accounts"), _pdf(spark, root, "settings_audit")
    aliases = rules.user_aliases(acc, audit)
    comps = rules.components(aliases)
    assert comps
    got = {tuple(r) for r in identity.alias_collision_components(spark, root).collect()}
    assert got == comps
    uids_by_key = {}
    for uid, m in aliases:
        if m is not None:
            uids_by_key.setdefault(rules.key(m), set()).add(uid)
    a = audit[(audit.object_type == 2) & audit.object_name.notna()]
    ids_by_key = a.groupby(a.object_name.map(rules.key)).audit_id.nunique().to_dict()
    want = {(k, len(u), tuple(sorted(u)), ids_by_key.get(k, 0))
            for k, u in uids_by_key.items() if len(u) >= 2}
    got = {(r.name_key, r.accounts, tuple(r.uid_list), r.audit_rows)
           for r in identity.alias_collisions(spark, root).collect()}
    assert got == want
