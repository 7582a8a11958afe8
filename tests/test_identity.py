"""Identity audit on hand-made rows, including odd ones (NULLs, repeats, bad XML)."""

import datetime as dt


from tests.helpers import rename_xml, table, ts
from vellum.operators import identity as ops
from vellum.operators import linkage


def _accounts(spark, rows):
    return table(spark, "accounts", rows)


def _audit(spark, rows):
    return table(spark, "settings_audit", rows)


def acct(uid, name, short=None, email=None, active=1, pw=None):
    return (uid, short or f"u{uid}", name, email, active, pw)


def ev(aid, otype, etype, name, when, data=None, by="admin"):
    return (aid, otype, etype, name, by, when, data)


def test_rename_history_one_hop_only(spark):
    acc = _accounts(spark, [acct(1, "C")])
    audit = _audit(spark, [ev(1, 2, 1, "a", ts(0), rename_xml("a", "b")),
                           ev(2, 2, 1, "b", ts(1), rename_xml("b", "C ")),
                           ev(2, 2, 1, "b", ts(1), rename_xml("b", "C "))])  # repeated row
    got = {tuple(r) for r in ops.rename_history(acc, audit).collect()}
    assert got == {(1, "b")}


def test_rename_history_skips_nodes_without_new_value_and_bad_xml(spark):
    acc = _accounts(spark, [acct(1, "Ada"), acct(2, None)])
    two_nodes = ('<AuditEntries><AuditEntryValue name="UsernameAudit.Property" oldValue="q"/>'
                 '<AuditEntryValue name="UsernameAudit.Property" oldValue="x" newValue="ADA"/>'
                 '</AuditEntries>')
    audit = _audit(spark, [
        ev(1, 2, 1, "Ada", ts(0), two_nodes),
        ev(2, 2, 1, "Ada", ts(0), '<AuditEntries><AuditEntryValue name="Username'),  # truncated
        ev(3, 2, 1, "Ada", ts(0), rename_xml("y &amp; z", "ada", ns=True, decl=True)),
        ev(4, 1, 1, "Ada", ts(0), rename_xml("other type", "Ada")),
        ev(5, 2, 1, "Ada", ts(0), None),
    ])
    got = sorted(tuple(r) for r in ops.rename_history(acc, audit).collect())
    assert got == [(1, "x"), (1, "y & z")]


def test_user_aliases_collapse_by_key_and_keep_null(spark):
    acc = _accounts(spark, [acct(1, "Ann Lee ", short="ann lee", email="ANN LEE"),
                            acct(2, None, short="bob", email=None)])
    renames = spark.createDataFrame([(1, "Old Ann")], "uid bigint, OldUserName string")
    got = sorted(ops.user_aliases(acc, renames).collect(), key=lambda r: (r.uid, r.MatchName or ""))
    assert [(r.uid, r.MatchName) for r in got] == [
        (1, "ANN LEE"), (1, "Old Ann"), (2, None), (2, "bob")]


def test_user_activity_independent_minima_and_shared_names(spark):
    acc = _accounts(spark, [acct(1, "Ada", short="ada1"), acct(2, "Ada", short="ada2")])
    audit = _audit(spark, [
        ev(1, 2, 0, "zed", ts(0), by="zed"),
        ev(2, 2, 0, "ada", ts(1), by="amy"),
        ev(3, 2, 0, "ada1", ts(0), by="zed"),
        ev(4, 2, 3, "ADA ", ts(5)),
        ev(5, 2, 4, "ada2", ts(6)),
        ev(6, 2, 3, None, ts(9)),
        ev(7, 3, 3, "ada", ts(9)),
    ])
    aliases = ops.user_aliases(acc, ops.rename_history(acc, audit))
    got = {r.uid: r for r in ops.user_activity(aliases, audit).collect()}
    assert got[1].CreationDate_UTC == ts(0) and got[1].CreationInitiatedBy == "amy"
    assert got[1].CreationMatchedObjectName == "ada"
    assert got[1].LastLogin_UTC == ts(5) and got[1].LastLogout_UTC is None
    assert got[2].LastLogin_UTC == ts(5) and got[2].LastLogout_UTC == ts(6)
    assert got[2].CreationDate_UTC == ts(1)


def _access(spark):
    acc = _accounts(spark, [acct(1, "A"), acct(2, "B", active=None), acct(3, "C")])
    roles = table(spark, "access_roles", [(0, "Administrator", 1), (1, "Designer", 1),
                                          (2, "administrator ", 1), (3, "Off", 0),
                                          (4, None, 1), (5, "Via", 1)])
    groups = table(spark, "access_groups", [(10, "Ops", 1), (11, "Ops", 1), (12, "Dead", 0),
                                            (13, None, 1)])
    ur = table(spark, "account_roles", [(1, 2), (1, 2), (1, 3), (2, 1), (99, 0), (3, 77)])
    ug = table(spark, "account_groups", [(1, 10), (1, 11), (1, 11), (2, 12), (3, 13), (99, 10)])
    gr = table(spark, "group_roles", [(10, 5), (12, 0), (13, 4)])
    return acc, roles, ur, groups, ug, gr


def test_effective_roles_and_summaries(spark):
    acc, roles, ur, groups, ug, gr = _access(spark)
    eff = ops.effective_roles(acc, roles, ur, groups, ug, gr)
    assert sorted(tuple(r) for r in eff.collect()) == [
        (1, "Via"), (1, "administrator "), (2, "Designer")]
    rs = {r.uid: r for r in ops.role_summary(eff).collect()}
    assert rs[1].AllRoles == "Via; administrator " and rs[1].IsAdministrator == 1
    assert rs[2].IsDesigner == 1 and rs[2].IsAdministrator == 0
    gs = {r.uid: r.AllGroups for r in ops.group_summary(acc, ug, groups).collect()}
    assert gs == {1: "Ops; Ops", 3: None}
    cls = {r.uid: r for r in ops.classify_accounts(acc, ops.role_summary(eff)).collect()}
    assert cls[1].AccountType == "Admin" and cls[1].UserStatus == "Active"
    assert cls[2].AccountType == "Designer" and cls[2].UserStatus == "Inactive"
    assert cls[3].AccountType == "User" and cls[3].IsAdministrator == 0


def test_user_audit_report_for_an_account_with_nothing(spark):
    acc = _accounts(spark, [acct(7, None, active=None, pw=dt.datetime(2024, 5, 1))])
    empty = table(spark, "settings_audit", [])
    roles = table(spark, "access_roles", [])
    groups = table(spark, "access_groups", [])
    e = ops.effective_roles(acc, roles, table(spark, "account_roles", []), groups,
                            table(spark, "account_groups", []), table(spark, "group_roles", []))
    rep = ops.user_audit_report(acc, ops.account_activity(acc, empty), ops.role_summary(e),
                                ops.group_summary(acc, table(spark, "account_groups", []), groups))
    (r,) = rep.collect()
    assert len(rep.columns) == 20
    assert (r.UserStatus, r.AccountType, r.IsAdministrator, r.IsDesigner) == (
        "Inactive", "User", 0, 0)
    assert r.AllGroups is None and r.AllRoles is None
    assert r.CreationDateSource == "No Create Event Found"
    assert r.LastPasswordSet == dt.datetime(2024, 5, 1)


def test_report_shifts_by_five_hours_and_sorts_null_names_first(spark):
    acc = _accounts(spark, [acct(1, "Zed", short="z"), acct(2, None, short="n"),
                            acct(3, "Amy", short="a")])
    audit = _audit(spark, [ev(1, 2, 3, "z", dt.datetime(2025, 1, 10, 2, 0))])
    e = ops.effective_roles(acc, table(spark, "access_roles", []), table(spark, "account_roles", []),
                            table(spark, "access_groups", []), table(spark, "account_groups", []),
                            table(spark, "group_roles", []))
    rep = ops.user_audit_report(acc, ops.account_activity(acc, audit), ops.role_summary(e),
                                ops.group_summary(acc, table(spark, "account_groups", []),
                                                  table(spark, "access_groups", []))).collect()
    assert [r.uid for r in rep] == [2, 3, 1]
    assert rep[2].LastLogin_CDT == dt.datetime(2025, 1, 9, 21, 0)


def test_dormant_and_password_age_use_latest_audit_time(spark):
    acc = _accounts(spark, [acct(1, "A", short="a", pw=dt.datetime(2025, 3, 1, 12)),
                            acct(2, "B", short="b"), acct(3, "C", short="c", active=0)])
    audit = _audit(spark, [ev(1, 2, 3, "a", dt.datetime(2025, 1, 1)),
                           ev(2, 2, 3, "b", dt.datetime(2025, 3, 20)),
                           ev(3, 1, 5, None, dt.datetime(2025, 4, 1, 6))])
    e = ops.effective_roles(acc, table(spark, "access_roles", []), table(spark, "account_roles", []),
                            table(spark, "access_groups", []), table(spark, "account_groups", []),
                            table(spark, "group_roles", []))
    cls = ops.classify_accounts(acc, ops.role_summary(e))
    d = {r.uid: r for r in ops.dormant_accounts(acc, ops.account_activity(acc, audit), cls,
                                                  audit).collect()}
    assert set(d) == {1} and d[1].days_since_login == 90
    p = {r.uid: r.password_age_days for r in ops.password_age_report(acc, cls, audit).collect()}
    assert p == {1: 30, 2: None, 3: None}  # 30 days 18 hours, floored


def test_orphans_and_counts(spark):
    acc, roles, ur, groups, ug, gr = _access(spark)
    o = sorted(tuple(r) for r in ops.orphan_memberships(acc, roles, groups, ur, ug, gr).collect())
    assert ("account_roles", 99, 0, "from", 1) in o and ("account_roles", 3, 77, "to", 1) in o
    g = {r.gid: (r.members, r.active_members)
         for r in ops.group_member_counts(acc, groups, ug).collect()}
    assert g[11] == (1, 1) and g[12] == (1, 0) and g[10] == (1, 1)


def test_rename_chains_follow_all_hops_and_stop_on_cycles(spark):
    acc = _accounts(spark, [acct(1, "d"), acct(2, "x")])
    audit = _audit(spark, [ev(1, 2, 1, "a", ts(0), rename_xml("a", "b")),
                           ev(2, 2, 1, "b", ts(1), rename_xml("B", "c")),
                           ev(3, 2, 1, "c", ts(2), rename_xml("c", "d")),
                           ev(4, 2, 1, "x", ts(3), rename_xml("y", "x")),
                           ev(5, 2, 1, "y", ts(4), rename_xml("x", "y"))])
    got = sorted(tuple(r) for r in linkage.rename_chain_resolution(acc, audit).collect())
    assert got == [(1, "B", 2), (1, "a", 3), (1, "c", 1), (2, "y", 1)]


def test_collision_components_are_transitive(spark):
    aliases = spark.createDataFrame(
        [(1, "p"), (2, "P "), (2, "q"), (3, "q"), (4, "r"), (5, None), (6, None)],
        "uid bigint, MatchName string")
    got = sorted(tuple(r) for r in linkage.alias_collision_components(aliases).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_alias_collisions_count_audit_rows(spark):
    aliases = spark.createDataFrame([(1, "p"), (2, "P "), (3, "q")],
                                    "uid bigint, MatchName string")
    audit = _audit(spark, [ev(1, 2, 3, "p", ts(0)), ev(1, 2, 3, "p", ts(0)),
                           ev(2, 2, 4, "P", ts(1)), ev(3, 1, 4, "p", ts(1))])
    (r,) = ops.alias_collisions(aliases, audit).collect()
    assert (r.name_key, r.accounts, list(r.uid_list), r.audit_rows) == ("p", 2, [1, 2], 2)


def test_report_plan_has_no_python_udf_or_nested_loop(spark, sf0001):
    from vellum.plans import identity
    plan = identity.user_audit_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    # The only Python step is the XML guard on user-change rows.
    assert plan.count("ArrowEvalPython") <= 1


def test_documents_with_content_outside_the_root_are_rejected_safely(spark):
    # Made-up documents: each has something other than white space outside the root
    # (an external DTD the JVM parser would try to fetch, a byte-order mark character,
    # a comment, a processing instruction) or is a plain valid one for contrast.
    node = ('<AuditEntryValue name="UsernameAudit.Property" oldValue="{}" '
            'newValue="Ada"/>')
    docs = ['<!DOCTYPE A SYSTEM "http://example.invalid/a.dtd"><A>' + node.format("d") + "</A>",
            "﻿<A>" + node.format("b") + "</A>",
            "<!-- c --><A>" + node.format("c") + "</A>",
            "<A>" + node.format("p") + "</A><?pi x?>",
            '<?xml version="1.0"?>\n<A>' + node.format("ok") + "</A>\n"]
    acc = _accounts(spark, [acct(1, "Ada")])
    audit = _audit(spark, [ev(i, 2, 1, "Ada", ts(i), d) for i, d in enumerate(docs)])
    assert [tuple(r) for r in ops.rename_history(acc, audit).collect()] == [(1, "ok")]


def test_property_changes_keep_missing_and_empty_values_apart(spark):
    doc = ('<A xmlns:p="urn:p"><AuditEntryValue name="n" oldValue="" newValue=" B &amp; c "/>'
           '<B><p:AuditEntryValue newValue="x"/></B><AuditEntryValue newValue="x"/></A>')
    rows = [(1, 5, 9, "o", "u", ts(0), doc), (1, 5, 9, "o", "u", ts(0), doc),
            (2, 5, 9, "o", "u", None, "<A>"), (3, 5, 9, "o", "u", None, None)]
    got = [tuple(r) for r in ops.audit_property_changes(
        table(spark, "settings_audit", rows)).orderBy("entry_no").collect()]
    about = (5, 9, "o", "u", ts(0))
    assert got == [(1, 1, *about, "n", "", " B & c "), (1, 2, *about, None, None, "x"),
                   (1, 3, *about, None, None, "x")]


def test_access_changes_ignore_spelling_and_swap_with_the_states(spark):
    schema = "uid bigint, RoleName string"
    old = spark.createDataFrame([(1, "Admin"), (1, "Reader"), (2, "Reader")], schema)
    new = spark.createDataFrame([(1, "ADMIN "), (2, "Reader"), (2, "Editor")], schema)
    assert {tuple(r) for r in ops.access_changes(old, new).collect()} == {
        (1, "Reader", "lost"), (2, "Editor", "gained")}
    assert {tuple(r) for r in ops.access_changes(new, old).collect()} == {
        (1, "Reader", "gained"), (2, "Editor", "lost")}


def test_unusual_documents_never_stop_a_rename_search(spark):
    entry = '<AuditEntryValue name="UsernameAudit.Property" oldValue="{}" newValue="Ada"/>'
    many = " ".join(f'a{i}="1"' for i in range(10_001))
    docs = ['<?xml version="1.5"?><A>' + entry.format("x") + "</A>",
            f"<A {many}>" + entry.format("y") + "</A>"]
    audit = table(spark, "settings_audit",
                  [(i, 2, 1, "Ada", "u", ts(0), d) for i, d in enumerate(docs)])
    assert {r.old for r in ops.rename_entries(audit).collect()} == {"x", "y"}
