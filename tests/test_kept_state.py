"""Archives and stores that outlive a run: the audit archive and the originals of configs."""

import datetime as dt
import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, table
from vellum.operators import identity as identity_ops
from vellum.plans import audit_log, configs, health, identity
from vellum.session import new_run_dir
from vellum.sources.snapshot import latest_snapshot, read_snapshot
from vellum.sources.tables import load_tables, read_table
from vellum.sources.versioned import VersionedTable


def test_archive_and_table_together_hold_everything(spark, sf0001):
    archive, out = new_run_dir(spark, "archive"), new_run_dir(spark, "kept")
    audit, accounts = (read_table(spark, sf0001, t) for t in ("settings_audit", "accounts"))
    split = dt.datetime(2025, 2, 1)
    audit_log.archive_old_events(spark, audit, split, archive, out)
    kept = read_snapshot(spark, latest_snapshot(spark, out))["settings_audit"]
    # Once more with the old table, as after a stop, then on with the new one.
    audit_log.archive_old_events(spark, audit, split, archive, new_run_dir(spark, "again"))
    later = new_run_dir(spark, "later")
    report = audit_log.archive_old_events(spark, kept, dt.datetime(2025, 3, 1), archive, later).collect()
    assert all(r.rows_before == r.archived + r.copies_dropped + r.rows_kept for r in report)
    rest = read_snapshot(spark, latest_snapshot(spark, later))["settings_audit"]
    archived = VersionedTable(spark, archive).latest()[2]
    old = audit.filter(F.col("event_logged_date") < F.lit("2025-03-01").cast("timestamp_ntz"))
    assert sorted(r.audit_id for r in archived.select("audit_id").collect()) == sorted(
        {r.audit_id for r in old.select("audit_id").collect()})
    assert archived.count() + old.count() - old.select("audit_id").distinct().count() + rest.count() == audit.count()
    both = archived.drop("event_month").unionByName(rest)
    before, after = (Counter(identity_ops.account_activity(accounts, a).collect()) for a in (audit, both))
    assert before == after


def test_equal_originals_are_stored_once_and_given_back(spark, sf0001):
    store = new_run_dir(spark, "store")
    rows = configs.config_backup_store(spark, sf0001, store).collect()
    want = {(r.host, r.Path): bytes(r.new_content) for r in configs.config_rollback_run(spark, sf0001).collect()}
    digests = Counter(hashlib.sha256(c).hexdigest() for c in want.values())
    assert {r.content_sha256: r.configs for r in rows} == digests
    hosts = {(hashlib.sha256(c).hexdigest(), h) for (h, _), c in want.items()}
    assert {r.content_sha256: r.hosts for r in rows} == Counter(d for d, _ in hosts)
    back = {(r.host, r.Path): bytes(r.content) for r in configs.stored_originals(spark, store).collect()}
    assert back == want
    # All configs change and one host is new: what is stored stays, only the new host is added.
    files = read_table(spark, sf0001, "host_files")
    changed = files.withColumn("content", F.lit(b"changed"))
    added = changed.filter(F.col("host") == min(want)[0]).withColumn("host", F.lit("new-host"))
    configs.keep_originals(spark, changed.unionByName(added), store, new_run_dir(spark, "staging"))
    now = {(r.host, r.Path): bytes(r.content) for r in configs.stored_originals(spark, store).collect()}
    assert {k: v for k, v in now.items() if k[0] != "new-host"} == want
    assert {v for k, v in now.items() if k[0] == "new-host"} == {b"changed"}


def test_changes_by_non_admins_equal_a_plain_restatement(spark, sf001):
    t = load_tables(spark, sf001)

    def key(name):
        return None if name is None else name.rstrip(" ").lower()

    classes = {r.uid: r for r in identity.classify_accounts(spark, sf001).collect()}
    uids, names = {}, {}
    for r in t.accounts.collect():
        uids.setdefault(key(r.shortname), []).append(r.uid)
    for r in identity.user_aliases(spark, sf001).collect():
        names.setdefault(r.uid, set()).add(key(r.MatchName))
    want, seen = {}, set()
    for r in t.settings_audit.collect():
        if r.object_type != 2 or r.event_type not in (0, 1, 2) or r.audit_id in seen:
            continue
        seen.add(r.audit_id)
        actor, own = key(r.user_initiated), uids.get(key(r.user_initiated), [])
        active = [classes[u] for u in own if classes[u].UserStatus == "Active"]
        if any(c.IsAdministrator for c in active) or (r.object_name is not None and any(
                key(r.object_name) in names.get(u, ()) for u in own)):
            continue
        status = "Missing" if not own else "NotAdministrator" if active else "Inactive"
        row = want.setdefault(actor, [status, 0, 0, 0, None])
        row[1 + r.event_type] += 1
        row[4] = max(filter(None, (row[4], r.event_logged_date)), default=None)
    got = {r.actor_key: list(r)[1:] for r in identity.user_changes_by_non_admins(spark, sf001).collect()}
    assert got == want and len(want) > 1


def test_backup_gaps(spark):
    def log(*rows):
        return table(spark, "server_log", [(T0 + dt.timedelta(seconds=s), "Backup", x) for s, x in rows])

    def line(name):
        return f"Log was BACKED up. Database: {name}, creation date(time): made up"

    day = 86_400
    rows = log((0, line(" Sales ")), (0, line("sales")), (100, line("SALES")), (100 + 3 * day, line("sales")),
               (100 + 6 * day, line("sales")), (5, line("a")), (7 * day, None), (9, "Log was backed up. Database: no comma"))
    got = {r[0]: tuple(r)[1:] for r in health.ops.database_backup_gaps(rows).collect()}
    at = [T0 + dt.timedelta(seconds=s) for s in (0, 100, 100 + 6 * day, 5)]
    assert got == {"sales": (4, at[0], at[2], 3 * day, at[1]), "a": (1, at[3], at[3], 7 * day - 5, at[3])}


@pytest.mark.parametrize("content", [b"PAR1 made up, no footer PAR1", b""])
def test_a_damaged_log_file_is_reported(spark, sf0001, content):
    root = new_run_dir(spark, "damaged")
    for name in ("task_queue", "system_settings", "org_versions", "organizations", "system_users"):
        os.makedirs(root, exist_ok=True)
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), f"{root}/{name}.parquet")
    os.makedirs(f"{root}/server_log.parquet")
    with open(f"{root}/server_log.parquet/part-0.parquet", "wb") as f:
        f.write(content)
    (digest,) = health.log_digest(spark, root).collect()
    sheet = health.health_report(spark, root).collect()
    if content:
        assert digest.Info.startswith("Unable to read SQL Server listening information. Error: ")
    assert any(digest.Info.splitlines()[0][:60] in str(r) for r in sheet)
