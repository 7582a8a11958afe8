"""Backups kept across runs, rollbacks, purges of tables found on storage, and loading counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import table, ts
from vellum.operators import configs as config_ops
from vellum.plans import audit_log, catalog, changes, configs
from vellum.session import new_run_dir
from vellum.sources.snapshot import latest_snapshot, read_snapshot
from vellum.sources.tables import read_table

FOLDER = "C:\\Program Files\\Paperloom\\Web\\"
# Made-up configuration text for the test.
CONFIG = b"<c><dataSettings CommandTimeout='1'><dataProviders/></dataSettings></c>"


def _files(spark, root, rows):
    t = dt.datetime(2025, 1, 1)
    table(spark, "host_files", [(h, p, len(c), t, c) for h, p, c in rows]).write.parquet(
        f"{root}/host_files.parquet")


def _config(name, content=CONFIG, backup=None):
    dll = f"{FOLDER}{name}\\Paperloom.DAL.dll"
    rows = [("h", dll, b"MZ"), ("h", dll + ".config", content)]
    return rows + ([("h", dll + ".CONFIG.bak", backup)] if backup is not None else [])


def test_backups_are_taken_once_and_keep_the_first_bytes(spark):
    root, later, store = (new_run_dir(spark, "t") for _ in range(3))
    _files(spark, root, _config("a") + _config("b", backup=b"old"))
    first = {r.Path.split("\\")[-2]: (r.BackupCreated, r.backup_content)
             for r in configs.backup_once(spark, root, store).collect()}
    assert first == {"a": (True, CONFIG), "b": (False, None)}
    _files(spark, later, _config("a", b"<changed/>") + _config("b", backup=b"old") + _config("c"))
    for run in (configs.dal_timeout_patch_run, configs.provider_checkversion_run):
        flags = {r.Path.split("\\")[-2]: r.BackupCreated
                 for r in run(spark, later, store=store).collect()}
        assert flags == {"a": False, "b": False, "c": run is configs.dal_timeout_patch_run}


def test_rollback_restores_backup_bytes_and_then_nothing(spark):
    root, out, after = (new_run_dir(spark, "t") for _ in range(3))
    mark = b"\xff\xfe\x00"
    _files(spark, root, _config("none") + _config("same", b"x", b"x") + _config("old", b"x", mark)
           + _config("blank", b"x", b"") + _config("old", b"x", mark))
    rows = configs.config_rollback_run(spark, root, out).collect()
    got = {r.Path.split("\\")[-2]: (r.status, bytes(r.new_content)) for r in rows}
    assert len(rows) == 4 and got == {
        "none": ("NoBackup", CONFIG), "same": ("AlreadyOriginal", b"x"),
        "old": ("Restored", mark), "blank": ("Restored", b"")}
    assert spark.read.parquet(f"{out}/files").count() == 2
    _files(spark, after, _config("old", mark, mark) + _config("blank", b"", b""))
    assert {r.status for r in configs.config_rollback_run(spark, after).collect()} == {"AlreadyOriginal"}


def test_summary_counts_each_status_and_reports_zero_errors(spark):
    log = spark.createDataFrame(
        [("Patched", "Skipped_NoBOM"), ("Patched", "Converted_ToUtf8NoBOM"), ("Error", "Error")],
        "PatchStatus string, EncodingStatus string")
    got = {tuple(r) for r in config_ops.patch_summary(
        {"a": log, "b": log.filter("PatchStatus = 'none'")}).collect()}
    assert got == {("a", "PatchStatus", "Patched", 2), ("a", "PatchStatus", "Error", 1),
                   ("a", "EncodingStatus", "Skipped_NoBOM", 1), ("a", "EncodingStatus", "Error", 1),
                   ("a", "EncodingStatus", "Converted_ToUtf8NoBOM", 1),
                   ("a", "AnyError", "Error", 1), ("b", "AnyError", "Error", 0)}


@pytest.fixture()
def directory(spark):
    """Accounts 1 (active), 2 (inactive) and 3 (unknown), and a table no list names."""
    root = new_run_dir(spark, "directory")
    table(spark, "accounts", [(1, "a", None, None, 1, None), (2, "b", None, None, 0, None),
                              (3, "c", None, None, None, None)]).write.parquet(f"{root}/accounts.parquet")
    spark.createDataFrame([(2, "x"), (2, "x"), (None, "y"), (1, "z")], "UID int, note string"
                          ).write.parquet(f"{root}/added_later.parquet")
    spark.createDataFrame([("2",)], "uid string").write.parquet(f"{root}/text_ids.parquet")
    return root


def test_purge_covers_tables_found_on_storage(spark, directory):
    out = new_run_dir(spark, "purged")
    got = {tuple(r) for r in changes.purge_inactive_accounts(spark, directory, out).collect()}
    assert got == {("accounts", 3, 1, 2), ("added_later", 4, 2, 2)}
    state = read_snapshot(spark, latest_snapshot(spark, out))
    assert {tuple(r) for r in state["added_later"].collect()} == {(None, "y"), (1, "z")}
    again = new_run_dir(spark, "again")
    for name, df in state.items():
        df.write.parquet(f"{again}/{name}.parquet")
    assert {r.rows_removed for r in changes.purge_inactive_accounts(spark, again).collect()} == {0}
    assert {tuple(r)[2:] for r in catalog.uid_search(spark, directory, 2).collect()} == {
        ("accounts", 1), ("added_later", 2)}


def test_validation_reports_files_that_disagree_and_counts_repeats(spark, directory):
    roles = f"{directory}/account_roles.parquet"
    table(spark, "account_roles", [(1, 1), (1, 1), (1, 1), (None, 2), (2, 2), (2, 2)]).write.parquet(roles)
    bad = f"{directory}/account_groups.parquet"
    table(spark, "account_groups", [(1, 1)]).write.parquet(bad)
    spark.createDataFrame([("one", 1)], "uid string, gid bigint").write.mode("append").parquet(bad)
    got = {r.table_name: tuple(r)[1:] for r in catalog.ingest_validation_report(
        spark, directory, ["account_roles", "account_groups", "org_versions"]).collect()}
    assert got == {"account_roles": (6, 3, 1, True), "account_groups": (0, 0, 0, False),
                   "org_versions": (0, 0, 0, False)}


def test_loading_counts_rows_and_spreads_a_busy_day(spark):
    root, out = new_run_dir(spark, "t"), new_run_dir(spark, "t")
    rows = [(i, 2, 3, "a", None, ts(0), "<a/>") for i in range(40)]
    rows += rows[:5] + [(99, 2, 3, "a", None, None, "<a>"), (100, 2, 3, "a", None, None, None)]
    table(spark, "settings_audit", rows).write.parquet(f"{root}/settings_audit.parquet")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")  # small partitions would be merged into one file
    try:
        r = audit_log.ingest_audit_log(spark, root, out, rows_per_file=5)
    finally:
        spark.conf.unset(merge)
    assert tuple(spark.read.parquet(f"{out}/counts").first()) == (47, 41, 1)
    assert r.clean.filter(F.col("event_day").isNotNull()).select(F.input_file_name()).distinct().count() > 1
    assert r.clean.count() == r.clean.distinct().count() == 41
    assert read_table(spark, root, "settings_audit").count() == 47
