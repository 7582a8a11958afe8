"""Bulk changes and snapshots."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import table
from vellum.operators import changes as ops
from vellum.plans import catalog, changes
from vellum.session import new_run_dir
from vellum.sources import snapshot


def test_purge_keeps_null_keys_and_bounds(spark):
    t = spark.createDataFrame([(9,), (10,), (19,), (20,), (None,), (10,)], "uid bigint")
    new, counts = ops.purge_key_range([("t", t)], 10, 19)
    assert sorted((r.uid for r in new["t"].collect()), key=lambda v: (v is None, v)) == [9, 20, None]
    (c,) = counts.collect()
    assert (c.rows_before, c.rows_removed, c.rows_after) == (6, 3, 3)


def test_purge_job_then_search_finds_nothing(spark, sf001):
    base = new_run_dir(spark, "purge-test")
    counts = {r.table_name: r for r in changes.purge_uid_range(spark, sf001, out_base=base).collect()}
    assert list(counts) == ["account_roles", "account_groups", "accounts"]
    path = snapshot.latest_snapshot(spark, base)
    written = snapshot.read_snapshot(spark, path)
    for name, df in written.items():
        assert df.filter(F.col("uid").between(1000, 1999)).count() == 0
        assert df.count() == counts[name].rows_after


def test_incomplete_snapshot_is_ignored(spark):
    base = new_run_dir(spark, "snap-test")
    df = spark.createDataFrame([(1,)], "uid bigint")
    good = snapshot.write_snapshot(spark, {"t": df}, base)
    broken = snapshot.new_snapshot_path(base)
    df.write.parquet(f"{broken}/t")  # written but never marked complete
    assert snapshot.latest_snapshot(spark, base) in (good,)
    with pytest.raises(FileNotFoundError):
        snapshot.read_snapshot(spark, broken)


def test_owner_changes(spark):
    owners = spark.createDataFrame([(1, 5), (1, 5), (2, 1), (3, 7)], "profile_id bigint, uid bigint")
    r = ops.reassign_owner(owners, 1).collect()
    assert len(r) == 4 and {x.uid for x in r} == {1}
    g = ops.grant_owner(owners, 1)
    assert sorted(tuple(x) for x in g.collect()) == [(1, 1), (1, 5), (1, 5), (2, 1), (3, 1), (3, 7)]
    assert ops.grant_owner(g, 1).count() == g.count()


def test_restore_by_guid_ignoring_case_never_adds(spark):
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    s = table(spark, "system_settings", [("AB", "x", "<a/>", t), ("cd", "y", "<b/>", t)])
    snap = spark.createDataFrame([("ab", "<z/>"), ("zz", "<q/>")], "guid string, settings string")
    got = {r.guid: r.settings for r in ops.restore_settings(s, snap).collect()}
    assert got == {"AB": "<z/>", "cd": "<b/>"}


def test_retried_tasks_purged(spark):
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    tasks = table(spark, "task_queue", [(1, "a", None, t, 1, None), (2, "a", 0, t, 1, None),
                                        (3, "a", -1, t, 1, None), (4, "a", 2, t, 1, None)])
    assert sorted(r.id for r in ops.purge_retried_tasks(tasks).collect()) == [1, 2, 3]


def test_key_search_ignores_string_key_columns(spark):
    from vellum.operators.catalog import CatalogTable, find_key
    a = spark.createDataFrame([(4,), (4,), (None,)], "uid bigint")
    s = spark.createDataFrame([("4",)], "UID string")
    res, cands = find_key(spark, [CatalogTable("d", "dbo", "a", a), CatalogTable("d", "dbo", "s", s)], 4)
    assert [tuple(r) for r in res.collect()] == [("d", "dbo", "a", 2)]
    assert [r.TableName for r in cands.collect()] == ["a"]
    res, _ = find_key(spark, [CatalogTable("d", "dbo", "s", s)], 4)
    assert res.count() == 0 and res.columns == ["DatabaseName", "SchemaName", "TableName", "MatchCount"]


def test_ingest_validation_reports_missing_and_mistyped_tables(spark, sf001):
    from vellum.sources.tables import read_table
    root = new_run_dir(spark, "validation-test")
    read_table(spark, sf001, "accounts").write.parquet(f"{root}/accounts.parquet")
    (read_table(spark, sf001, "task_queue").withColumn("trycount", F.col("trycount").cast("string"))
     .write.parquet(f"{root}/task_queue.parquet"))
    rep = {r.table_name: r for r in catalog.ingest_validation_report(
        spark, root, ["accounts", "task_queue", "server_log"]).collect()}
    assert (rep["server_log"].rows, rep["server_log"].schema_ok) == (0, False)
    assert rep["accounts"].schema_ok is True and rep["accounts"].repeated_rows == 0
    assert rep["task_queue"].schema_ok is False and rep["task_queue"].rows > 0


def test_merge_appends_only_new_keys_and_ignores_unfinished_versions(spark):
    from vellum.plans.audit_log import merge_new_keys
    from vellum.sources.versioned import VersionedTable
    t = VersionedTable(spark, new_run_dir(spark, "merge-test"))
    schema = "audit_id bigint, v string"
    t.commit(0, spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], schema))  # repeats inside
    merge_new_keys(t, spark.createDataFrame([(2, "b"), (3, "c"), (3, "c")], schema))
    assert sorted(tuple(r) for r in t.latest()[2].collect()) == [(1, "a"), (2, "b"), (3, "c")]
    merge_new_keys(t, spark.createDataFrame([(3, "c"), (4, "d")], schema))
    v, meta, df = t.latest()
    assert len(meta["parts"]) == 2  # the second merge appended a part, it did not rewrite
    spark.createDataFrame([(9, "z")], schema).write.parquet(f"{t.path}/v={v + 1:012d}/data")
    again = merge_new_keys(t, spark.createDataFrame([(3, "c"), (4, "d")], schema))
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_repeated_rows_is_exact_even_when_hashes_collide(spark, data_dir):
    import os
    from vellum.plans.catalog import table_counts
    from vellum.sources.tables import INSTALLATION_TABLES, read_table
    for folder in ("sf0.01", "odd"):
        for name in INSTALLATION_TABLES:
            df = read_table(spark, os.path.join(data_dir, folder), name)
            want = df.count() - df.distinct().count()
            got = table_counts(name, df, True).first()["repeated_rows"]
            assert got == want, (folder, name)
    # Rows that differ but share a hash bucket are still told apart exactly.
    t = spark.createDataFrame([(1, None), (None, 1), (1, None), (2, 2)], "a int, b int")
    assert table_counts("t", t, True).first()["repeated_rows"] == 1


def test_ingest_with_nothing_to_quarantine_or_nothing_clean(spark):
    from tests.helpers import table, ts
    from vellum.plans import audit_log
    from vellum.sources.tables import table_path
    for docs, clean, quarantined in (([None, "<A/>"], 2, 0), (["<A>", "x"], 0, 2)):
        root = new_run_dir(spark, "ingest-src")
        rows = [(i, 2, 1, "a", "x", ts(i) if i else None, d) for i, d in enumerate(docs)]
        table(spark, "settings_audit", rows).write.parquet(table_path(root, "settings_audit"))
        res = audit_log.ingest_audit_log(spark, root, new_run_dir(spark, "ingest-out"))
        assert (res.clean.count(), res.quarantine.count()) == (clean, quarantined)
        assert dict(res.clean.dtypes)["event_day"] == "date"


def test_table_set_snapshot_round_trips_exactly(spark, data_dir):
    import os
    from vellum.sources.tables import read_table
    root = os.path.join(data_dir, "odd")  # repeated rows and NULLs included
    base = new_run_dir(spark, "snapshot-round-trip")
    counts = {r.table_name: r.rows_written
              for r in changes.table_set_snapshot(spark, root, out_base=base).collect()}
    written = snapshot.read_snapshot(spark, snapshot.latest_snapshot(spark, base))
    for name, df in written.items():
        src = read_table(spark, root, name)
        assert df.schema.simpleString() == src.schema.simpleString()
        assert df.exceptAll(src).count() == 0 and src.exceptAll(df).count() == 0
        assert counts[name] == src.count()


def test_purge_keeps_every_other_row_exactly(spark, data_dir):
    import os
    from vellum.sources.tables import read_table
    root = os.path.join(data_dir, "odd")
    base = new_run_dir(spark, "purge-odd")
    changes.purge_uid_range(spark, root, out_base=base)
    written = snapshot.read_snapshot(spark, snapshot.latest_snapshot(spark, base))
    for name, df in written.items():
        keep = read_table(spark, root, name).filter(
            F.col("uid").isNull() | ~F.col("uid").between(1000, 1999))
        assert df.exceptAll(keep).count() == 0 and keep.exceptAll(df).count() == 0


def test_restoring_saved_settings_undoes_an_edit(spark, sf001):
    from vellum.sources.tables import read_table
    original = read_table(spark, sf001, "system_settings")
    saved = original.select("guid", "settings")
    edited = original.withColumn("settings", F.concat(F.col("settings"), F.lit("<!-- edit -->")))
    restored = ops.restore_settings(edited, saved)
    assert restored.exceptAll(original).count() == 0 and original.exceptAll(restored).count() == 0
