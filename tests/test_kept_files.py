"""What a run need not read or write again: schemas, files without a purged key, parts without a searched one."""

from pyspark.sql import functions as F

from vellum.plans import catalog, changes
from vellum.session import new_run_dir
from vellum.sources.schemas import kept_schemas
from vellum.sources.snapshot import latest_snapshot, read_snapshot, write_snapshot
from vellum.sources.tables import table_names, table_path


def scanned(df):
    """``(files, rows)`` that the scans of ``df`` took from storage."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [leaves.apply(i).metrics() for i in range(leaves.size())]
    return tuple(sum(m.apply(name).value() for m in metrics) for name in ("numFiles", "numOutputRows"))


def test_only_changed_tables_are_opened_again(spark):
    root, store = new_run_dir(spark, "schemas root"), new_run_dir(spark, "schemas-store")
    for n in ("a", "b", "odd name+%20"):
        spark.range(3).selectExpr("id uid").write.parquet(table_path(root, n))
    (spark.range(3).selectExpr("id uid", "id % 2 day").write.partitionBy("day")
     .parquet(table_path(root, "parts")))

    def opened():
        return kept_schemas(spark, root, table_names(spark, root), store)[1]

    assert opened() == ["a", "b", "odd name+%20", "parts"]
    assert opened() == []
    spark.range(3).selectExpr("id uid", "'x' note").write.mode("overwrite").parquet(table_path(root, "b"))
    spark.range(1).selectExpr("id UID").write.parquet(table_path(root, "c"))
    assert opened() == ["b", "c"]
    for column in ("uid", "note", "day", "absent"):
        kept = catalog.find_columns(spark, root, column, store).collect()
        assert kept == catalog.find_columns(spark, root, column).collect()
    tables = {t.name: t.frame.count() for t in catalog.installation_catalog_tables(spark, root, store)}
    assert tables == {"a": 3, "b": 3, "c": 1, "odd name+%20": 3, "parts": 3}


def test_purge_rewrites_only_files_that_hold_the_ids(spark):
    root, base = new_run_dir(spark, "purge parts"), new_run_dir(spark, "purge-parts-out")
    accounts = (spark.range(0, 8000, 1, 8).selectExpr("if(id = 5, null, id) uid", "'a' shortname", "'b' name",
                "'c' email", "cast(id % 2 as int) active", "timestamp_ntz '2025-01-01' password_change"))
    accounts.write.parquet(table_path(root, "accounts"))
    (count,) = changes.purge_uid_range(spark, root, 1500, 2100, base, ["accounts"]).collect()
    assert (count.rows_before, count.rows_removed, count.rows_after) == (8000, 601, 7399)
    path = latest_snapshot(spark, base)
    assert spark.read.parquet(f"{path}/accounts").count() == 2000 - 601
    new = read_snapshot(spark, path)["accounts"]
    want = accounts.filter("uid is null or uid not between 1500 and 2100")
    assert new.exceptAll(want).count() == 0 and want.exceptAll(new).count() == 0
    kept = spark.read.parquet(f"{path}/accounts").inputFiles()
    assert scanned(new)[0] == 6 + len(kept)
    # Nothing to remove: nothing is rewritten. Everything to remove: nothing stays.
    for lo, hi, left in ((9000, 9999, 8000), (0, 9999, 1)):
        base = new_run_dir(spark, "purge-parts-out")
        changes.purge_uid_range(spark, root, lo, hi, base, ["accounts"])
        assert read_snapshot(spark, latest_snapshot(spark, base))["accounts"].count() == left


def test_inactive_accounts_leave_with_their_files_only(spark):
    root, base = new_run_dir(spark, "inactive-parts"), new_run_dir(spark, "inactive-parts-out")
    (spark.range(0, 4000, 1, 4).selectExpr("id uid", "cast(id >= 10 as int) active", "'x' other")
     .write.parquet(table_path(root, "accounts")))
    spark.range(0, 40, 1, 4).selectExpr("id uid", "id purged").write.parquet(table_path(root, "notes"))
    rows = {r.table_name: r[1:] for r in changes.purge_inactive_accounts(spark, root, base).collect()}
    assert rows == {"accounts": (4000, 10, 3990), "notes": (40, 10, 30)}
    assert spark.read.parquet(f"{latest_snapshot(spark, base)}/accounts").count() == 990


def test_search_for_an_absent_key_reads_no_rows(spark):
    every_third = spark.range(0, 300_000, 3, 2).select(
        (F.col("id") * 7919 % 300_007).alias("uid"), F.lit("x").alias("note"))
    path = write_snapshot(spark, {"t": every_third, "no_key": every_third.select("note")},
                          new_run_dir(spark, "bloom"))
    held = {r.uid for r in every_third.select("uid").collect()}
    absent = [k for k in range(1000, 1100) if k not in held][:20]
    written = read_snapshot(spark, path)["t"]
    read = [scanned(written.filter(F.col("uid") == k).select("uid"))[1] for k in absent]
    assert read.count(0) >= 17  # a Bloom filter may rarely take a key for present
    assert catalog.snapshot_key_search(spark, path, absent[0]).collect() == []
    present = min(held)
    assert [r.MatchCount for r in catalog.snapshot_key_search(spark, path, present).collect()] == [1]
