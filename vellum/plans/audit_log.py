"""Loading and merging the settings audit log as a clean, stored table."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.keys import ntz_literal
from vellum.functions.xml import xml_problem_col
from vellum.session import new_run_dir
from vellum.sources.snapshot import write_snapshot
from vellum.sources.tables import TABLE_DDL, read_table
from vellum.sources.versioned import VersionedTable

AUDIT_COLUMNS = [c.strip().split(" ")[0] for c in TABLE_DDL["settings_audit"].split(",")]


@dataclass
class IngestResult:
    clean: DataFrame
    quarantine: DataFrame
    counts: DataFrame


CLEAN_SCHEMA = ", ".join(f"{c} {t}" for c, t in (
    part.strip().split(" ", 1) for part in TABLE_DDL["settings_audit"].split(","))) + \
    ", event_day date"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    from vellum.sources.snapshot import exists
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def distinct_by_day(raw: DataFrame, rows_per_file: int) -> DataFrame:
    """Distinct rows with their ``event_day``, spread for writing: one shuffle by day and bucket."""
    day = F.to_date("event_logged_date")
    days = (raw.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
            .select("day", F.ceil(F.col("n") / rows_per_file).alias("buckets")))
    dated = raw.withColumn("event_day", day)
    # Broadcast: the calendar bounds this table to one small row per day, which Spark cannot
    # know; left to itself it would shuffle the whole log by day for this join.
    spread = (dated.join(F.broadcast(days), F.col("event_day").eqNullSafe(F.col("day")))
              .withColumn("bucket", F.pmod(F.xxhash64("audit_id"), "buckets"))
              .select(*AUDIT_COLUMNS, "event_day", "bucket"))
    return spread.repartition("event_day", "bucket").distinct().drop("bucket")


def ingest_audit_log(spark: SparkSession, root: str, out_dir: str,
                     rows_per_file: int = 2_000_000) -> IngestResult:
    """Declared schema, exact repeats removed, broken XML quarantined, stored by day.

    The read fails on a type mismatch. Rows are shuffled once, by day and by as
    many buckets of audit_id as the day's size calls for (about
    ``rows_per_file`` rows each; rows without a date are a day of their own);
    repeats meet in the same bucket and are removed there. The rows are then
    checked and written by (quarantined, event_day): the clean table is the
    ``quarantined=false`` folder, the quarantine (with its reason) the
    ``quarantined=true`` folder. The row counts (input, output, quarantined)
    are written to ``counts``.
    """
    raw = read_table(spark, root, "settings_audit")
    checked = (distinct_by_day(raw, rows_per_file)
               .withColumn("reason", xml_problem_col("event_data"))
               .withColumn("quarantined", F.col("reason").isNotNull()))
    (checked.write.mode("errorifexists").partitionBy("quarantined", "event_day")
     .parquet(f"{out_dir}/audit"))
    clean_t = _read_or_empty(spark, f"{out_dir}/audit/quarantined=false",
                             CLEAN_SCHEMA + ", reason string").select(*AUDIT_COLUMNS, "event_day")
    quar_t = _read_or_empty(spark, f"{out_dir}/audit/quarantined=true",
                            CLEAN_SCHEMA + ", reason string").select(*AUDIT_COLUMNS, "reason")
    (raw.agg(F.count(F.lit(1)).alias("input_rows")).select(
        "input_rows",
        clean_t.agg(F.count(F.lit(1))).scalar().alias("output_rows"),
        quar_t.agg(F.count(F.lit(1))).scalar().alias("quarantined_rows"))
     .write.mode("errorifexists").parquet(f"{out_dir}/counts"))
    return IngestResult(clean_t, quar_t, spark.read.parquet(f"{out_dir}/counts"))


def audit_log_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The clean audit table (as written) of one ingest run."""
    return ingest_audit_log(spark, root, out_dir or new_run_dir(spark, "audit_log_ingest")).clean


def merge_new_keys(table: VersionedTable, batch: DataFrame, key: str = "audit_id") -> DataFrame:
    """Merge ``batch`` into the table by key: new keys are inserted, present ones kept.

    Once the table is known to hold one row per key, a merge reads only the
    key column of the table (an anti-join) and commits the new rows as one
    more part plus a manifest: its cost follows the batch, not the table. The
    first merge into a table that may hold repeated rows compacts it once.
    Each version appears whole or not at all; rerunning the same merge, or
    rerunning after a stop, yields the same table.
    """
    version, meta, current = table.latest()
    incoming = batch.dropDuplicates([key])
    nxt = (version if version is not None else -1) + 1
    if current is None:
        table.commit(nxt, incoming, {"unique_key": key})
    elif meta.get("unique_key") == key:
        new = incoming.join(current.select(key), key, "left_anti")
        table.commit_append(nxt, meta, new, {"unique_key": key})
    else:
        kept = current.dropDuplicates([key])
        table.commit(nxt, kept.unionByName(incoming.join(kept.select(key), key, "left_anti")),
                     {"unique_key": key})
    return table.latest()[2]


def audit_log_upsert(spark: SparkSession, target_dir: str, batch: DataFrame) -> DataFrame:
    """Merge an audit batch into the stored audit table at ``target_dir``."""
    return merge_new_keys(VersionedTable(spark, target_dir), batch.select(*AUDIT_COLUMNS))


KEEP_SINCE = dt.datetime(2025, 3, 1)


def archive_old_events(spark: SparkSession, audit: DataFrame, keep_since: dt.datetime, archive: str,
                       out_base: str) -> DataFrame:
    """Move events before ``keep_since`` to the archive; report what went where, per month.

    ``archive`` is a folder that outlives the run; it holds each audit_id once, in
    a folder per month. It is read back and compared with the table's old rows.
    Only then are the rows that stay published, as a new snapshot below
    ``out_base``: all others as they are, those without a date among them. A run
    that stopped anywhere can be repeated: rows in the archive are not added again.
    """
    month = F.trunc(F.col("event_logged_date").cast("date"), "month").alias("event_month")
    leaves = F.coalesce(F.col("event_logged_date") < ntz_literal(keep_since), F.lit(False))
    old = audit.filter(leaves)
    table = VersionedTable(spark, archive)
    version, meta, stored = table.latest()
    new = old.dropDuplicates(["audit_id"])
    if stored is not None:
        new = new.join(stored.select("audit_id"), "audit_id", "left_anti")
    # By range, so that each task writes few months and a busy month has many tasks.
    new = new.select(*AUDIT_COLUMNS, month).repartitionByRange("event_month", "audit_id")
    table.commit_append(0 if version is None else version + 1, meta or {"parts": []}, new,
                        {"partition_by": "event_month"})

    def identity_of(rows: DataFrame) -> DataFrame:
        return rows.select("audit_id", F.xxhash64(*AUDIT_COLUMNS).alias("content"))

    missing = identity_of(old).join(identity_of(table.latest()[2]), ["audit_id", "content"], "left_anti")
    if not missing.isEmpty():
        raise RuntimeError("the archive does not hold all rows that should leave the table")
    write_snapshot(spark, {"settings_audit": audit.filter(~leaves)}, out_base)

    moved = (old.groupBy(month, "audit_id").agg(F.count("*").alias("n")).groupBy("event_month")
             .agg(F.count("*").alias("archived"), (F.sum("n") - F.count("*")).alias("copies_dropped")))
    kept = audit.filter(~leaves).groupBy(month).agg(F.count("*").alias("rows_kept"))
    counts = ["archived", "copies_dropped", "rows_kept"]
    both = moved.withColumn("rows_kept", F.lit(0)).unionByName(
        kept.withColumns({c: F.lit(0) for c in counts[:2]}))
    return both.groupBy("event_month").agg(*[F.sum(c).alias(c) for c in counts]).select(
        "event_month", (F.col("archived") + F.col("copies_dropped") + F.col("rows_kept")).alias("rows_before"),
        *counts)


def audit_archive_run(spark: SparkSession, root: str, keep_since: dt.datetime = KEEP_SINCE,
                      archive: str | None = None, out_base: str | None = None) -> DataFrame:
    """Archive the audit log's old events before the table is emptied of them.

    Name the installation's ``archive`` to go on with it; by default a run starts its own.
    """
    return archive_old_events(spark, read_table(spark, root, "settings_audit"), keep_since,
                              archive or new_run_dir(spark, "audit_archive"),
                              out_base or new_run_dir(spark, "audit_kept"))
