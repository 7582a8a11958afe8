"""Streaming reports: login activity, hourly login counts, import speed, log digest.

Sources are folders of Parquet files read with ``readStream`` in arrival
order, a bounded number of bytes per micro-batch. Progress lives in Spark's
checkpoint folder; results live in a :class:`VersionedTable` (or a file sink),
so a stop and restart neither loses nor double-counts rows.

Audit-log streams count distinct audit_ids. Within a batch copies are dropped
by id; across batches, ids already counted are found in an id store written
with each commit (see :func:`_audit_batch_merger`). The log arrives in
audit_id order, so that lookup is only needed for the rare id at or below the
highest one counted. Nothing is dropped for arriving late in event time:
there is no watermark on event time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.keys import hour_start, local_time, match_key, ntz_literal
from vellum.operators import health
from vellum.operators.identity import EV_LOGIN, EV_LOGOUT, USER_OBJECT
from vellum.operators.throughput import files_per_second
from vellum.sources.tables import declared_schema
from vellum.sources.versioned import VersionedTable


BATCH_BYTES = 4 * 1024**3


def _read_stream(spark: SparkSession, table: str, source: str, batch_bytes: int) -> DataFrame:
    return (spark.readStream.schema(declared_schema(table))
            .option("maxBytesPerTrigger", batch_bytes).parquet(source))


def _run(stream_writer, checkpoint: str) -> None:
    q = (stream_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


MERGE_AFTER = 8


def _add_part(table: VersionedTable, parts: list[dict], rows: DataFrame, name: str,
              fold: Callable[[DataFrame], DataFrame], merge_after: int, **about) -> list[dict]:
    """Write ``rows`` as one more part of a store and return the store's new list of parts.

    Parts merge in tiers: once ``merge_after`` of one size exist, ``fold`` turns
    them into one part of the next size. So each row is rewritten only a
    logarithmic number of times, and the list of parts stays short. Merged parts
    go into new folders: committed versions keep the parts they list.
    """
    def write(df: DataFrame, tier: int, about: dict) -> dict:
        path = f"{name}/tier={tier}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{table.path}/{path}")
        return {"path": path, "tier": tier, **about}

    parts = parts + [write(rows, 0, about)]
    while True:
        tier = parts[-1]["tier"]
        same = [p for p in parts if p["tier"] == tier]
        if len(same) < merge_after:
            return parts
        about = {k: (min if k == "lo" else max)(p[k] for p in same) for k in about}
        merged = write(fold(_read_parts(table, same)), tier + 1, about)
        parts = [p for p in parts if p["tier"] != tier] + [merged]


def _read_parts(table: VersionedTable, parts: list[dict]) -> DataFrame:
    return table.spark.read.parquet(*[f"{table.path}/{p['path']}" for p in parts])


def _sorted_ids(ids: DataFrame) -> DataFrame:
    """Ids in order, so row-group statistics narrow later lookups."""
    return ids.repartitionByRange("audit_id").sortWithinPartitions("audit_id")


def _fold(key: list[str], sums: list[str], maxes: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Combine partial results of the same key."""
    return lambda df: df.groupBy(*key).agg(*[F.sum(c).alias(c) for c in sums],
                                           *[F.max(c).alias(c) for c in maxes])


def _audit_batch_merger(table: VersionedTable, key_expr, key: str, sums, maxes, keep,
                        merge_after: int = MERGE_AFTER):
    """foreachBatch function: drop ids already counted, aggregate the batch, commit its part.

    Counted ids are appended per batch to an id store below the result table,
    and each part's id range goes into the commit marker. Ids above the
    highest id counted so far are new; ids at or below it are looked up only
    in the parts whose range covers them. With the log arriving in audit_id
    order that lookup touches the newest part at most, yet a new id arriving
    out of order is still counted and a copy arriving late is still skipped.
    A batch writes only the keys it changed; readers combine the parts.
    """
    fold = _fold([key], [s for s, _ in sums], [m for m, _ in maxes])

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.is_committed(batch_id):
            return  # replay of a batch that already committed
        version = table.newest(before=batch_id)
        meta = {} if version is None else table.meta(version)
        id_parts = meta.get("id_parts", [])
        hwm = max((p["hi"] for p in id_parts), default=None)
        rows = batch.filter(keep).dropDuplicates(["audit_id"]).persist()
        try:
            ids = F.col("audit_id")
            low = ids <= F.lit(hwm) if hwm is not None else F.lit(False)
            st = rows.agg(F.min(ids).alias("lo"), F.max(ids).alias("hi"),
                          F.min(F.when(low, ids)).alias("low_lo"),
                          F.max(F.when(low, ids)).alias("low_hi")).first()
            new = rows
            if st["low_lo"] is not None:
                hit = [p for p in id_parts if p["lo"] <= st["low_hi"] and p["hi"] >= st["low_lo"]]
                if hit:
                    seen = _read_parts(table, hit).filter(
                        ids.between(st["low_lo"], st["low_hi"]))
                    new = (rows.filter(~low)
                           .unionByName(rows.filter(low).join(seen, "audit_id", "left_anti")))
            result = meta.get("result_parts", [])
            if st["lo"] is not None:
                id_parts = _add_part(table, id_parts, _sorted_ids(new.select("audit_id")), "ids",
                                     _sorted_ids, merge_after, lo=st["lo"], hi=st["hi"])
                partial = new.groupBy(key_expr.alias(key)).agg(*sums_and_maxes(sums, maxes))
                result = _add_part(table, result, partial, "result", fold, merge_after)
            table.commit_parts(batch_id, {"id_parts": id_parts, "result_parts": result})
        finally:
            rows.unpersist()
    return merge


def sums_and_maxes(sums, maxes):
    return ([F.count_if(cond).cast("bigint").alias(name) for name, cond in sums]
            + [F.max(expr).alias(name) for name, expr in maxes])


def _current(table: VersionedTable, schema: str,
             fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The result as of the newest commit: its parts combined."""
    version = table.newest()
    parts = [] if version is None else table.meta(version).get("result_parts", [])
    if not parts:
        return table.spark.createDataFrame([], schema)
    return fold(_read_parts(table, parts))


def login_activity_stream(spark: SparkSession, source: str, out_dir: str,
                          batch_bytes: int = BATCH_BYTES,
                          merge_after: int = MERGE_AFTER) -> DataFrame:
    """Per login name: logins, logouts, last login and last logout, kept current."""
    et, ts = F.col("event_type"), F.col("event_logged_date")
    keep = ((F.col("object_type") == USER_OBJECT) & et.isin(EV_LOGIN, EV_LOGOUT)
            & F.col("object_name").isNotNull())
    sums = [("logins", et == EV_LOGIN), ("logouts", et == EV_LOGOUT)]
    maxes = [("last_login", F.when(et == EV_LOGIN, ts)), ("last_logout", F.when(et == EV_LOGOUT, ts))]
    table = VersionedTable(spark, f"{out_dir}/result")
    merge = _audit_batch_merger(table, match_key("object_name"), "name_key", sums, maxes, keep,
                                merge_after)
    _run(_read_stream(spark, "settings_audit", source, batch_bytes).writeStream
         .foreachBatch(merge), f"{out_dir}/checkpoint")
    return _current(table, "name_key string, logins bigint, logouts bigint, "
                           "last_login timestamp_ntz, last_logout timestamp_ntz",
                    _fold(["name_key"], ["logins", "logouts"], ["last_login", "last_logout"]))


def login_hourly_counts_stream(spark: SparkSession, source: str, out_dir: str,
                               batch_bytes: int = BATCH_BYTES,
                               merge_after: int = MERGE_AFTER) -> DataFrame:
    """Logins and logouts per clock hour; late rows update their own hour."""
    et, ts = F.col("event_type"), F.col("event_logged_date")
    keep = ((F.col("object_type") == USER_OBJECT) & et.isin(EV_LOGIN, EV_LOGOUT)
            & ts.isNotNull())
    sums = [("logins", et == EV_LOGIN), ("logouts", et == EV_LOGOUT)]
    table = VersionedTable(spark, f"{out_dir}/result")
    hour = hour_start(ts)
    merge = _audit_batch_merger(table, hour, "hour_start", sums, [], keep, merge_after)
    _run(_read_stream(spark, "settings_audit", source, batch_bytes).writeStream
         .foreachBatch(merge), f"{out_dir}/checkpoint")
    return _current(table, "hour_start timestamp_ntz, logins bigint, logouts bigint",
                    _fold(["hour_start"], ["logins", "logouts"], []))


def import_throughput_stream(spark: SparkSession, source: str, out_dir: str,
                             since: dt.datetime, offset_hours: int = -4,
                             batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Documents per local hour since ``since``, kept current as the cabinet index grows.

    Spark's own streaming aggregation keeps one count per local hour as state
    (no watermark, so late documents still update their hour). Each batch writes
    the hours it changed; counts only grow, so an hour's largest one is current.
    """
    ts = F.col("dwstoredatetime")
    s = (_read_stream(spark, "cabinet_docs", source, batch_bytes)
         .filter(ts >= ntz_literal(since))
         .select(local_time(ts, offset_hours).alias("local_ts"))
         .groupBy(F.to_date("local_ts").alias("ImportDate"),
                  F.hour("local_ts").alias("ImportHour"))
         .agg(F.count(F.lit(1)).alias("FilesImported")))
    table = VersionedTable(spark, f"{out_dir}/result")

    fold = _fold(["ImportDate", "ImportHour"], [], ["FilesImported"])

    def add(batch: DataFrame, batch_id: int) -> None:
        if table.is_committed(batch_id):
            return
        version = table.newest(before=batch_id)
        parts = [] if version is None else table.meta(version)["result_parts"]
        table.commit_parts(batch_id, {
            "result_parts": _add_part(table, parts, batch, "result", fold, MERGE_AFTER)})

    _run(s.writeStream.outputMode("update").foreachBatch(add), f"{out_dir}/checkpoint")
    r = _current(table, "ImportDate date, ImportHour int, FilesImported bigint", fold)
    return (r.select("ImportDate", F.col("ImportHour").cast("int"),
                     F.col("FilesImported").cast("bigint"),
                     files_per_second(F.col("FilesImported")).alias("FilesPerSecond"))
            .orderBy("ImportDate", "ImportHour"))


def log_digest_stream(spark: SparkSession, source: str, out_dir: str,
                      batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The listening-endpoint digest over a server log read as a stream.

    Matching lines are appended exactly once to a Parquet file sink (its
    metadata log makes the append idempotent across restarts); the digest is
    the ordered join of the sink's lines.
    """
    lines = health.listening_lines(_read_stream(spark, "server_log", source, batch_bytes))
    sink = f"{out_dir}/lines"
    _run(lines.writeStream.format("parquet").option("path", sink), f"{out_dir}/checkpoint")
    return health.log_digest(spark.read.schema(declared_schema("server_log")).parquet(sink))
