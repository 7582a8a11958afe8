"""Ingest throughput and cabinet storage: how fast documents arrive, what they weigh.

The cabinet index is the largest fact table after the audit log and is skewed
(one capture service stores about a third of it, in bursts). Every report here
is a grouped aggregate, so Spark's partial (map-side) aggregation collapses
hot keys inside each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.keys import hour_start, local_time, match_key, ntz_literal, slot_start

SECONDS_PER_HOUR = 3600


def files_per_second(count: Column) -> Column:
    """count / 3600 rounded half up to six decimals, as decimal(18,6)."""
    return F.round(count.cast("decimal(20,0)") / F.lit(SECONDS_PER_HOUR), 6).cast("decimal(18,6)")


def import_throughput(docs: DataFrame, since: dt.datetime, offset_hours: int = -4,
                      ts_col: str = "dwstoredatetime") -> DataFrame:
    """Documents stored per local hour since ``since`` (compared on the stored, unshifted time).

    Empty hours give no row; partial hours are divided by 3600 too.
    """
    ts = F.col(ts_col)
    kept = docs.filter(ts >= ntz_literal(since)).select(
        local_time(ts, offset_hours).alias("local_ts"))
    g = kept.groupBy(F.to_date("local_ts").alias("ImportDate"),
                     F.hour("local_ts").alias("ImportHour")).agg(
        F.count(F.lit(1)).alias("FilesImported"))
    return (g.select("ImportDate", F.col("ImportHour").cast("int"), "FilesImported",
                     files_per_second(F.col("FilesImported")).alias("FilesPerSecond"))
            .orderBy("ImportDate", "ImportHour"))


def import_by_store_user(docs: DataFrame, offset_hours: int = -4) -> DataFrame:
    """Daily (local date) documents, pages and bytes per storing login (case-folded)."""
    d = docs.filter(F.col("dwstoredatetime").isNotNull())
    return d.groupBy(
        F.to_date(local_time(F.col("dwstoredatetime"), offset_hours)).alias("ImportDate"),
        F.lower(F.trim("dwstoreuser")).alias("store_user"),
    ).agg(F.count(F.lit(1)).alias("documents"),
          F.sum("dwpagecount").cast("bigint").alias("pages"),
          F.sum("dwdocsize").cast("bigint").alias("bytes"))


def import_batches(docs: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Import runs per storing login: documents stored at most ``gap_minutes`` apart.

    Documents within one clock slot of that length always belong together, so
    each slot is folded first (combined before the shuffle). Only one row per
    login and slot is then put in order, however many documents a login stores.
    """
    gap = gap_minutes * 60_000_000
    ts = F.col("dwstoredatetime")
    slots = (docs.filter(ts.isNotNull())
             .groupBy(F.lower(F.trim("dwstoreuser")).alias("store_user"),
                      slot_start(ts, gap).alias("slot"))
             .agg(F.min(ts).alias("first"), F.max(ts).alias("last"),
                  F.count(F.lit(1)).alias("documents"), F.sum("dwpagecount").alias("pages"),
                  F.sum("dwdocsize").alias("bytes")))
    w = Window.partitionBy("store_user").orderBy("slot")
    pause = F.timestamp_diff("MICROSECOND", F.lag("last").over(w), F.col("first"))
    runs = (slots.withColumn("starts", F.coalesce(pause > gap, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("starts").over(w)))
    seconds = F.timestamp_diff("MICROSECOND", F.col("batch_start"), F.col("batch_end")) / 1_000_000
    return (runs.groupBy("store_user", "run")
            .agg(F.min("first").alias("batch_start"), F.max("last").alias("batch_end"),
                 F.sum("documents").alias("documents"), F.sum("pages").alias("pages"),
                 F.sum("bytes").alias("bytes"))
            .select("store_user", "batch_start", "batch_end", "documents", "pages", "bytes",
                    F.when(seconds > 0, F.col("documents") / seconds).alias("FilesPerSecond")))


def documents_without_active_owner(docs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Documents stored or changed under logins that belong to no active account.

    The cabinet is folded to one row per login before it meets the accounts.
    """
    def use(login: str, when: str, stored: bool) -> Column:
        return F.struct(match_key(login).alias("login_key"), F.col(when).alias("used"),
                        F.lit(int(stored)).alias("stored"), F.lit(int(not stored)).alias("modified"),
                        (F.col("dwdocsize") if stored else F.lit(0)).cast("bigint").alias("bytes"))
    uses = docs.select(F.inline(F.array(use("dwstoreuser", "dwstoredatetime", True),
                                        use("dwmoduser", "dwmoddatetime", False))))
    per_login = uses.filter(F.col("login_key").isNotNull()).groupBy("login_key").agg(
        F.sum("stored").alias("documents_stored"), F.sum("modified").alias("documents_modified"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes_stored"), F.max("used").alias("last_used"))
    known = (accounts.filter(F.col("shortname").isNotNull())
             .groupBy(match_key("shortname").alias("login_key"))
             .agg(F.max(F.coalesce(F.col("active") == 1, F.lit(False))).alias("is_active")))
    return (per_login.join(known, "login_key", "left")
            .filter(~F.coalesce("is_active", F.lit(False)))
            .select("login_key", F.when(F.col("is_active").isNull(), "Missing")
                    .otherwise("Inactive").alias("account_status"),
                    "documents_stored", "documents_modified", "bytes_stored", "last_used"))


def cabinet_storage_by_extension(docs: DataFrame) -> DataFrame:
    """Documents, pages, bytes and largest document per (case-folded) file extension."""
    return docs.groupBy(F.lower(F.trim("dwextension")).alias("extension")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("dwpagecount").cast("bigint").alias("pages"),
        F.sum("dwdocsize").cast("bigint").alias("bytes"),
        F.max("dwdocsize").cast("bigint").alias("largest"))


def approx_doc_size_quantiles(docs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50 / p90 / p99 of document size per doc_type in one pass.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most n / accuracy, so memory stays bounded per group
    however large the cabinet grows.
    """
    g = docs.groupBy("doc_type").agg(
        F.count(F.lit(1)).alias("documents"),
        F.percentile_approx("dwdocsize", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("doc_type", "documents",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99"))


def hourly_imports(docs: DataFrame, ts_col: str = "dwstoredatetime") -> DataFrame:
    """Documents stored per clock hour (UTC wall clock): (hour_start, files)."""
    ts = F.col(ts_col)
    return (docs.filter(ts.isNotNull())
            .groupBy(hour_start(ts).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("files")))


def import_volume_forecast(docs: DataFrame, horizon_days: int = 7, half_life_weeks: float = 4,
                           ts_col: str = "dwstoredatetime",
                           as_of: dt.datetime | None = None) -> DataFrame:
    """Forecast hourly imports for the ``horizon_days`` after the last stored hour
    (or after ``as_of``, using only the history up to it).

    Model: the volume of the last week, spread over the hours of the week by each
    hour's share of the whole history. A week counts half as much as one
    ``half_life_weeks`` later, so old imports fade but never drop out. Output: one
    row per future hour with the forecast and the number of weeks of history.
    """
    hourly = hourly_imports(docs, ts_col)
    if as_of is not None:
        hourly = hourly.filter(F.col("hour_start") <= ntz_literal(as_of))
    last_hour = hourly.agg(F.max("hour_start")).scalar()
    weeks_back = F.floor(F.timestamp_diff("HOUR", F.col("hour_start"), last_hour) / 168)
    hist = hourly.withColumn("weeks_back", weeks_back).withColumn(
        "weighted", F.col("files") * F.pow(F.lit(0.5), F.col("weeks_back") / half_life_weeks))
    profile = hist.groupBy(F.dayofweek("hour_start").alias("dow"), F.hour("hour_start").alias("hod")
                           ).agg(F.sum("weighted").alias("slot"))
    total = hist.agg(
        F.max("hour_start").alias("last_hour"), F.sum("weighted").alias("all_slots"),
        F.sum(F.when(F.col("weeks_back") == 0, F.col("files"))).alias("last_week"),
        (F.max("weeks_back") + 1).cast("int").alias("history_weeks"))
    hour = F.make_dt_interval(F.lit(0), F.lit(1))
    future = total.select("all_slots", "last_week", "history_weeks", F.explode(F.sequence(
        F.col("last_hour") + hour, F.col("last_hour") + F.make_dt_interval(F.lit(horizon_days)),
        hour)).alias("forecast_hour"))
    f = (future.withColumn("dow", F.dayofweek("forecast_hour"))
         .withColumn("hod", F.hour("forecast_hour"))
         .join(profile, ["dow", "hod"], "left"))
    share = F.coalesce(F.col("slot") / F.col("all_slots"), F.lit(0.0))
    return f.select(
        F.col("forecast_hour").cast("timestamp_ntz").alias("forecast_hour"),
        F.round(share * F.col("last_week"), 3).alias("forecast_files"),
        "history_weeks").orderBy("forecast_hour")
