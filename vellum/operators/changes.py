"""Bulk changes as pure functions from the old table state to the new one.

Each operator returns new DataFrames; publishing them is left to
:func:`vellum.sources.snapshot.write_snapshot`. Filters keep rows with a NULL
key, because a SQL ``DELETE ... WHERE key BETWEEN`` never removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _removed(key, lo: int, hi: int):
    return key.isNotNull() & key.between(lo, hi)


def in_key_range(df: DataFrame, lo: int, hi: int, column: str = "uid") -> DataFrame:
    """The rows whose key lies in [lo, hi]."""
    return df.filter(_removed(F.col(column), lo, hi))


def outside_key_range(df: DataFrame, lo: int, hi: int, column: str = "uid") -> DataFrame:
    """All other rows, those without a key included."""
    return df.filter(~_removed(F.col(column), lo, hi))


def purge_key_range(tables: list[tuple[str, DataFrame]], lo: int, hi: int,
                    column: str = "uid") -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove keys in [lo, hi] from every table; returns (new tables, per-table counts).

    The counts are one union of per-table global aggregates (one scan each).
    """
    new, parts = {}, []
    for name, df in tables:
        k = F.col(column)
        new[name] = outside_key_range(df, lo, hi, column)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_before"),
                            F.count_if(_removed(k, lo, hi)).alias("rows_removed"))
                     .select(F.lit(name).alias("table_name"), "rows_before", "rows_removed"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    counts = counts.select("table_name", F.col("rows_before").cast("bigint"),
                           F.col("rows_removed").cast("bigint"),
                           (F.col("rows_before") - F.col("rows_removed")).cast("bigint")
                           .alias("rows_after"))
    return new, counts


def reassign_owner(profile_users: DataFrame, uid: int) -> DataFrame:
    """Set ``uid`` on every ownership row; no condition, no de-duplication."""
    return profile_users.withColumn("uid", F.lit(uid).cast(profile_users.schema["uid"].dataType))


def grant_owner(profile_users: DataFrame, uid: int) -> DataFrame:
    """Add (profile_id, uid) for every profile that has no such row; keep all existing rows."""
    owned = profile_users.filter(F.col("uid") == uid).select("profile_id")
    missing = (profile_users.select("profile_id").distinct()
               .join(owned, "profile_id", "left_anti")
               .withColumn("uid", F.lit(uid).cast(profile_users.schema["uid"].dataType)))
    return profile_users.unionByName(missing.select(*profile_users.columns))


def purge_retried_tasks(tasks: DataFrame) -> DataFrame:
    """Keep tasks never retried: trycount NULL, zero or negative."""
    return tasks.filter(F.coalesce(F.col("trycount"), F.lit(0)) <= 0)


def restore_settings(settings: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Put saved settings back by guid (ignoring case); never adds rows.

    The snapshot is reduced to one value per guid key first, so a guid saved
    twice cannot duplicate a row.
    """
    snap = (snapshot.groupBy(F.lower("guid").alias("guid_key"))
            .agg(F.min_by("settings", "guid").alias("saved"), F.lit(True).alias("hit")))
    j = settings.join(snap, F.lower(settings.guid) == snap.guid_key, "left")
    return j.select(*[F.when(F.col("hit"), F.col("saved")).otherwise(settings.settings)
                      .alias("settings") if c == "settings" else settings[c]
                      for c in settings.columns])
