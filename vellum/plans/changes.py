"""Bulk-change jobs: compute the new table state, publish it as one snapshot, report.

Snapshots go below the caller's ``out_base`` or, by default, a fresh run
folder below the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import changes as ops
from vellum.operators import catalog as catalog_ops
from vellum.operators.catalog import _union_all
from vellum.plans.catalog import installation_catalog_tables
from vellum.session import new_run_dir
from vellum.sources.snapshot import Amended, read_snapshot, write_snapshot
from vellum.sources.tables import CATALOG_PREFIX, read_table, table_path

# User-keyed tables of the purge, in deletion order: the account itself last.
PURGE_TABLES = ["account_roles", "account_groups", "accounts"]
PURGE_RANGE = (1000, 1999)


def _none_left(held) -> Callable[[dict[str, DataFrame]], None]:
    """A check of written tables: fails if ``held(table)`` finds a row in any of them."""
    def verify(written: dict[str, DataFrame]) -> None:
        left = [held(df).select(F.lit(name).alias("table")) for name, df in written.items()]
        found = _union_all(left).limit(1).collect()
        if found:
            raise AssertionError(f"purged ids remain in the new state of {found[0][0]}")
    return verify


#: Beyond this many files to replace, a table is written anew instead of listing them.
MOST_REPLACED = 10_000


def without_rows(root: str, name: str, df: DataFrame, removed: Callable[[DataFrame], DataFrame],
                 left: Callable[[DataFrame], DataFrame]) -> DataFrame | Amended:
    """The table without some rows, of which only files that hold such rows are rewritten.

    ``removed`` and ``left`` split rows of the table ``df`` in two. Tables of the session
    catalog are written whole, because their files are managed there.
    """
    if root.startswith(CATALOG_PREFIX):
        return left(df)
    file = "_metadata.file_path"
    held = removed(df.select("*", F.col(file).alias("__file"))).select("__file").distinct()
    files = [f for (f,) in held.limit(MOST_REPLACED + 1).collect()]
    if len(files) > MOST_REPLACED:
        return left(df)
    return Amended(table_path(root, name), files, left(df.filter(F.col(file).isin(files))))


def purge_uid_range(spark: SparkSession, root: str, lo: int = PURGE_RANGE[0],
                    hi: int = PURGE_RANGE[1], out_base: str | None = None,
                    tables: list[str] | None = None) -> DataFrame:
    """Remove uids in [lo, hi] from every user-keyed table, as one new snapshot.

    Files without such ids are taken over as they are. Returns per-table counts.
    The new state is searched for any id in the range before the snapshot
    becomes visible.
    """
    old = [(n, read_table(spark, root, n)) for n in tables or PURGE_TABLES]
    _, counts = ops.purge_key_range(old, lo, hi)
    new = {n: without_rows(root, n, df, lambda rows: ops.in_key_range(rows, lo, hi),
                           lambda rows: ops.outside_key_range(rows, lo, hi)) for n, df in old}
    write_snapshot(spark, new, out_base or new_run_dir(spark, "purge_uid_range"),
                   verify=_none_left(lambda df: df.filter(F.col("uid").between(lo, hi))))
    return counts


def purge_inactive_accounts(spark: SparkSession, root: str,
                            out_base: str | None = None) -> DataFrame:
    """Remove inactive accounts from every table that carries user ids, as one new snapshot.

    The tables are those found below ``root`` with an integer uid column, so a
    table added later is purged too. Rows without a uid stay. Returns, per
    table, the rows before, removed and after, counted on the tables as written.
    """
    found = catalog_ops.tables_with_key(installation_catalog_tables(spark, root), "uid")
    ids = (read_table(spark, root, "accounts").filter(F.col("active") == 0)
           .select(F.col("uid").alias("purged")).distinct())
    before = {t.name: t.frame for t in found}
    path = write_snapshot(
        spark, {n: without_rows(root, n, df,
                                lambda rows: rows.join(ids, rows["uid"] == ids["purged"], "left_semi"),
                                lambda rows: rows.join(ids, rows["uid"] == ids["purged"], "left_anti"))
                for n, df in before.items()},
        out_base or new_run_dir(spark, "purge_inactive_accounts"),
        verify=_none_left(lambda df: df.join(ids, df["uid"] == ids["purged"], "left_semi")))
    after = read_snapshot(spark, path)
    return _union_all([
        df.agg(F.count(F.lit(1)).alias("rows_before"))
        .withColumn("rows_after", after[n].agg(F.count(F.lit(1))).scalar())
        .select(F.lit(n).alias("table_name"), "rows_before",
                (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after")
        for n, df in before.items()])


def purge_retried_tasks(spark: SparkSession, root: str, out_base: str | None = None) -> DataFrame:
    """The task queue without retried tasks, published as a snapshot and read back."""
    new = ops.purge_retried_tasks(read_table(spark, root, "task_queue"))
    path = write_snapshot(spark, {"task_queue": new},
                          out_base or new_run_dir(spark, "purge_retried_tasks"))
    return read_snapshot(spark, path)["task_queue"]


SNAPSHOT_TABLES = ["accounts", "account_roles", "account_groups"]


def table_set_snapshot(spark: SparkSession, root: str, out_base: str | None = None,
                       tables: list[str] | None = None) -> DataFrame:
    """Persist a set of tables as one snapshot; report rows written per table (read back)."""
    names = tables or SNAPSHOT_TABLES
    path = write_snapshot(spark, {n: read_table(spark, root, n) for n in names},
                          out_base or new_run_dir(spark, "table_set_snapshot"))
    written = read_snapshot(spark, path)
    return _union_all([df.agg(F.count(F.lit(1)).cast("bigint").alias("rows_written"))
                       .select(F.lit(n).alias("table_name"), "rows_written")
                       for n, df in written.items()])


def publish_owner_change(spark: SparkSession, new_state: DataFrame,
                         out_base: str | None = None) -> DataFrame:
    """Publish a new cabinet-ownership table as a snapshot and return it as written."""
    path = write_snapshot(spark, {"profile_users": new_state},
                          out_base or new_run_dir(spark, "cabinet_owner"))
    return read_snapshot(spark, path)["profile_users"]


def reassign_cabinet_owner(spark: SparkSession, profile_users: DataFrame, uid: int = 1,
                           out_base: str | None = None) -> DataFrame:
    """Make ``uid`` the owner on every ownership row, published as a new snapshot."""
    return publish_owner_change(spark, ops.reassign_owner(profile_users, uid), out_base)


def grant_cabinet_owner(spark: SparkSession, profile_users: DataFrame, uid: int = 1,
                        out_base: str | None = None) -> DataFrame:
    """Give ``uid`` ownership of every profile, keeping existing owners; new snapshot."""
    return publish_owner_change(spark, ops.grant_owner(profile_users, uid), out_base)


def restore_settings(spark: SparkSession, root: str, saved: DataFrame) -> DataFrame:
    """System settings with the saved documents put back by guid."""
    return ops.restore_settings(read_table(spark, root, "system_settings"), saved)
