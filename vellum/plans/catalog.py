"""Catalog jobs: column lookup, key tables, key search, bulk key location, ingest checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.operators import catalog as ops
from vellum.sources.listing import has_footer, list_files, parquet_rows, table_of_file
from vellum.sources.schemas import kept_schemas, read_schemas
from vellum.sources.snapshot import read_snapshot
from vellum.sources.tables import (CATALOG_PREFIX, INSTALLATION_TABLES, declared_schema, read_table,
                                   stored_table, table_names, table_path)

# Where a table lives, (database, schema), unless it is in the system database.
SYSTEM_PLACE = ("sys", "dbo")
PLACEMENT = {
    "cabinet_docs": ("data", "dbo"),
    "server_log": ("server", "dbo"),
    "host_files": ("hosts", "dbo"),
}


def installation_catalog_tables(spark: SparkSession, root: str,
                                store: str | None = None) -> list[ops.AnyTable]:
    """Every table found on storage, known or not, with the schema it has there.

    With a ``store`` folder the schemas are kept there, and only tables whose
    files changed since are opened again. Tables of the session catalog have
    their schemas in it already.
    """
    names = table_names(spark, root)
    if store and not root.startswith(CATALOG_PREFIX):
        schemas, _ = kept_schemas(spark, root, names, store)
    else:
        schemas = read_schemas(spark, root, names)

    def reader(name: str) -> Callable[[], DataFrame]:
        if root.startswith(CATALOG_PREFIX):
            return lambda: stored_table(spark, root, name)
        return lambda: spark.read.schema(schemas[name]).parquet(table_path(root, name))

    return [ops.UnopenedTable(*PLACEMENT.get(n, SYSTEM_PLACE), n, schemas[n], reader(n))
            for n in names]


def find_columns(spark: SparkSession, root: str, column: str = "uid",
                 store: str | None = None) -> DataFrame:
    """Every column of that name across the installation's tables, with its type."""
    cat = ops.catalog_frame(spark, installation_catalog_tables(spark, root, store))
    return ops.find_columns(cat, column)


def key_tables(spark: SparkSession, root: str, column: str = "uid",
               store: str | None = None) -> DataFrame:
    """Tables carrying an integer key column of that name."""
    cat = ops.catalog_frame(spark, installation_catalog_tables(spark, root, store))
    return ops.key_tables(cat, column)


def snapshot_key_search(spark: SparkSession, path: str, value: int, column: str = "uid") -> DataFrame:
    """Rows holding ``value`` in the key column, per table of a snapshot.

    Snapshots carry a Bloom filter of each key column, so parts of the files that
    lack the value are not read even where its neighbours are all around.
    """
    tables = [ops.CatalogTable(*PLACEMENT.get(n, SYSTEM_PLACE), n, df)
              for n, df in read_snapshot(spark, path).items()]
    return ops.find_key(spark, tables, value, column)[0]


def uid_search_with_candidates(spark: SparkSession, root: str, value: int = 3,
                               column: str = "uid") -> tuple[DataFrame, DataFrame]:
    """Key search; returns (matches per table, candidate tables)."""
    return ops.find_key(spark, installation_catalog_tables(spark, root), value, column)


def uid_search(spark: SparkSession, root: str, value: int = 3) -> DataFrame:
    """Rows holding the user id, per table with an integer uid column."""
    return uid_search_with_candidates(spark, root, value)[0]


def bulk_uid_locate(spark: SparkSession, root: str) -> DataFrame:
    """Where the uids of all inactive accounts still appear."""
    accounts = read_table(spark, root, "accounts")
    ids = accounts.filter(F.col("active") == 0).select("uid")
    return ops.locate_keys(ids, installation_catalog_tables(spark, root))


def installation_table_sizes(spark: SparkSession, root: str,
                             tables: list[str] | None = None) -> DataFrame:
    """Rows and bytes that each table really takes on disk, largest first.

    ``root`` is a folder of Parquet tables. File sizes come from the listing and
    row counts from the files' footers, all tables in one pass; values are never
    read. A table without files is reported with zeros, a broken file is counted
    as unreadable.
    """
    names = tables or INSTALLATION_TABLES
    wanted = spark.createDataFrame([(n,) for n in names], "table_name string")
    paths = [table_path(root, n) for n in names if n in set(table_names(spark, root))]
    if not paths:
        none = "table_name string, size bigint, rows bigint, readable boolean"
        return ops.stored_footprint(spark.createDataFrame([], none), wanted)
    name = table_of_file(spark, F.col("file"), root)
    files = (list_files(spark, *paths).join(parquet_rows(spark, *paths), "file", "left")
             .select("file", name.alias("table_name"), "size", F.coalesce("rows", F.lit(0)).alias("rows")))
    # A file without rows is empty or broken; there are few of them.
    broken = [f for (f,) in files.filter("rows = 0").select("file").collect() if not has_footer(spark, f)]
    readable = ~F.col("file").isin(broken) if broken else F.lit(True)
    return ops.stored_footprint(files.withColumn("readable", readable), wanted)


VALIDATION_SCHEMA = ("table_name string, rows bigint, repeated_rows bigint, null_first bigint, "
                     "schema_ok boolean")


def _same_columns(found: T.StructType, declared: T.StructType) -> bool:
    return ([(f.name, f.dataType) for f in found.fields]
            == [(f.name, f.dataType) for f in declared.fields])


def table_counts(name: str, df: DataFrame, schema_ok: bool) -> DataFrame:
    """One report row: rows, exact repeats and NULL first keys.

    A 64-bit hash of every row is counted first (combined before the shuffle);
    that one result gives the totals and the hashes that occur more than once.
    Only rows with such a hash are compared whole, so rows that merely share a
    hash are never taken for repeats.
    """
    columns = [f"c{i}" for i in range(len(df.columns))]
    rows = df.toDF(*columns).withColumn("hash", F.xxhash64(*columns))
    hashes = rows.groupBy("hash", F.col("c0").isNull().alias("no_key")).agg(
        F.count(F.lit(1)).alias("n"))
    shared = hashes.filter(F.col("n") > 1).select("hash")
    copies = rows.join(shared, "hash", "left_semi").groupBy(*columns).agg(
        (F.count(F.lit(1)) - 1).alias("extra"))
    return hashes.agg(F.sum("n").alias("rows"),
                      F.sum(F.when(F.col("no_key"), F.col("n"))).alias("null_first")).select(
        F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce(copies.agg(F.sum("extra")).scalar(), F.lit(0)).alias("repeated_rows"),
        F.coalesce("null_first", F.lit(0)).alias("null_first"), F.lit(schema_ok).alias("schema_ok"))


def _schema_of_all_files(spark: SparkSession, root: str, name: str) -> T.StructType:
    """The columns of a table over all its files; fails where two files disagree on a type."""
    if root.startswith(CATALOG_PREFIX):
        return stored_table(spark, root, name).schema
    return spark.read.option("mergeSchema", True).parquet(table_path(root, name)).schema


def ingest_validation_report(spark: SparkSession, root: str,
                             tables: list[str] | None = None) -> DataFrame:
    """Row counts, repeats and NULL first keys per table, and whether its schema is as declared.

    A table that is missing or unreadable, or whose files disagree on a
    column's type, is reported (rows 0, schema_ok false) instead of failing
    the run. The tables run as one union plan.
    """
    parts = []
    for name in tables or INSTALLATION_TABLES:
        declared = declared_schema(name) if name in INSTALLATION_TABLES else None
        try:
            found = _schema_of_all_files(spark, root, name)
        except Exception:  # missing folder, unreadable footer or conflicting files
            parts.append(spark.createDataFrame([(name, 0, 0, 0, False)], VALIDATION_SCHEMA))
            continue
        ok = declared is not None and _same_columns(found, declared)
        df = read_table(spark, root, name) if ok else stored_table(spark, root, name)
        parts.append(table_counts(name, df, ok))
    return ops._union_all(parts)
