"""Catalog-wide analysis: where a column or a key lives, and what the tables weigh.

The catalog is a small metadata DataFrame built from table schemas (Parquet
footers), never from table data. Key searches then run as one union plan of
per-table aggregates with the key filter pushed into every scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType([
    T.StructField("database", T.StringType()),
    T.StructField("TABLE_SCHEMA", T.StringType()),
    T.StructField("TABLE_NAME", T.StringType()),
    T.StructField("COLUMN_NAME", T.StringType()),
    T.StructField("DATA_TYPE", T.StringType()),
    T.StructField("ORDINAL_POSITION", T.IntegerType()),
])

INTEGER_TYPES = ("int", "bigint")


@dataclass(frozen=True)
class CatalogTable:
    """A table placed in a database and schema, with its data."""
    database: str
    schema: str
    name: str
    frame: DataFrame

    @property
    def columns(self) -> T.StructType:
        return self.frame.schema


@dataclass(frozen=True)
class UnopenedTable:
    """A table whose columns are known; its files are looked up only when its data is used."""
    database: str
    schema: str
    name: str
    columns: T.StructType
    read: Callable[[], DataFrame]

    @cached_property
    def frame(self) -> DataFrame:
        return self.read()


AnyTable = CatalogTable | UnopenedTable


def catalog_frame(spark: SparkSession, tables: list[AnyTable]) -> DataFrame:
    """One row per column of every table: its placement, name and Spark SQL type."""
    rows = [(t.database, t.schema, t.name, f.name, f.dataType.simpleString(), i + 1)
            for t in tables for i, f in enumerate(t.columns.fields)]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def find_columns(catalog: DataFrame, column: str) -> DataFrame:
    """Every column of that name (any case), ordered by schema, table."""
    return (catalog.filter(F.lower("COLUMN_NAME") == column.lower())
            .select("database", "TABLE_SCHEMA", "TABLE_NAME", "COLUMN_NAME", "DATA_TYPE")
            .orderBy("TABLE_SCHEMA", "TABLE_NAME", "database", "COLUMN_NAME"))


def key_tables(catalog: DataFrame, column: str = "uid",
               types: tuple[str, ...] = INTEGER_TYPES) -> DataFrame:
    """Tables with an integer key column of that name: (DatabaseName, SchemaName, TableName)."""
    return (catalog.filter((F.lower("COLUMN_NAME") == column.lower())
                           & F.col("DATA_TYPE").isin(*types))
            .select(F.col("database").alias("DatabaseName"),
                    F.col("TABLE_SCHEMA").alias("SchemaName"),
                    F.col("TABLE_NAME").alias("TableName")).distinct())


def _key_col(df: DataFrame, column: str) -> str:
    for f in df.schema.fields:
        if f.name.lower() == column.lower():
            return f.name
    raise KeyError(column)


def tables_with_key(tables: list[AnyTable], column: str,
                    types: tuple[str, ...] = INTEGER_TYPES) -> list[AnyTable]:
    """The tables that carry an integer column of that name (any case)."""
    out = []
    for t in tables:
        for f in t.columns.fields:
            if f.name.lower() == column.lower() and f.dataType.simpleString() in types:
                out.append(t)
                break
    return out


UID_SEARCH_SCHEMA = "DatabaseName string, SchemaName string, TableName string, MatchCount bigint"


def find_key(spark: SparkSession, tables: list[AnyTable], value: int,
             column: str = "uid") -> tuple[DataFrame, DataFrame]:
    """Rows holding ``value`` in the key column, per candidate table.

    Returns (matches, candidates). Each branch is ``filter(key = value)`` then
    a global count, so the equality reaches each Parquet scan as a pushed
    filter and row groups outside the key's range are skipped.
    """
    cands = tables_with_key(tables, column)
    cand_df = catalog_frame(spark, cands)
    cand_df = key_tables(cand_df, column)
    if not cands:
        return spark.createDataFrame([], UID_SEARCH_SCHEMA), cand_df
    parts = []
    for t in cands:
        k = _key_col(t.frame, column)
        parts.append(t.frame.filter(F.col(k) == F.lit(value)).agg(
            F.count(F.lit(1)).alias("MatchCount")).select(
            F.lit(t.database).alias("DatabaseName"), F.lit(t.schema).alias("SchemaName"),
            F.lit(t.name).alias("TableName"), "MatchCount"))
    return _union_all(parts).filter(F.col("MatchCount") > 0), cand_df


def _union_all(parts: list[DataFrame]) -> DataFrame:
    """Union as a balanced tree, so very wide table sets keep a shallow plan."""
    while len(parts) > 1:
        parts = [parts[i].unionByName(parts[i + 1]) if i + 1 < len(parts) else parts[i]
                 for i in range(0, len(parts), 2)]
    return parts[0]


def locate_keys(ids: DataFrame, tables: list[AnyTable], column: str = "uid") -> DataFrame:
    """For a whole list of ids: (uid, TableName, MatchCount) where a table holds the id.

    Each table is first counted per key (partial aggregation absorbs hot
    keys), then semi-joined to the id list; the optimiser broadcasts the list
    only when its measured size is under the broadcast threshold.
    """
    ids = ids.select(F.col(ids.columns[0]).alias("uid")).distinct()
    parts = []
    for t in tables_with_key(tables, column):
        k = _key_col(t.frame, column)
        counts = (t.frame.filter(F.col(k).isNotNull())
                  .groupBy(F.col(k).cast("bigint").alias("uid"))
                  .agg(F.count(F.lit(1)).alias("MatchCount")))
        parts.append(counts.join(ids, "uid", "left_semi")
                     .select("uid", F.lit(t.name).alias("TableName"), "MatchCount"))
    return _union_all(parts)


# --------------------------------------------------------------------------- storage

def table_footprint(stats: DataFrame) -> DataFrame:
    """Per table: rows of the heap / clustered index (ids 0, 1) and reserved GB of all indexes."""
    g = stats.groupBy("database_name", "schema_name", "table_name").agg(
        F.sum(F.when(F.col("index_id").isin(0, 1), F.col("row_count")).otherwise(0))
        .cast("bigint").alias("total_rows"),
        F.sum("reserved_page_count").cast("decimal(38,0)").alias("pages"))
    # 131,072 pages of 8 KB make a GB; whole numbers round half up exactly once.
    gb = F.expr("cast((pages * 10000 + 65536) div 131072 as decimal(18,0)) / 10000").cast(
        "decimal(18,4)")
    return g.select("database_name", "schema_name", "table_name", "total_rows",
                    gb.alias("total_size_gb"))


def stored_footprint(files: DataFrame, tables: DataFrame) -> DataFrame:
    """Files, rows and bytes of each table in ``tables``, largest first, measured on its files.

    ``files`` has one row per file: ``table_name``, ``size``, ``rows`` and
    ``readable``. An unreadable file counts with its bytes and adds no rows.
    """
    sums = files.groupBy("table_name").agg(
        F.count("*").alias("files"), F.count_if(~F.col("readable")).alias("unreadable_files"),
        F.sum("rows").alias("total_rows"), F.sum("size").alias("total_bytes"))
    # 2^30 bytes make a GB; whole numbers round half up exactly once.
    gb = F.expr("cast((cast(total_bytes as decimal(38,0)) * 10000 + 536870912) div 1073741824 "
                "as decimal(18,0)) / 10000").cast("decimal(18,4)")
    return (tables.join(sums, "table_name", "left").fillna(0)
            .select("table_name", "files", "unreadable_files", "total_rows", "total_bytes",
                    gb.alias("total_size_gb"))
            .orderBy(F.desc("total_bytes"), "table_name"))


def quote_name(c):
    """Bracket-quote an identifier, doubling any ']' inside it."""
    return F.concat(F.lit("["), F.replace(c, F.lit("]"), F.lit("]]")), F.lit("]"))


TRASH_HELP = "https://help.example.test/trash-bin"  # help page on emptying the trash bin
TASK_TABLES = ("DWTasks", "DWExpiredTasks")


def storage_space_report(footprint: DataFrame, data_db: str = "dwdata",
                         system_db: str = "dwsystem") -> DataFrame:
    """Audit (``*_AUD``), trash-bin (``*DWTB*``) and task tables, largest first per database."""
    name = F.col("table_name")
    aud = F.lower(name).endswith("_aud")  # a literal underscore, any case
    trash = F.lower(name).contains("dwtb")
    is_data = (F.col("database_name") == data_db) & (aud | trash)
    is_task = (F.col("database_name") == system_db) & name.isin(*TASK_TABLES)
    truncate = F.concat(F.lit("TRUNCATE TABLE "), quote_name(F.col("schema_name")), F.lit("."),
                        quote_name(name))
    how = (F.when(is_task, truncate).when(aud, truncate).when(trash, F.lit(TRASH_HELP)))
    return (footprint.filter(is_data | is_task)
            .select("database_name", "table_name", how.alias("how_to_shrink"), "total_rows",
                    "total_size_gb")
            .orderBy(F.col("database_name"), F.col("total_size_gb").desc()))
