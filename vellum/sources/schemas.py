"""Table schemas kept between runs, so that a lookup opens only tables that changed.

A table's state is a number computed from the names, sizes and times of its
files. It is stored beside the table's columns. A later run lists the files
again, which is one Spark job for all tables, and compares the states.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vellum.sources.listing import one_spelling, table_of_file
from vellum.sources.tables import stored_table, table_path
from vellum.sources.versioned import VersionedTable

#: Tables opened at once; each waits for storage, not for a processor.
OPENED_AT_ONCE = 16

KEPT_SCHEMA = "table_name string, state bigint, columns string"


def table_states(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """``table_name, state`` of the named tables; the state differs once any file does."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([table_path(root, n) for n in names]).select("_metadata"))
    file = one_spelling(F.col("_metadata.file_path"))
    change = F.xxhash64(file, "_metadata.file_size", "_metadata.file_modification_time")
    return files.groupBy(table_of_file(spark, file, root).alias("table_name")).agg(
        F.bit_xor(change).alias("state"))


def read_schemas(spark: SparkSession, root: str, names: list[str]) -> dict[str, StructType]:
    """The stored columns of each table, several tables opened at once."""
    with ThreadPoolExecutor(OPENED_AT_ONCE) as pool:
        return dict(zip(names, pool.map(lambda n: stored_table(spark, root, n).schema, names)))


def kept_schemas(spark: SparkSession, root: str, names: list[str],
                 store: str) -> tuple[dict[str, StructType], list[str]]:
    """The columns of each table, and which tables had to be opened for them.

    ``store`` is a folder that holds the schemas of one ``root``. It gets a new
    version when a table was added, changed or removed. Of two runs that do so at
    the same time, one fails and can be repeated.
    """
    table = VersionedTable(spark, store)
    version, _, kept = table.latest()
    known = {r.table_name: r for r in kept.collect()} if kept is not None else {}
    states = {r.table_name: r.state for r in table_states(spark, root, names).collect()} if names else {}
    same = [n for n in names if n in known and known[n].state == states.get(n)]
    changed = [n for n in names if n not in set(same)]
    schemas = {n: StructType.fromJson(json.loads(known[n].columns)) for n in same}
    schemas |= read_schemas(spark, root, changed)
    if changed or len(known) != len(names):
        rows = [(n, states.get(n), schemas[n].json()) for n in names]
        table.commit(0 if version is None else version + 1, spark.createDataFrame(rows, KEPT_SCHEMA))
    return schemas, changed
