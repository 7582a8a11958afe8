"""Declared schemas of an installation's tables and schema-checked readers.

Every job reads its inputs through :func:`read_table`, which applies the
declared schema instead of inferring one, so column pruning and filter
pushdown reach the Parquet scan and a file with a conflicting physical type
fails the read instead of flowing on with the wrong type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas, one per table of the installation, in the order of the
# data dictionary: user directory, access model, audit log, cabinet index,
# task queue, system settings, server log, host file listing, and the small
# tables of the installation itself (versions, organizations, users, setup).
TABLE_DDL = {
    "accounts": "uid bigint, shortname string, name string, email string, active int, "
                "password_change timestamp_ntz",
    "access_roles": "rid bigint, name string, active int",
    "access_groups": "gid bigint, name string, active int",
    "group_roles": "gid bigint, rid bigint",
    "account_roles": "uid bigint, rid bigint",
    "account_groups": "uid bigint, gid bigint",
    "settings_audit": "audit_id bigint, object_type int, event_type int, object_name string, "
                      "user_initiated string, event_logged_date timestamp_ntz, event_data string",
    "cabinet_docs": "dwdocid bigint, dwstoredatetime timestamp_ntz, dwstoreuser string, "
                    "dwmoddatetime timestamp_ntz, dwmoduser string, dwextension string, "
                    "dwpagecount int, dwdocsize bigint, doc_type string, title string",
    "task_queue": "id bigint, task_type string, trycount int, created timestamp_ntz, uid bigint, "
                  "last_error string",
    "system_settings": "guid string, type string, settings string, modified timestamp_ntz",
    "server_log": "log_date timestamp_ntz, process_info string, text string",
    "host_files": "host string, path string, size bigint, modified timestamp_ntz, content binary",
    "org_versions": "version string",
    "organizations": "guid string, organization string",
    "system_users": "name string, user_id bigint",
    "server_setup": "key string, value string",
}

# Shared tables that some stand-in inputs are derived from.
EXTRA_DDL = {
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
              "o_orderdate timestamp_ntz, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
                "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
                "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz",
}

INSTALLATION_TABLES = list(TABLE_DDL)


def declared_schema(name: str) -> T.StructType:
    ddl = TABLE_DDL.get(name) or EXTRA_DDL[name]
    return T.StructType.fromDDL(ddl)


CATALOG_PREFIX = "catalog:"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table with the columns it has in storage; ``root`` as for :func:`read_table`."""
    if root.startswith(CATALOG_PREFIX):
        db = root[len(CATALOG_PREFIX):]
        return spark.table(f"{db}.{name}" if db else name)
    return spark.read.parquet(table_path(root, name))


def table_names(spark: SparkSession, root: str) -> list[str]:
    """Every table found below ``root``, whether or not this library declares it."""
    if root.startswith(CATALOG_PREFIX):
        db = root[len(CATALOG_PREFIX):]
        found = spark.catalog.listTables(db or None)
        return sorted(t.name for t in found if not (db and t.isTemporary))
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    listing = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = [s.getPath().getName() for s in listing]
    return sorted(n[:-len(".parquet")] for n in names if n.endswith(".parquet"))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    ``root`` is a folder of Parquet tables (``<root>/<name>.parquet``) or
    ``catalog:<database>`` for tables registered in the session catalog
    (``catalog:`` alone reads the current database). Catalog tables are
    checked against the declared columns and types and projected to them.
    """
    if root.startswith(CATALOG_PREFIX):
        df = stored_table(spark, root, name)
        schema = declared_schema(name)
        found = {f.name: f.dataType for f in df.schema.fields}
        bad = [f.name for f in schema.fields if found.get(f.name) != f.dataType]
        if bad:
            raise ValueError(f"table {name}: columns missing or of another type: {bad}")
        return df.select(*[f.name for f in schema.fields])
    return spark.read.schema(declared_schema(name)).parquet(table_path(root, name))


class TableSet:
    """Lazy, cached access to the tables of one installation folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        return self[name]


def load_tables(spark: SparkSession, root: str) -> TableSet:
    """All tables of an installation folder, read on first use."""
    return TableSet(spark, root)
