"""Table-set snapshots and CSV reports.

Parquet tables take no row-level UPDATE or DELETE, so a change to a set of
tables is published as a new snapshot folder: every table is written below
it, then a completion marker is written last. Readers only accept snapshots
that carry the marker, so a set of tables appears whole or not at all, and a
job that dies mid-write leaves nothing a reader would pick up. Inputs are
never written over.

A change that touches few files of a large table need not copy the others: the
snapshot then refers to the old folder, names the files that no longer count,
and holds only the rows that replace them (:class:`Amended`). The old folder
must stay as long as the snapshot is in use.

Key columns get a Bloom filter in every file written here, so that a search for
one key skips the parts of the files that lack it.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MARKER = "_SNAPSHOT_COMPLETE"

#: Columns that rows are looked up by.
KEY_COLUMNS = ("uid",)


@dataclass(frozen=True)
class Amended:
    """A table's new state: the folder ``base`` without the files ``replaced``, plus ``rows``.

    Files are named as in ``_metadata.file_path``.
    """
    base: str
    replaced: list[str]
    rows: DataFrame


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its object."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; it appears with its whole text or not at all.

    The text goes to a file of another name, which is then renamed. An existing
    file is never replaced: the rename fails, so of two writers one wins.
    """
    fs, p = file_system(spark, path)
    draft = p.suffix(f".{uuid.uuid4().hex}.tmp")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    no_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    try:
        files.rename(fs.makeQualified(draft), fs.makeQualified(p), no_options)
    except Exception:
        fs.delete(draft, False)
        raise


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file is there and holds anything (an empty marker marks nothing)."""
    fs, p = file_system(spark, path)
    return bool(fs.exists(p)) and (fs.getFileStatus(p).isDirectory()
                                   or fs.getFileStatus(p).getLen() > 0)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file (a marker) through the Hadoop file system of ``path``."""
    fs, p = file_system(spark, path)
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def new_snapshot_path(base: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base.rstrip('/')}/snapshot-{stamp}-{uuid.uuid4().hex[:12]}"


def key_filters(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> dict[str, str]:
    """Writer options that give the key columns of ``df`` Bloom filters fitted to their values."""
    wanted = {k.lower() for k in keys}
    found = {f"parquet.bloom.filter.enabled#{c}": "true" for c in df.columns if c.lower() in wanted}
    return {**found, "parquet.bloom.filter.adaptive.enabled": "true"} if found else {}


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame | Amended], base: str,
                   counts: dict[str, int] | None = None,
                   verify: Callable[[dict[str, DataFrame]], None] | None = None) -> str:
    """Write all tables into a new snapshot folder below ``base``; marker last.

    Returns the snapshot path. ``counts`` (rows per table) goes into the
    marker when the caller already knows it. ``verify`` gets the tables as
    written; if it raises, the snapshot never becomes visible.
    """
    path = new_snapshot_path(base)
    amended = {}
    for name, table in tables.items():
        df = table
        if isinstance(table, Amended):
            df = table.rows
            amended[name] = {"base": table.base, "replaced": table.replaced,
                             "schema": df.schema.jsonValue()}
        df.write.mode("errorifexists").options(**key_filters(df)).parquet(f"{path}/{name}")
    meta = {"tables": list(tables), "counts": counts or {}, "amended": amended,
            "written_at": dt.datetime.now(dt.timezone.utc).isoformat()}
    if verify is not None:
        verify(_read_tables(spark, path, meta))
    write_text_file(spark, f"{path}/{MARKER}", json.dumps(meta))
    return path


def _read_tables(spark: SparkSession, path: str, meta: dict) -> dict[str, DataFrame]:
    tables = {name: spark.read.parquet(f"{path}/{name}") for name in meta["tables"]}
    for name, change in meta.get("amended", {}).items():
        kept = spark.read.schema(StructType.fromJson(change["schema"])).parquet(change["base"])
        if change["replaced"]:  # a condition on the file's name keeps it out of the scan
            kept = kept.filter(~F.col("_metadata.file_path").isin(change["replaced"]))
        tables[name] = tables[name].unionByName(kept)
    return tables


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/{MARKER}")


def read_snapshot(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Tables of a complete snapshot; a snapshot without its marker counts as absent."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete snapshot at {path}")
    meta = json.loads(read_text_file(spark, f"{path.rstrip('/')}/{MARKER}"))
    return _read_tables(spark, path, meta)


def latest_snapshot(spark: SparkSession, base: str) -> str | None:
    """The newest complete snapshot below ``base`` (incomplete ones are ignored)."""
    fs, p = file_system(spark, base)
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p)
                   if s.getPath().getName().startswith("snapshot-"))
    for name in reversed(names):
        cand = f"{base.rstrip('/')}/{name}"
        if is_complete(spark, cand):
            return cand
    return None


def write_report(df: DataFrame, base: str, name: str, run_ts: dt.datetime | None = None) -> str:
    """Write a report as UTF-8 CSV with a header under a timestamped folder name."""
    ts = (run_ts or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S")
    path = f"{base.rstrip('/')}/{name}_{ts}"
    (df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8")
     .option("quoteAll", True).option("escape", '"').csv(path))
    return path
