r"""Trees of host files: reading what was collected from hosts, writing what goes back.

Files of application hosts are kept as one folder per host whose sub-folders
mirror the host's drives::

    <root>/<host>/C/Program Files/Paperloom/Web/Paperloom.DAL.dll.config

Characters that a file name or a reader of files cannot take are escaped as in
``%2F``, so any host and Windows path can be told back exactly. ``%00`` stands
for an empty part of a path, and at the end of the first part for "no drive".
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.sources.listing import below, one_spelling

#: A leading dot or underscore would hide a file from Spark.
ESCAPED = re.compile(r'[\\/%:*?"<>|\x00-\x1f\x7f]|^[._]')

#: Names that Spark's file sources leave out.
HIDDEN = re.compile(r"^\.|^_(?!metadata|common_metadata)[^=]*$|^(?!_metadata|_common_metadata).*\._COPYING_$", re.S)

LISTED = pa.schema([("file", pa.string()), ("size", pa.int64()), ("ms", pa.int64())])

#: A task hands files on once it holds so many bytes of them.
HELD_BYTES = 1 << 26


def _escape(name: str) -> str:
    return ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", name) or "%00"


def tree_path(host: str, path: str) -> str:
    """Where a host's file lies below the root of a tree."""
    drive, *rest = path.split("\\")
    first = drive[:-1] if re.fullmatch("[^:]+:", drive) else None
    first = _escape(first) if first else _escape(drive).removesuffix("%00") + "%00"
    return "/".join([_escape(host), first, *map(_escape, rest)])


def _unescape(text: Column) -> Column:
    """Undo percent escapes; a text with other percent signs stays as it is."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _open(path: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _entries(fs: arrow_fs.FileSystem, root: str, folder: str) -> Iterator[dict]:
    """What lies in a folder of a tree, by its path below ``root``; folders have no size."""
    for e in fs.get_file_info(arrow_fs.FileSelector("/".join(filter(None, (root, folder))))):
        if not HIDDEN.search(e.base_name):
            yield {"file": "/".join(filter(None, (folder, e.base_name))),
                   "size": e.size if e.is_file else None,
                   "ms": e.mtime_ns // 1_000_000 if e.is_file else None}


def _list_in_tasks(spark: SparkSession, root: str) -> DataFrame:
    """``file, size, modified`` of every file, by its path below ``root``.

    One task lists the hosts, then each host's folders are walked by one task. No
    process holds the whole list, and the number of tasks doesn't follow that of files.
    """
    def batches(entries: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        for some in itertools.batched(entries, 10_000):
            yield pa.RecordBatch.from_pylist(list(some), LISTED)

    def list_hosts(start: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in start:
            yield from batches(_entries(*_open(root), ""))

    def walk(hosts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, top = _open(root)

        def files(entry: dict) -> Iterator[dict]:
            if entry["size"] is not None:
                yield entry
            else:
                for e in _entries(fs, top, entry["file"]):
                    yield from files(e)

        yield from batches(f for batch in hosts for host in batch.to_pylist() for f in files(host))

    columns, tasks = "file string, size long, ms long", int(spark.conf.get("spark.sql.shuffle.partitions"))
    hosts = spark.range(0, 1, 1, 1).mapInArrow(list_hosts, columns).repartition(tasks, "file")
    # One host may have most of the files: they are dealt out anew to be read.
    return hosts.mapInArrow(walk, columns).repartition(tasks, "file").select(
        "file", "size", F.when(F.col("size") > 0, F.timestamp_millis("ms")).alias("modified"))


def _bytes_of(file: Column, root: str) -> Column:
    """The bytes of files named by their paths below ``root``; of no name, NULL."""
    def read(names: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, top = _open(root)
        for some in names:
            held, size = [], 0
            for name in some.to_pylist():
                if name is None:
                    held.append(None)
                    continue
                with fs.open_input_stream(f"{top}/{name}", compression=None) as source:
                    held.append(source.read())
                size += len(held[-1])
                if size >= HELD_BYTES:
                    yield pa.array(held, pa.binary())
                    held, size = [], 0
            yield pa.array(held, pa.binary())

    return F.arrow_udf(read, "binary")(file)


def _list_with_spark(spark: SparkSession, root: str, glob: str | None) -> DataFrame:
    """``file, size, modified, content`` of every file, by its path below ``root``.

    Spark's ``binaryFile`` lists empty files but gives no rows for them; they are
    added from the listing.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.load(root)
    file = one_spelling(F.col("_metadata.file_path")).alias("file")
    every = spark.createDataFrame([(f,) for f in raw.inputFiles()], "file string").select(
        one_spelling(F.col("file")).alias("file"))
    empty = every.join(raw.select(file), "file", "left_anti").select(
        "file", F.lit(0).cast("long").alias("length"), F.lit(None).cast("timestamp").alias(
            "modificationTime"), F.lit(b"").alias("content"))
    rows = raw.select(file, "length", "modificationTime", "content").unionByName(empty)
    return rows.select(_unescape(below(spark, F.col("file"), root)).alias("file"), F.col("length").alias("size"),
                       F.col("modificationTime").alias("modified"), "content")


def _is_open_to_tasks(root: str) -> bool:
    """Whether Arrow finds a folder there; some stores are known to Spark only."""
    try:
        fs, folder = _open(root)
        return fs.get_file_info(folder).type == arrow_fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _host_rows(files: DataFrame, content: Column) -> DataFrame:
    """``host, path, size, modified, content`` of files listed by their paths below a tree's root."""
    parts = F.split("file", "/", 3)
    nothing = F.lit("\0")
    first = _unescape(F.get(parts, 1))
    drive = F.when(F.endswith(first, nothing), F.replace(first, nothing, F.lit(""))).otherwise(
        F.concat(first, F.lit(":")))
    rest = F.replace(_unescape(F.replace(F.get(parts, 2), F.lit("/"), F.lit("\\"))), nothing, F.lit(""))
    host = F.replace(_unescape(F.get(parts, 0)), nothing, F.lit(""))
    return files.select(host.alias("host"), F.concat_ws("\\", drive, rest).alias("path"), "size",
                        F.col("modified").cast("timestamp_ntz").alias("modified"), content.alias("content"))


def read_host_tree(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """``host, path, size, modified, content`` of every file below ``root``.

    Files are listed and read in tasks, contents only if used. Empty files have no
    time of modification. A store that only Spark can open is listed by Spark's
    ``binaryFile`` source, which keeps all paths in the driver.
    """
    if not _is_open_to_tasks(root):
        return _host_rows(_list_with_spark(spark, root, glob), F.col("content"))
    files = _list_in_tasks(spark, root)
    if glob:
        pattern = spark._jvm.org.apache.hadoop.fs.GlobPattern(glob).compiled().pattern()
        files = files.filter(F.regexp_extract("file", "[^/]*$", 0).rlike(f"(?s)^(?:{pattern})$"))
    return _host_rows(files, _bytes_of(F.col("file"), root))


def read_config_trees(spark: SparkSession, root: str) -> DataFrame:
    """All files of the trees as :func:`read_host_tree`, but only configurations with their bytes.

    The other files, libraries among them, are listed and never opened.
    """
    if _is_open_to_tasks(root):
        config = F.lower("file").rlike(r"[^/]\.config[^/]*$")
        return _host_rows(_list_in_tasks(spark, root), _bytes_of(F.when(config, F.col("file")), root))
    configs = read_host_tree(spark, root, glob="?*.[cC][oO][nN][fF][iI][gG]*")
    others = read_host_tree(spark, root).filter(~F.lower("path").rlike(r"[^\\]\.config[^\\]*$"))
    return configs.unionByName(others.withColumn("content", F.lit(None).cast("binary")))


def write_host_tree(files: DataFrame, root: str) -> int:
    """Write ``host, path, content`` rows as the files of a new tree at ``root``; returns their number.

    Tasks write the files into a draft beside ``root``. The tree appears there by
    one rename when all are written, or not at all. Rows that name the same file
    must be equal. ``root`` must not exist; no rows give an empty folder.
    """
    draft = f"{root.rstrip('/')}.draft-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of several attempts at a task, each writes whole files elsewhere and moves them in.
        fs, folder = _open(draft)
        own = f"{folder}/attempts/{uuid.uuid4().hex}"
        fs.create_dir(own)
        for batch in batches:
            for host, path, content in zip(*(c.to_pylist() for c in batch.columns)):
                target = f"{folder}/tree/{tree_path(host, path)}"
                with fs.open_output_stream(f"{own}/file") as out:
                    out.write(content or b"")
                fs.create_dir(target.rpartition("/")[0])
                fs.move(f"{own}/file", target)
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["files"])

    fs, folder = _open(draft)
    target = _open(root)[1]
    if fs.get_file_info(target).type != arrow_fs.FileType.NotFound:
        raise FileExistsError(root)
    fs.create_dir(f"{folder}/tree")
    try:
        n = (files.select("host", "path", F.col("content").cast("binary")).mapInArrow(write, "files long")
             .agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0])
        fs.move(f"{folder}/tree", target)
    finally:
        fs.delete_dir(folder)  # this run's own draft
    return n
