"""The database server's raw error log files as rows.

An entry is a time, a space, the process, a tab and a text that may run over
several lines::

    2025-01-06 09:00:00.123456 spid51<tab>Login failed ...<CR><LF>more of it<CR><LF>

Spark splits a large file among tasks at line ends. A task puts together the
entries that begin and end in its part. Only the lines around the borders of the
parts are shuffled, to be joined with the entry they continue.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.sources.listing import list_files, one_spelling
from vellum.sources.snapshot import file_system

#: Byte-order marks and the encodings they announce.
MARKS = {b"\xff\xfe": "UTF-16LE", b"\xfe\xff": "UTF-16BE", b"\xef\xbb\xbf": "UTF-8"}
START = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6} ")
LINE_END = "\r\n"

#: An entry that begins and ends in one part of a file, the part's last entry, which may go
#: on in the next one, and the lines before its first entry.
WHOLE, LAST, LEADING = "whole", "last", "leading"
PIECES = "file string, part long, kind string, log_date timestamp_ntz, text string, problem string"


def _entry_time(line: str) -> dt.datetime | None:
    """The time a line begins with, if it starts an entry."""
    if not START.match(line):
        return None
    try:
        return dt.datetime.fromisoformat(line[:26])
    except ValueError:  # digits that are no time
        return None


def _encoding(spark: SparkSession, uri: str) -> str | None:
    """What the first bytes of a file say about its encoding."""
    fs, _ = file_system(spark, uri)
    stream = fs.open(spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri)))
    try:
        head = [stream.read() for _ in range(3)]
    finally:
        stream.close()
    head = bytes(b for b in head if b >= 0)
    return next((name for mark, name in MARKS.items() if head.startswith(mark)), None)


def _pieces(spark: SparkSession, files: list[str], encoding: str) -> DataFrame:
    """Whole entries and border lines of files in one encoding (see ``PIECES``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, kind, time, lines, out = None, LEADING, None, [], []

        def close(new_kind: str) -> None:
            if lines:
                out.append((*place, new_kind, time, LINE_END.join(lines), None))
                lines.clear()

        for batch in batches:
            for file, part, raw in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, part) != place:
                    close(kind)
                    place, kind, time = (file, part), LEADING, None
                try:
                    line = raw.decode(encoding)
                except UnicodeDecodeError as e:
                    out.append((*place, None, None, None, f"{encoding}: {e.reason}"))
                    continue
                if part == 0 and kind == LEADING and not lines:
                    line = line.removeprefix("﻿")
                starts = _entry_time(line)
                if starts:
                    close(WHOLE if kind == LAST else LEADING)
                    kind, time, line = LAST, starts, line[27:]
                lines.append(line)
            yield _batch(out)
            out.clear()
        close(kind)
        yield _batch(out)

    lines = (spark.read.option("encoding", encoding).option("lineSep", LINE_END).text(files)
             .select(one_spelling(F.col("_metadata.file_path")).alias("file"),
                     F.col("_metadata.file_block_start").alias("part"), F.col("value").cast("binary")))
    return lines.mapInArrow(run, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.timestamp("us"), pa.string(), pa.string()]
    columns = [*zip(*rows)] or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["file", "part", "kind", "log_date", "text", "problem"])


def read_error_logs(spark: SparkSession, path: str, staging: str) -> tuple[DataFrame, DataFrame]:
    """Entries of all log files below ``path``, and the files that cannot be decoded.

    Returns ``log_date, process_info, text`` with one row per entry, repeated ones
    kept, and ``file, problem``. A file needs a byte-order mark; one without it, or
    with bytes its encoding does not allow, gives a problem row and no entries.
    Lines before a file's first entry belong to none. An entry without a tab is all
    process. ``staging`` is a new folder for the lines read.

    A file may be larger than a task's memory; an entry and a line may not.
    """
    kinds = {f: _encoding(spark, f) for (f,) in list_files(spark, path).select("file").collect()}
    pieces = spark.createDataFrame([(f, 0, None, None, None, "no byte-order mark")
                                    for f, kind in kinds.items() if kind is None], PIECES)
    for encoding in sorted({*kinds.values()} - {None}):
        files = [_plain_path(spark, f) for f, kind in kinds.items() if kind == encoding]
        pieces = pieces.unionByName(_pieces(spark, files, encoding))
    pieces.write.partitionBy("kind").parquet(staging)
    pieces = spark.read.schema(PIECES).parquet(staging)

    problems = (pieces.filter("problem IS NOT NULL").groupBy("file").agg(F.min("problem").alias("problem")))
    whole = pieces.filter(F.col("kind") == WHOLE).select("file", "log_date", "text")
    # Lines at the beginning of a part continue the last entry that began in an earlier part.
    last = F.col("kind") == LAST
    so_far = Window.partitionBy("file").orderBy("part", last).rowsBetween(Window.unboundedPreceding, 0)
    border = (pieces.filter(F.col("kind").isin(LAST, LEADING))
              .withColumn("owner", F.last(F.when(last, F.col("part")), ignorenulls=True).over(so_far))
              .filter("owner IS NOT NULL"))
    joined = border.groupBy("file", "owner").agg(
        F.max("log_date").alias("log_date"),
        F.array_sort(F.collect_list(F.struct("part", "text"))).alias("lines")).select(
        "file", "log_date", F.array_join(F.col("lines.text"), LINE_END).alias("text"))
    entries = whole.unionByName(joined).join(problems, "file", "left_anti")
    halves = F.split("text", "\t", 2)
    return entries.select("log_date", F.get(halves, 0).alias("process_info"),
                          F.coalesce(F.get(halves, 1), F.lit("")).alias("text")), problems


def _plain_path(spark: SparkSession, uri: str) -> str:
    """A listed file's URI as a path that Spark's readers take, wildcard characters escaped."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri)).toString()
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
