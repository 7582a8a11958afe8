"""Files as they lie on storage: every one of them, with its size, and what Parquet footers say.

Spark's file sources skip empty files, but their listing has them. Paths are
URIs, escaped as in ``_metadata.file_path``, so that the results can be joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.sources.snapshot import file_system


def one_spelling(uri: Column) -> Column:
    """Local files appear as ``file:/x`` and as ``file:///x``; keep the first form."""
    return F.regexp_replace(uri, "^file:/+", "file:/")


def below(spark: SparkSession, uri: Column, root: str) -> Column:
    """The part of an escaped file URI after the folder ``root``, still escaped."""
    fs, path = file_system(spark, root)
    folder = fs.makeQualified(path).toUri().getRawPath().rstrip("/")
    return F.regexp_replace(uri, r"^[^:/]+:(//[^/]*)?\Q" + folder + r"\E/+", "")


def table_of_file(spark: SparkSession, uri: Column, root: str) -> Column:
    """The table that a file belongs to: ``x`` for ``<root>/x.parquet`` and all files below it."""
    name = F.regexp_extract(below(spark, uri, root), r"^([^/]*)\.parquet(/|$)", 1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """``file, size`` of every file below the paths, subfolders and empty files included.

    Names that start with '_' or '.' are no data and left out. No content is read.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([*paths])
    every = spark.createDataFrame([(f,) for f in found.inputFiles()], "file string")
    sizes = found.select(F.col("_metadata.file_path").alias("file"), "length")
    return (every.select(one_spelling(F.col("file")).alias("file"))
            .join(sizes.withColumn("file", one_spelling(F.col("file"))), "file", "left")
            .select("file", F.coalesce("length", F.lit(0)).alias("size")))


def parquet_rows(spark: SparkSession, *paths: str) -> DataFrame:
    """``file, rows`` of every Parquet file that holds rows, in one job for all tables.

    No column is read, so each task only opens its files' footers. Files that are
    not valid Parquet are skipped.
    """
    scan = (spark.read.schema("no_column int").option("recursiveFileLookup", True)
            .option("ignoreCorruptFiles", True).parquet(*paths))
    return scan.groupBy(one_spelling(F.col("_metadata.file_path")).alias("file")).agg(
        F.count("*").alias("rows"))


def has_footer(spark: SparkSession, uri: str) -> bool:
    """Whether a single file is valid Parquet."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        path, spark._jsc.hadoopConfiguration())
    try:
        jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source).close()
        return True
    except Exception:  # no footer, or one that cannot be parsed
        return False
