"""Ingest-throughput and cabinet-storage jobs over an installation folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vellum.operators import throughput as ops
from vellum.sources.tables import read_table

IMPORT_SINCE = dt.datetime(2025, 2, 1, 4, 0, 0)  # start of the import-speed window
IMPORT_OFFSET_HOURS = -4  # local time of the capture site, no daylight saving


def import_throughput(spark: SparkSession, root: str, since: dt.datetime = IMPORT_SINCE,
                      offset_hours: int = IMPORT_OFFSET_HOURS) -> DataFrame:
    """Documents stored per local hour since the start time, with files per second."""
    return ops.import_throughput(read_table(spark, root, "cabinet_docs"), since, offset_hours)


def import_by_store_user(spark: SparkSession, root: str) -> DataFrame:
    """Daily documents, pages and bytes per storing login."""
    return ops.import_by_store_user(read_table(spark, root, "cabinet_docs"), IMPORT_OFFSET_HOURS)


def import_batches(spark: SparkSession, root: str) -> DataFrame:
    """Import runs of each storing login with their real speed."""
    return ops.import_batches(read_table(spark, root, "cabinet_docs"))


def documents_without_active_owner(spark: SparkSession, root: str) -> DataFrame:
    """Per login without an active account: the documents it stored or changed."""
    return ops.documents_without_active_owner(read_table(spark, root, "cabinet_docs"),
                                              read_table(spark, root, "accounts"))


def cabinet_storage_by_extension(spark: SparkSession, root: str) -> DataFrame:
    """Documents, pages, bytes and largest document per file extension."""
    return ops.cabinet_storage_by_extension(read_table(spark, root, "cabinet_docs"))


def approx_doc_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of document size per document type."""
    return ops.approx_doc_size_quantiles(read_table(spark, root, "cabinet_docs"))


def import_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Hourly import forecast for the next seven days."""
    return ops.import_volume_forecast(read_table(spark, root, "cabinet_docs"))
