"""Versioned tables with atomic commits.

A version lives in its own folder ``v=<n>`` and becomes visible only when its
commit marker (written last) exists. A version either holds its own data or
lists the data parts it shares with earlier versions, so an append commits
only the new rows plus a small manifest. Readers take the newest committed
version; a writer that died before its marker left nothing a reader would use,
and rerunning it rewrites the same version.

Streams use it to commit one result per micro-batch (the batch id is the
version), merges to publish a table whose new state appears whole or not at
all.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vellum.sources.snapshot import file_system, exists, read_text_file, write_text_file

COMMIT = "COMMITTED.json"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _dir(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def is_committed(self, version: int) -> bool:
        return exists(self.spark, f"{self._dir(version)}/{COMMIT}")

    def newest(self, before: int | None = None) -> int | None:
        """The newest committed version below ``before``: only markers from there down are read."""
        fs, p = file_system(self.spark, self.path)
        if not fs.exists(p):
            return None
        names = [st.getPath().getName() for st in fs.listStatus(p)]
        versions = (int(n[2:]) for n in sorted(names, reverse=True) if n.startswith("v="))
        return next((v for v in versions
                     if (before is None or v < before) and self.is_committed(v)), None)

    def meta(self, version: int) -> dict:
        return json.loads(read_text_file(self.spark, f"{self._dir(version)}/{COMMIT}"))

    def _read(self, meta: dict) -> DataFrame:
        parts = meta.get("parts")
        if not parts:
            raise FileNotFoundError("version lists no data parts")
        if meta.get("partition_by"):  # folders of several parts cannot be read as one partitioned table
            schema = StructType.fromJson(meta["schema"])  # a part without rows has no files to tell it
            return reduce(DataFrame.unionByName,
                          [self.spark.read.schema(schema).parquet(f"{self.path}/{p}") for p in parts])
        return self.spark.read.parquet(*[f"{self.path}/{p}" for p in parts])

    def latest(self, before: int | None = None) -> tuple[int | None, dict, DataFrame | None]:
        """(version, metadata, table) of the newest committed version below ``before``."""
        version = self.newest(before)
        if version is None:
            return None, {}, None
        meta = self.meta(version)
        return version, meta, self._read(meta)

    def _new_part(self, version: int) -> str:
        # Every attempt writes a folder of its own; an attempt that died before
        # its marker is never read and never has to be removed.
        return f"v={version:012d}/data-{uuid.uuid4().hex}"

    def commit(self, version: int, df: DataFrame, meta: dict | None = None) -> DataFrame:
        """Write ``df`` as the whole content of ``version``, then its marker; returns it as written."""
        return self.commit_append(version, {"parts": []}, df, meta)

    def commit_append(self, version: int, base_meta: dict, rows: DataFrame,
                      meta: dict | None = None) -> DataFrame:
        """Commit ``version`` as the parts of ``base_meta`` plus ``rows``; returns those as written.

        A ``partition_by`` column in ``meta`` gives each of its values a folder.
        """
        part = self._new_part(version)
        by = (meta or {}).get("partition_by")
        rows.write.mode("errorifexists").partitionBy(*[by] if by else []).parquet(f"{self.path}/{part}")
        meta = {**(meta or {}), **({"schema": rows.schema.jsonValue()} if by else {})}
        write_text_file(self.spark, f"{self._dir(version)}/{COMMIT}",
                        json.dumps({**meta, "parts": base_meta["parts"] + [part]}))
        return self._read({**meta, "parts": [part]})

    def commit_parts(self, version: int, meta: dict) -> None:
        """Commit ``version`` as a list of parts that the caller has written and keeps in ``meta``."""
        write_text_file(self.spark, f"{self._dir(version)}/{COMMIT}", json.dumps(meta))
