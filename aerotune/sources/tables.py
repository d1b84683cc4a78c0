"""Reading named Parquet tables, and a versioned table store for upserts.

Plain Parquet folders cannot be updated in place, and Spark refuses to
overwrite a folder it is reading in the same plan. The store therefore writes
every new state of a table to a new, uniquely named version folder and records
committed versions (with the batch they absorbed and their folder) in an
append-only log table. Readers take the highest committed version, so a job
stopped half-way leaves the previous version in force, and nothing is ever
deleted or overwritten: "replacing" a table means committing a new version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version bigint, batch string, path string"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder`` (as ``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class VersionedTable:
    """A table kept as uniquely named Parquet (or other) versions plus a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_commits"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except Exception as err:  # the log does not exist yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def _latest(self) -> tuple[int, str | None]:
        log = self._log()
        if log is None:
            return 0, None
        log = log.filter(F.col("path").isNotNull())
        row = log.agg(F.max_by("path", "version").alias("p"), F.max("version").alias("v")).first()
        return int(row["v"] or 0), row["p"]

    def current_version(self) -> int:
        return self._latest()[0]

    def current_path(self) -> str | None:
        return self._latest()[1]

    def merged_batches(self) -> set[str]:
        """Batch ids already committed (bounded by the number of batches, not rows)."""
        log = self._log()
        if log is None:
            return set()
        return {r["batch"] for r in log.select("batch").distinct().collect() if r["batch"]}

    def batch_paths(self) -> list[str]:
        """The folder of every committed batch, first commit per batch id."""
        log = self._log()
        if log is None:
            return []
        rows = log.groupBy("batch").agg(F.min_by("path", "version").alias("p")).collect()
        return [r["p"] for r in rows]

    def latest_paths(self) -> dict[str, str]:
        """The folder of the latest commit per batch id (bounded by the number of batches)."""
        log = self._log()
        if log is None:
            return {}
        rows = log.filter("batch IS NOT NULL").groupBy("batch").agg(F.max_by("path", "version").alias("p"))
        return {r["batch"]: r["p"] for r in rows.collect()}

    def commit_parts(self, df: DataFrame, part: str) -> None:
        """Write ``df`` and make it the current content of the parts named in column ``part``.

        Parts that are absent from ``df`` keep their files. All parts are
        recorded in one write to the log, so readers see all of them or none.
        """
        version = self.current_version() + 1
        folder = f"{self.path}/v={version:08d}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(part).parquet(folder)
        names = [r[part] for r in self.spark.read.schema(f"{part} string").parquet(folder).distinct().collect()]
        if names:
            (self.spark.createDataFrame([(version, n, f"{folder}/{part}={n}") for n in names], LOG_SCHEMA)
             .coalesce(1).write.mode("append").parquet(self.log_path))

    def read(self) -> DataFrame | None:
        """The latest committed Parquet version, or None before the first commit."""
        path = self.current_path()
        return None if path is None else self.spark.read.parquet(path)

    def commit_with(self, write: Callable[[str], None], batch: str | None = None) -> str:
        """Let ``write(folder)`` fill a new folder, then record it as the next version."""
        version = self.current_version() + 1
        folder = f"{self.path}/v={version:08d}-{uuid.uuid4().hex[:12]}"
        write(folder)
        (self.spark.createDataFrame([(version, batch, folder)], LOG_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self.log_path))
        return folder

    def commit(self, df: DataFrame, batch: str | None = None,
               partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next Parquet version, then record it in the log."""
        def write(folder: str) -> None:
            writer = df.write
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(folder)
        return self.commit_with(write, batch)
