"""Versioned Parquet tables for upserts and streaming state.

Plain Parquet has no MERGE, so a stored table is kept as numbered, immutable
versions (``v0000000001``, ...) plus a small commit log (``_commits``) naming,
for each version, the batch of input it merged. Readers take the newest
committed version; a writer merges into the newest committed version and
commits the next number. A batch already in the log is skipped, so replaying a
batch after a failure changes nothing, and data written by a crashed run
before its commit is simply overwritten by the retry.

Only Spark readers and writers are used, so the folder may live on any
Hadoop-compatible shared file system.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("batch", T.StringType(), False),
        T.StructField("rows", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
    ]
)


class VersionedTable:
    """A table stored as numbered Parquet versions with a commit log."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._log_cache: list[tuple[int, str]] | None = None
        #: The running stream that keeps the table current, if there is one.
        self.query: StreamingQuery | None = None

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"

    def log(self, refresh: bool = False) -> list[tuple[int, str]]:
        """Committed (version, batch) pairs in version order; one row per merge.

        The log is read once and kept by this object, which refreshes it after
        its own commits; pass ``refresh=True`` to see other writers' commits.
        """
        if self._log_cache is None or refresh:
            try:
                rows = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.path}/_commits").select("version", "batch").collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":  # anything else must not look like an empty log
                    raise
                rows = []
            self._log_cache = sorted((r["version"], r["batch"]) for r in rows)
        return list(self._log_cache)

    def merged_batches(self) -> set[str]:
        return {batch for _, batch in self.log()}

    def latest_version(self) -> int | None:
        log = self.log()
        return log[-1][0] if log else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given or newest committed version; None when nothing is committed."""
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self._version_path(version))

    def read_or_empty(self) -> DataFrame:
        current = self.read()
        if current is not None:
            return current
        if self.schema is None:
            raise ValueError(f"{self.path} has no committed version and no schema")
        return self.spark.createDataFrame([], self.schema)

    def commit(self, df: DataFrame, batch: str) -> bool:
        """Write ``df`` as the next version for ``batch``; False if ``batch`` was merged already."""
        log = self.log(refresh=True)
        if batch in {b for _, b in log}:
            return False
        version = (log[-1][0] if log else 0) + 1
        df.write.mode("overwrite").parquet(self._version_path(version))
        rows = self.spark.read.parquet(self._version_path(version)).count()
        entry = self.spark.createDataFrame([(version, batch, rows)], "version long, batch string, rows long")
        entry.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(f"{self.path}/_commits")
        self._log_cache = log + [(version, batch)]
        return True
