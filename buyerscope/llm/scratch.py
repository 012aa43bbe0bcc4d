"""Intermediate tables of one run, on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from buyerscope.session import run_dir

#: Has Spark remove a query's shuffle files when it ends, and not when its driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Writes tables to a fresh folder and reads them back, which cuts their lineage.

    Lost executors cost only the current step. As nothing reads a step's shuffles
    once its result is stored, they are removed at once.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = run_dir(spark, name)
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def __call__(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        path = f"{self.folder}/{uuid.uuid4().hex[:12]}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            rows.write.parquet(path, partitionBy=list(partition_by) or None)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        table = self.spark.read.schema(rows.schema).parquet(path)
        self._paths[id(table)] = table, path
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table that this object wrote and that nothing will read again."""
        _, name = self._paths.pop(id(table))
        path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)

    def keep_only(self, table: DataFrame) -> DataFrame:
        """Delete all other tables that this object wrote; ``table`` is one of them."""
        for other, _ in list(self._paths.values()):
            if other is not table:
                self.drop(other)
        return table
