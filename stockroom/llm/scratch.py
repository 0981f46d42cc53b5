"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_folder


class Scratch:
    """The stored tables of one run.

    A stored table cuts the lineage: a lost executor costs the tasks that read
    it, never the steps that made it.  Every run has a folder of its own.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_folder(spark, job)
        self._paths: dict[int, str] = {}
        self._count = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table."""
        self._count += 1
        path = f"{self.root}/{self._count:03d}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that this object stored and that nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(stored)))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
