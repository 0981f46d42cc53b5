"""Stream sources for the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.schemas import SPECS


def _kind(spark: SparkSession, path: str) -> str | None:
    """``folder``, ``file`` or None, as the path's own file system tells it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(where):
        return None
    return "folder" if files.getFileStatus(where).isDirectory() else "file"


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` with its declared schema.

    A table stored as a folder (``<root>/<name>.parquet/`` or ``<root>/<name>/``)
    is streamed file by file as files arrive; a table stored as one file is
    picked out of ``root`` by a file-name filter.  ``root`` may be a path or URI
    of any file system that Spark reads.  A missing table raises.
    """
    reader = spark.readStream.schema(SPECS[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stored = os.path.join(root, f"{name}.parquet")
    for candidate in (stored, os.path.join(root, name)):
        if _kind(spark, candidate) == "folder":
            return reader.parquet(candidate)
    if _kind(spark, stored) is None:
        raise FileNotFoundError(f"no table {name} under {root}")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
