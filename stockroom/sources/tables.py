"""Reading the tables as typed DataFrames."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SPECS, TableSpec


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns, in declared order, cast to declared types.

    A cast to the type a column already has is dropped by the optimizer, so for
    well-typed Parquet this is a pure projection that still prunes columns.
    """
    return df.select([F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the data set under ``root`` (``<root>/<name>.parquet``)."""
    df = spark.read.parquet(table_path(root, name))
    spec = SPECS.get(name)
    return conform(df, spec) if spec is not None else df


def read_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    names = list(names) if names is not None else list(SPECS)
    return {n: read_table(spark, root, n) for n in names}
