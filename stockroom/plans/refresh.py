"""The whole project in one run, published as one version.

A run writes all its tables below ``<target>/versions/<version>`` and, when
everything is stored, creates the empty file ``<target>/published/<version>``.
Readers take the latest published version, so they see either all of a refresh or
none of it, and a run that breaks midway leaves them what they had.  Nothing
that another run wrote is changed; old versions may be deleted once unread.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.flags import flag
from ..functions.numeric import MONEY, money_sum
from ..sources.schemas import CORE_TABLES
from . import segments as SG
from .integrity import remap_regions
from .loads import FLAG_COLUMNS, REPORT_NAMES, fill_columns, quarantine_load, run_reports

#: Tables and reports with revenue, and the column that holds it.
REVENUE = {"sales_history": "revenue", "revenue_trend": "revenue", "sku_pareto": "total_revenue",
           "customer_concentration": "total_revenue", "regional_penetration": "actual_revenue",
           "abc_classification": "total_revenue", "abc_distribution": "class_revenue"}

#: Tables that are stored as loaded: they have no flags, regions or computed columns.
AS_LOADED = ("supplier_master", "sales_history")


def _files(spark: SparkSession, path: str):
    """Hadoop's file system and path object for ``path``."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def publish(spark: SparkSession, target_root: str, version: str) -> None:
    """Make a stored version the one that readers see."""
    files, marker = _files(spark, os.path.join(target_root, "published", version))
    files.create(marker, False).close()


def published_root(spark: SparkSession, target_root: str) -> str | None:
    """The folder of the latest published version, or None before the first one."""
    files, folder = _files(spark, os.path.join(target_root, "published"))
    names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    return os.path.join(target_root, "versions", max(names)) if names else None


def read_published(spark: SparkSession, target_root: str, kind: str, name: str) -> DataFrame:
    """A ``table`` or ``report`` of the latest published version."""
    root = published_root(spark, target_root)
    if root is None:
        raise FileNotFoundError(f"nothing is published below {target_root}")
    return spark.read.parquet(os.path.join(root, f"{kind}s", name))


def refreshed_tables(loaded: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The loaded tables with regions set from the map, computed columns filled and flags as booleans.

    The load has left one order line per transaction id.
    """
    sales, skus, customers = loaded["sales_history"], loaded["sku_master"], loaded["customer_master"]
    returns, stock = loaded["return_lines"], loaded["inventory_snapshot"]
    out = dict(loaded) | {
        "location_master": remap_regions(loaded["location_master"]),
        "sku_master": fill_columns(
            skus, "sku_id", SG.tier_recommendation(sales, skus).select("sku_id", "abc_class", "tier_recommendation"),
            SG.xyz_classification(sales, skus).select("sku_id", "xyz_class"),
            SG.composite_score(sales, skus, returns, stock).select("sku_id", "composite_score")),
        "customer_master": fill_columns(
            customers, "customer_id", SG.rfm_segmentation(sales, customers, unique_ids=True).select("customer_id", "rfm_segment"),
            SG.churn_probability(sales, customers, returns).select("customer_id", "churn_probability"))}
    for name, columns in FLAG_COLUMNS.items():
        out[name] = out[name].withColumns({c: flag(c) for c in columns})
    return out


def full_refresh(spark: SparkSession, sources: Mapping[str, DataFrame], target_root: str) -> DataFrame:
    """Load and clean the core tables, fill their computed columns, run all reports on the result, and publish it.

    Rejected rows are stored with their rule below ``loaded/rejects`` of the
    version.  Returns a row for each table and report: ``kind``, ``name``,
    ``rows_written``, and ``revenue`` where it has any.
    """
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    root = os.path.join(target_root, "versions", version)
    loaded = os.path.join(root, "loaded")
    names = [spec.name for spec in CORE_TABLES]
    tables = {name: os.path.join(root, "tables", name) for name in names}
    as_loaded = {name: tables[name] for name in AS_LOADED}
    quarantine_load(spark, sources, loaded, as_loaded)
    refreshed = refreshed_tables({n: spark.read.parquet(as_loaded.get(n, os.path.join(loaded, n))) for n in names})
    for name in names:
        if name not in as_loaded:
            refreshed[name].write.parquet(tables[name])
    stored = {name: spark.read.parquet(path) for name, path in tables.items()}
    run_reports(spark, stored, os.path.join(root, "reports"), True)

    out = None
    for kind, members in (("table", names), ("report", REPORT_NAMES)):
        for name in members:
            df = spark.read.parquet(os.path.join(root, f"{kind}s", name))
            revenue = money_sum(REVENUE[name]) if name in REVENUE else F.lit(None).cast(MONEY)
            row = df.agg(F.count(F.lit(1)).alias("rows_written"), revenue.alias("revenue"))
            row = row.select(F.lit(kind).alias("kind"), F.lit(name).alias("name"), "rows_written", "revenue")
            out = row if out is None else out.union(row)
    summary = os.path.join(root, "summary")
    out.write.parquet(summary)
    publish(spark, target_root, version)
    return spark.read.parquet(summary)
