"""Plan properties that matter at scale: pruned scans, no Python in the hot path, no whole-table windows."""

import os

import pytest

from stockroom import jobs

from .conftest import data_dir

RANKED = ("sku_pareto", "customer_concentration", "abc_classification", "cumulative_share")


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RANKED)
def test_running_totals_read_one_stored_range_assignment(spark, root, name):
    """Both branches of the running total read the same checkpointed ranges, and no window runs in one task."""
    plan = executed_plan(getattr(jobs, name)(spark, root))
    assert plan.count("LogicalRDD") + plan.count("ExistingRDD") >= 2
    windows = [line for line in plan.splitlines() if "Window [" in line and "_local_rank" in line]
    assert windows and all("_range_part" in line for line in windows)


@pytest.mark.parametrize("name", ["revenue_trend", "fill_rate_by_sku", "inventory_turns", "return_rate_by_category",
                                  "customer_scorecard", "replenishment_plan", "date_anomalies"])
def test_no_python_and_pruned_scans(spark, root, name):
    df = getattr(jobs, name)(spark, root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    sales_scans = [line for line in plan.splitlines() if "sales_history" in line and "FileScan" in line]
    assert sales_scans
    for line in sales_scans:
        schema = line.split("ReadSchema: struct<")[1]
        assert schema.count(":") < 12, line


def test_sales_filters_reach_the_scan(spark, root):
    plan = jobs.trailing_demand(spark, root)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "sales_history" in line and "FileScan" in line]
    assert any("order_date" in line.split("PushedFilters:")[1] for line in scan)


def test_hot_group_spreads_over_ranges(spark):
    """A group holding a third of the rows is split over several tasks by the range shuffle."""
    from decimal import Decimal as D

    from pyspark.sql import functions as F

    rows = [(f"K{i:05d}", "hot" if i % 3 == 0 else f"g{i % 50}", D(i % 97)) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, g string, v decimal(22,2)")
    parts = 8
    ranged = df.repartitionByRange(parts, F.col("g").asc_nulls_first(), F.col("v").desc(), F.col("k").asc())
    hot_per_task = (ranged.where(F.col("g") == "hot").groupBy(F.spark_partition_id().alias("p")).count()
                          .agg(F.max("count"), F.count(F.lit(1))).first())
    assert hot_per_task[1] >= 2 and hot_per_task[0] < 2000

    from stockroom.operators.ranking import ranked_running_total
    ranked = ranked_running_total(df, "v", "k", ["g"], parts=parts).where(F.col("g") == "hot")
    assert ranked.agg(F.max("rank")).first()[0] == 2000
