"""Cross-report invariants on the sf0.01 tables."""

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.plans import reports
from stockroom.sources.tables import read_table

from .conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


def test_revenue_totals_agree_across_reports(spark, root):
    sales = read_table(spark, root, "sales_history")
    skus = read_table(spark, root, "sku_master")
    known = sales.join(skus.select("sku_id"), "sku_id")
    total = known.agg(F.sum(F.coalesce("revenue", F.lit(0)))).first()[0]
    pareto = reports.sku_pareto(sales, skus).agg(F.sum("total_revenue")).first()[0]
    abc = reports.abc_classification(sales, skus).agg(F.sum("total_revenue")).first()[0]
    rrc = [r.revenue for r in reports.return_rate_by_category(sales, read_table(spark, root, "return_lines"), skus)
           .collect() if r.is_overall][0]
    dated = known.where(F.col("order_date").isNotNull()).join(skus.where(F.col("category").isNotNull())
                                                               .select("sku_id"), "sku_id")
    trend = reports.revenue_trend(sales, skus).agg(F.sum("revenue")).first()[0]
    assert pareto == abc == rrc == total
    assert trend == dated.agg(F.sum(F.coalesce("revenue", F.lit(0)))).first()[0]


def test_last_running_share_is_100(spark, root):
    assert jobs.sku_pareto(spark, root).orderBy(F.col("revenue_rank").desc()).first().cumulative_pct == D("100.00")
    last = jobs.customer_concentration(spark, root).orderBy(F.col("revenue_rank").desc()).first()
    assert last.cumulative_pct == D("100.0000")
    per_cat = jobs.abc_classification(spark, root).groupBy("category").agg(F.max("cumulative_pct_in_category"))
    assert {r[1] for r in per_cat.collect()} <= {D("100.0000"), None}


def test_overall_rows_equal_sum_of_categories(spark, root):
    rows = jobs.fill_rate_by_category(spark, root).collect()
    overall = [r for r in rows if r.is_overall][0]
    parts = [r for r in rows if not r.is_overall]
    assert overall.units_ordered == sum(r.units_ordered for r in parts)
    assert overall.units_shipped == sum(r.units_shipped for r in parts)


def test_repartitioning_changes_nothing(spark, root):
    sales = read_table(spark, root, "sales_history")
    skus = read_table(spark, root, "sku_master")
    a = reports.abc_classification(sales, skus)
    b = reports.abc_classification(sales.repartition(37), skus.repartition(5))
    assert sorted(a.collect()) == sorted(b.collect())
