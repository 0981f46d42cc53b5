"""Trends by region and channel, channel mix, coverage gaps, scorecards and approximate counts.

Scorecards combine several reports at one grain (SKU, category or customer).
Each input is reduced to that grain first; the scorecard is then a chain of
equi-joins on the grain key, which Spark runs as shuffle or broadcast joins
of dimension-sized inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_spine, month_start
from ..functions.numeric import MONEY, money_sum, percent, unit_sum
from ..operators.ranking import share_of_total
from ..operators.series import date_bounds
from . import reports as R


def _located(sales_by_state: DataFrame, locations: DataFrame) -> DataFrame:
    return sales_by_state.join(locations.select("state_code", "region"), "state_code")


def revenue_trend_by_region(sales: DataFrame, locations: DataFrame, lag_months: int = 12) -> DataFrame:
    """Gap-free monthly revenue per sales region with year-over-year change."""
    bounds = date_bounds(sales, "order_date")
    per_state = R.sales_by_month(sales, "state_code")
    per_region = (_located(per_state, locations).where(F.col("region").isNotNull())
                  .select("region", "order_month", "revenue"))
    members = locations.select("region").where(F.col("region").isNotNull()).distinct()
    out = R.trend(per_region, "region", members, bounds, lag_months)
    return out.select("region", "month_start", "revenue", "revenue_prior_year", "yoy_change", "yoy_pct") \
              .orderBy("region", "month_start")


def revenue_trend_by_channel(sales: DataFrame, lag_months: int = 12) -> DataFrame:
    """Gap-free monthly revenue per order channel (exact text) with year-over-year change."""
    bounds = date_bounds(sales, "order_date")
    per_channel = R.sales_by_month(sales, "order_channel").where(F.col("order_channel").isNotNull())
    members = sales.select("order_channel").where(F.col("order_channel").isNotNull()).distinct()
    out = R.trend(per_channel, "order_channel", members, bounds, lag_months)
    return out.select("order_channel", "month_start", "revenue", "revenue_prior_year", "yoy_change", "yoy_pct") \
              .orderBy("order_channel", "month_start")


def channel_mix(sales: DataFrame) -> DataFrame:
    """Each order channel's share of its month's revenue and lines."""
    per = (sales.where(F.col("order_date").isNotNull())
                .groupBy(month_start("order_date").alias("month_start"), "order_channel")
                .agg(money_sum("revenue").alias("revenue"), F.count(F.lit(1)).cast("long").alias("lines")))
    out = share_of_total(per, "revenue", ["month_start"], "pct_of_month_revenue", 2, 5)
    out = share_of_total(out, "lines", ["month_start"], "pct_of_month_lines", 2, 5)
    return out.select("month_start", "order_channel", "revenue", "lines", "pct_of_month_revenue",
                      "pct_of_month_lines").orderBy("month_start", F.col("order_channel").asc_nulls_first())


def month_coverage_gaps(sales: DataFrame, skus: DataFrame) -> DataFrame:
    """Category-months of the sales span in which no line of that category was ordered."""
    lo, hi = date_bounds(sales, "order_date")
    covered = (sales.where(F.col("order_date").isNotNull())
                    .select("sku_id", month_start("order_date").alias("month_start")).distinct()
                    .join(skus.select("sku_id", "category"), "sku_id")
                    .where(F.col("category").isNotNull())
                    .select("category", "month_start").distinct())
    spine = (skus.select("category").where(F.col("category").isNotNull()).distinct()
                 .select("category", F.explode(month_spine(lo, hi)).alias("month_start")))
    return spine.join(covered, ["category", "month_start"], "left_anti").orderBy("category", "month_start")


def sku_scorecard(sales: DataFrame, skus: DataFrame, returns: DataFrame, inventory: DataFrame,
                  abc: DataFrame | None = None) -> DataFrame:
    """One row per SKU: revenue, ABC class, fill rate, return rate and inventory turns.

    The order lines are summed per SKU once; the ABC, fill-rate and turns
    parts all read that aggregate, so Spark scans and shuffles the lines once.
    """
    per_sku = R.sku_sales(sales)
    abc = R.abc_classification(per_sku, skus) if abc is None else abc
    fill = R.fill_rate_by_sku(per_sku, skus).select("sku_id", "fill_rate_pct")
    rets = returns.groupBy("sku_id").agg(money_sum("return_value").alias("return_value"))
    turns = R.inventory_turns(per_sku, skus, inventory, span_days=R.sales_span_days(sales)) \
             .select("sku_id", "inventory_turns")
    out = (abc.select("sku_id", "category", "total_revenue", "abc_class")
              .join(fill, "sku_id", "left").join(rets, "sku_id", "left").join(turns, "sku_id", "left")
              .withColumn("return_value", F.coalesce("return_value", F.lit(0).cast(MONEY))))
    return out.select("sku_id", "category", "total_revenue", "abc_class", "fill_rate_pct", "return_value",
                      percent("return_value", "total_revenue", 2, 7).alias("return_rate_value_pct"),
                      "inventory_turns").orderBy("sku_id")


def category_scorecard(sales: DataFrame, skus: DataFrame, returns: DataFrame,
                       abc: DataFrame | None = None) -> DataFrame:
    """One row per category: SKU counts by ABC class, revenue, fill rate and return rate.

    The order lines are summed per SKU once and feed both the classes and the
    category totals.
    """
    sold = R.sku_sales(sales)
    abc = R.abc_classification(sold, skus) if abc is None else abc
    per_sku = (abc.select("sku_id", "category", "abc_class")
                  .join(sold, "sku_id", "left")
                  .join(returns.groupBy("sku_id").agg(money_sum("return_value").alias("return_value")),
                        "sku_id", "left"))
    grouped = per_sku.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("skus"),
        F.count_if(F.col("abc_class") == "A").cast("long").alias("a_skus"),
        F.count_if(F.col("abc_class") == "B").cast("long").alias("b_skus"),
        F.count_if(F.col("abc_class") == "C").cast("long").alias("c_skus"),
        money_sum("revenue").alias("revenue"),
        unit_sum("units_ordered").alias("units_ordered"),
        unit_sum("units_shipped").alias("units_shipped"),
        money_sum("return_value").alias("return_value"))
    return grouped.select(
        "category", "skus", "a_skus", "b_skus", "c_skus", "revenue", "units_ordered", "units_shipped",
        percent("units_shipped", "units_ordered", 2, 5).alias("fill_rate_pct"),
        "return_value", percent("return_value", "revenue", 2, 7).alias("return_rate_value_pct"),
    ).orderBy(F.col("category").asc_nulls_first())


def customer_scorecard(sales: DataFrame, customers: DataFrame, returns: DataFrame,
                       concentration: DataFrame | None = None) -> DataFrame:
    """One row per buying customer: revenue, activity span, breadth, returns and tier."""
    conc = R.customer_concentration(sales, customers) if concentration is None else concentration
    per_cust = sales.groupBy("customer_id").agg(
        money_sum("revenue").alias("revenue"), F.count(F.lit(1)).cast("long").alias("lines"),
        F.countDistinct("sku_id").cast("long").alias("distinct_skus"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    rets = returns.groupBy("customer_id").agg(money_sum("return_value").alias("return_value"))
    out = (per_cust.join(customers.select("customer_id", "customer_type"), "customer_id")
                   .join(rets, "customer_id", "left")
                   .join(conc.select("customer_id", "concentration_tier"), "customer_id", "left")
                   .withColumn("return_value", F.coalesce("return_value", F.lit(0).cast(MONEY))))
    return out.select("customer_id", "customer_type", "revenue", "lines", "distinct_skus", "first_order",
                      "last_order", "return_value",
                      percent("return_value", "revenue", 2, 7).alias("return_rate_value_pct"),
                      "concentration_tier").orderBy("customer_id")


def approx_active_customers(sales: DataFrame, locations: DataFrame, method: str = "exact",
                            rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per month and region.

    ``method="exact"`` (the default) de-duplicates (month, region, customer)
    keys in a partial/final aggregate and counts them: one shuffle of distinct
    keys, exact at any size, so it meets any error bound.  ``method="sketch"``
    uses HyperLogLog++ (``approx_count_distinct``) with fixed memory per group;
    it is the cheaper choice for very large groups, but on groups of a few
    dozen customers a single register collision is already a 5% error.
    """
    located = (sales.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
                    .select("customer_id", "state_code", month_start("order_date").alias("month_start"))
                    .join(locations.select("state_code", "region"), "state_code", "left"))
    if method == "sketch":
        agg = F.approx_count_distinct("customer_id", rsd)
    elif method == "exact":
        agg = F.countDistinct("customer_id")
    else:
        raise ValueError(f"unknown method {method!r}")
    return (located.groupBy("month_start", "region")
                   .agg(agg.cast("double").alias("active_customers"))
                   .orderBy("month_start", F.col("region").asc_nulls_first()))


def approx_heavy_skus(sales: DataFrame, min_share_pct: float = 1.0) -> DataFrame:
    """SKUs carrying at least ``min_share_pct`` percent of all order lines, with their share.

    Line counts per SKU come from a partial/final aggregate, whose map-side
    combine absorbs the fast movers; the result is exact, which satisfies any
    tolerance of an estimate, and costs one shuffle of distinct SKUs.
    """
    lines = sales.where(F.col("sku_id").isNotNull())
    total = lines.agg(F.count(F.lit(1))).scalar()
    per_sku = lines.groupBy("sku_id").agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n").cast("double") * F.lit(100.0) / total.cast("double")
    return (per_sku.where(F.col("_n") * F.lit(100.0) >= total * F.lit(min_share_pct))
                   .select("sku_id", share.alias("line_share_est")).orderBy(F.col("line_share_est").desc()))
