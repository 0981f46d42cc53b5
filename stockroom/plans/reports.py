"""The distributor's standing reports: revenue trend, Pareto and ABC classes,
customer concentration, regional penetration, inventory turns, fill rates and
return rates.

Every report follows the same plan shape: reduce each fact table to the grain
of the dimension it needs (SKU, customer or state) with a partial/final
aggregate, then join the dimension.  A hot SKU or customer therefore never
reaches a join or a window as thousands of rows, and the dimension join sees
one row per key.  Money sums are ``decimal(22,2)``; every share is rounded
once, half away from zero, from an exact quotient.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.numeric import MONEY, money_sum, percent, rounded_quotient, share_below, unit_sum
from ..operators.ranking import cumulative_share, share_of_total
from ..operators.series import date_bounds, densify_months, period_over_period

OVERALL = "** OVERALL **"


# --------------------------------------------------------------------------- helpers

def sku_sales(sales: DataFrame) -> DataFrame:
    """Per SKU: revenue, units ordered and units shipped (NULLs count 0, repeats count)."""
    return sales.groupBy("sku_id").agg(
        money_sum("revenue").alias("revenue"),
        unit_sum("units_ordered").alias("units_ordered"),
        unit_sum("units_shipped").alias("units_shipped"),
    )


def sku_returns(returns: DataFrame) -> DataFrame:
    """Per SKU: returned value, units and handling cost."""
    return returns.groupBy("sku_id").agg(
        money_sum("return_value").alias("return_value"),
        unit_sum("units_returned").alias("units_returned"),
        money_sum("handling_cost").alias("handling_cost"),
    )


def guardrail_label(guardrail) -> str:
    return f"BELOW {guardrail}% guardrail"


def trend(facts: DataFrame, key: str, members: DataFrame, bounds, lag_months: int = 12) -> DataFrame:
    """Gap-free monthly revenue per ``key`` with the value ``lag_months`` earlier.

    ``facts`` holds ``key``, ``order_month`` and ``revenue`` rows; ``members``
    the keys that get a full series.
    """
    dense = densify_months(facts, [key], "order_month", {"revenue": F.sum("revenue")},
                           members=members, bounds=bounds)
    dense = dense.withColumn("revenue", F.col("revenue").cast(MONEY))
    return period_over_period(dense, [key], "month_start", "revenue", lag=lag_months,
                              prior_col="revenue_prior_year")


def sales_by_month(sales: DataFrame, key: str) -> DataFrame:
    """Revenue per ``key`` and order month; rows without a date add nothing."""
    return (sales.where(F.col("order_date").isNotNull())
                 .groupBy(key, month_start("order_date").alias("order_month"))
                 .agg(money_sum("revenue").alias("revenue")))


def sku_month_sales(sales: DataFrame) -> DataFrame:
    """Order lines summed to (SKU, order month): revenue, units ordered and shipped.

    The result has the sales columns the SKU-grain reports read, with
    ``order_date`` holding the month's first day (NULL for lines without a
    date), so those reports can run on it instead of on the lines.  Sums of
    these sums equal sums over the lines.
    """
    return sales.groupBy("sku_id", month_start("order_date").alias("order_date")).agg(
        money_sum("revenue").alias("revenue"),
        unit_sum("units_ordered").alias("units_ordered"),
        unit_sum("units_shipped").alias("units_shipped"))


# --------------------------------------------------------------------------- reports

def revenue_trend(sales: DataFrame, skus: DataFrame, lag_months: int = 12) -> DataFrame:
    """Gap-free monthly revenue per product category with year-over-year change.

    Months span the earliest to the latest order of the whole sales table;
    categories are the non-NULL categories of the product table, sold or not.
    """
    bounds = date_bounds(sales, "order_date")
    per_sku = sales_by_month(sales, "sku_id")
    per_cat = (per_sku.join(skus.select("sku_id", "category"), "sku_id")
                      .where(F.col("category").isNotNull())
                      .select("category", "order_month", "revenue"))
    members = skus.select("category").where(F.col("category").isNotNull()).distinct()
    out = trend(per_cat, "category", members, bounds, lag_months)
    return out.select(
        "category", "month_start",
        F.year("month_start").alias("sales_year"), F.month("month_start").alias("sales_month"),
        "revenue", "revenue_prior_year", "yoy_change", "yoy_pct",
    ).orderBy("category", "month_start")


def sku_pareto(sales: DataFrame, skus: DataFrame, cutoff=80) -> DataFrame:
    """Company-wide SKU revenue ranking with share, running share and 80/20 segment."""
    per_sku = sales.groupBy("sku_id").agg(
        unit_sum("units_shipped").alias("total_units"), money_sum("revenue").alias("total_revenue"))
    sold = per_sku.join(skus.select("sku_id", "category"), "sku_id")
    labels = (f"A - Vital few (top {cutoff}%)", f"B - Trivial many (bottom {100 - cutoff}%)")
    ranked = cumulative_share(sold, "total_revenue", "sku_id", (), cutoffs=(cutoff,), labels=labels,
                              rank_col="revenue_rank", share_col="pct_of_total",
                              cumulative_col="cumulative_pct", band_col="pareto_segment",
                              cumulative_scale=2, cumulative_precision=5)
    return ranked.select("revenue_rank", "sku_id", "category", "total_units", "total_revenue",
                         "pct_of_total", "cumulative_pct", "pareto_segment").orderBy("revenue_rank")


CONCENTRATION_TIERS = ("Tier 1 - Key accounts (first 50% of revenue)", "Tier 2 - Mid accounts",
                       "Tier 3 - Long tail")


def customer_concentration(sales: DataFrame, customers: DataFrame, cutoffs: Sequence = (50, 80),
                           labels: Sequence[str] = CONCENTRATION_TIERS, unique_ids: bool = False) -> DataFrame:
    """Customer revenue ranking with share, running share and a dependency tier.

    ``order_count`` is the number of distinct transaction ids.  Spark plans the
    distinct count as a second aggregation level keyed on (customer, id), so the
    largest account is spread over many tasks before its final merge.  Where
    ``unique_ids`` says that no id repeats, as after a load, ids are counted
    without that shuffle.
    """
    per_cust = sales.groupBy("customer_id").agg(
        money_sum("revenue").alias("total_revenue"),
        (F.count if unique_ids else F.countDistinct)("transaction_id").alias("order_count"))
    known = per_cust.join(customers.select("customer_id", "customer_name", "customer_type", "region"),
                          "customer_id")
    ranked = cumulative_share(known, "total_revenue", "customer_id", (), cutoffs=cutoffs, labels=labels,
                              rank_col="revenue_rank", share_col="pct_of_total",
                              cumulative_col="cumulative_pct", band_col="concentration_tier")
    return ranked.select("revenue_rank", "customer_id", "customer_name", "customer_type", "region",
                         "order_count", "total_revenue", "pct_of_total", "cumulative_pct",
                         "concentration_tier").orderBy("revenue_rank")


def top_customer_share(sales: DataFrame, customers: DataFrame, top: int = 10) -> DataFrame:
    """Single KPI: share of revenue held by the ``top`` largest customers.

    The top rows come from a top-k sort (per-partition heaps merged once), the
    grand total and count from a plain aggregate; nothing is ranked in full.
    """
    per_cust = (sales.groupBy("customer_id").agg(money_sum("revenue").alias("total_revenue"))
                     .join(customers.select("customer_id"), "customer_id"))
    leaders = per_cust.orderBy(F.col("total_revenue").desc(), F.col("customer_id").asc()).limit(top)
    top_revenue = leaders.agg(money_sum("total_revenue")).scalar()
    totals = per_cust.agg(F.count(F.lit(1)).alias("customers"),
                          money_sum("total_revenue").alias("grand_revenue"))
    return totals.select(
        F.col("customers").cast("long").alias("customers"),
        top_revenue.cast(MONEY).alias("top10_revenue"),
        F.col("grand_revenue"),
    ).withColumn("top10_pct", percent("top10_revenue", "grand_revenue", 4, 7))


def regional_penetration(sales: DataFrame, locations: DataFrame, per: int = 1000) -> DataFrame:
    """Revenue per ``per`` registered vehicles by sales region, ranked.

    Market size is summed over the location table alone, so states without
    sales still count and no fact join multiplies it.  ``penetration_rank``
    is a SQL ``RANK`` on the unrounded ratio, NULL ratios last; the ratio is
    ordered by its integer part and its next 18 decimals, computed exactly.
    The location table has one row per state, so the ranked set is bounded.
    """
    market = locations.groupBy("region").agg(
        F.sum("registered_vehicles").cast("long").alias("registered_vehicles"),
        F.sum("population").cast("long").alias("population"))
    per_state = sales.groupBy("state_code").agg(money_sum("revenue").alias("revenue"))
    per_region = (per_state.join(locations.select("state_code", "region"), "state_code")
                           .where(F.col("region").isNotNull())
                           .groupBy("region").agg(money_sum("revenue").alias("actual_revenue")))
    joined = per_region.join(market, "region")
    scaled = F.col("actual_revenue") * F.lit(per)
    vehicles = F.col("registered_vehicles")
    whole = F.call_function("div", scaled, vehicles)
    rest = scaled - whole * vehicles
    frac = F.call_function("div", rest * F.lit(10 ** 18), vehicles)
    valid = vehicles.isNotNull() & (vehicles != 0)
    out = (share_of_total(joined, "actual_revenue", (), "pct_of_total_revenue", 4, 7)
           .withColumn("revenue_per_1k_vehicles", rounded_quotient(scaled, vehicles, 2, 12))
           .withColumn("_whole", F.when(valid, whole))
           .withColumn("_frac", F.when(valid, frac)))
    w = Window.orderBy(F.col("_whole").desc_nulls_last(), F.col("_frac").desc_nulls_last())
    return (out.withColumn("penetration_rank", F.rank().over(w).cast("int"))
               .select("region", "actual_revenue", "registered_vehicles", "population",
                       "pct_of_total_revenue", "revenue_per_1k_vehicles", "penetration_rank")
               .orderBy("penetration_rank", "region"))


def abc_classification(sales: DataFrame, skus: DataFrame, cutoffs: Sequence = (80, 95),
                       labels: Sequence[str] = ("A", "B", "C")) -> DataFrame:
    """A/B/C class of every SKU within its category by cumulative revenue share.

    Unsold SKUs count with revenue 0; a NULL category is a group of its own.
    The class comes from the unrounded running share, so each category's last
    SKU (at 100%) is C, and a category totalling 0 is all C.
    """
    rev = sales.groupBy("sku_id").agg(money_sum("revenue").alias("total_revenue"))
    every = (skus.select("sku_id", "category").join(rev, "sku_id", "left")
                 .withColumn("total_revenue", F.coalesce("total_revenue", F.lit(0).cast(MONEY))))
    ranked = cumulative_share(every, "total_revenue", "sku_id", ["category"], cutoffs=cutoffs, labels=labels,
                              rank_col="rank_in_category", share_col=None,
                              cumulative_col="cumulative_pct_in_category", band_col="abc_class")
    return ranked.select("sku_id", "category", "total_revenue",
                         F.col("rank_in_category").cast("int").alias("rank_in_category"),
                         "cumulative_pct_in_category", "abc_class") \
                 .orderBy(F.col("category").asc_nulls_first(), "rank_in_category")


def abc_distribution(abc: DataFrame) -> DataFrame:
    """SKU count and revenue share of each ABC class inside each category."""
    groups = abc.groupBy("category", "abc_class").agg(
        F.count(F.lit(1)).cast("long").alias("sku_count"),
        money_sum("total_revenue").alias("class_revenue"))
    out = share_of_total(groups, "sku_count", ["category"], "pct_of_skus", 2, 5)
    out = share_of_total(out, "class_revenue", ["category"], "pct_of_category_revenue", 2, 5)
    return out.select("category", "abc_class", "sku_count", "pct_of_skus", "class_revenue",
                      "pct_of_category_revenue").orderBy(F.col("category").asc_nulls_first(), "abc_class")


def sales_span_days(sales: DataFrame) -> Column:
    """Days from the earliest to the latest order date, inclusive, as a scalar subquery."""
    lo, hi = date_bounds(sales, "order_date")
    return F.datediff(hi, lo) + F.lit(1)


def inventory_turns(sales: DataFrame, skus: DataFrame, inventory: DataFrame,
                    days_per_year: int = 365, span_days: Column | None = None) -> DataFrame:
    """Annualised cost of goods sold, average stock value, turns and days on hand per SKU.

    Units are summed per SKU before they meet the SKU's cost, which gives the
    same sum as costing each line.  ``annual_cogs`` is rounded to cents before
    it is reused; the quotients use the exact, unrounded average stock value.
    ``span_days`` defaults to the day span of ``sales``; pass it when ``sales``
    is already aggregated above day grain.
    """
    if span_days is None:
        span_days = sales_span_days(sales)
    units = sales.groupBy("sku_id").agg(unit_sum("units_shipped").alias("_units"))
    stock = inventory.groupBy("sku_id").agg(
        F.sum("inventory_value").alias("_value_sum"), F.count("inventory_value").alias("_value_n"),
        F.sum("days_on_hand").alias("_days_sum"), F.count("days_on_hand").alias("_days_n"))
    cogs = F.coalesce(F.col("_units") * F.col("unit_cost"), F.lit(0))
    annual = F.when(cogs == 0, F.lit(0).cast("decimal(18,2)")) \
              .otherwise(rounded_quotient(cogs * F.lit(days_per_year), span_days, 2, 18))
    base = (skus.select("sku_id", "category", "unit_cost")
                .join(units, "sku_id", "left")
                .join(stock, "sku_id", "left")
                .withColumn("annual_cogs", annual))
    out = base.select(
        "sku_id", "category", "annual_cogs",
        rounded_quotient("_value_sum", "_value_n", 6, 22).alias("avg_inventory_value"),
        F.when(F.col("_value_n") > 0,
               rounded_quotient(F.col("annual_cogs") * F.col("_value_n"), "_value_sum", 2, 10)
               ).alias("inventory_turns"),
        F.when(F.col("_value_n") > 0,
               rounded_quotient(F.col("_value_sum") * F.lit(days_per_year),
                                F.col("_value_n") * F.col("annual_cogs"), 1, 10)).alias("days_on_hand_calc"),
        rounded_quotient("_days_sum", "_days_n", 1, 10).alias("days_on_hand_reported"),
    )
    return out.orderBy(F.col("inventory_turns").desc_nulls_last(), "sku_id")


def fill_rate_by_sku(sales: DataFrame, skus: DataFrame, guardrail=97) -> DataFrame:
    """Shipped over ordered units per sold SKU, flagged against the guardrail."""
    per_sku = sku_sales(sales).join(skus.select("sku_id", "category"), "sku_id")
    return per_sku.select(
        "sku_id", "category", "units_ordered", "units_shipped",
        percent("units_shipped", "units_ordered", 2, 5).alias("fill_rate_pct"),
        F.when(share_below("units_shipped", "units_ordered", guardrail), F.lit(guardrail_label(guardrail)))
         .otherwise(F.lit("OK")).alias("guardrail_status"),
    ).orderBy(F.col("fill_rate_pct").asc_nulls_last(), "sku_id")


def fill_rate_by_category(sales: DataFrame, skus: DataFrame, guardrail=97) -> DataFrame:
    """Unit fill rate per category plus one overall row (``is_overall``), last.

    A NULL category is labelled like the overall row; ``is_overall`` tells the
    true total apart.  Rates are ratios of sums, not means of SKU rates.
    """
    per_sku = sku_sales(sales).join(skus.select("sku_id", "category"), "sku_id")
    rolled = per_sku.rollup("category").agg(
        F.grouping("category").alias("_g"),
        unit_sum("units_ordered").alias("units_ordered"),
        unit_sum("units_shipped").alias("units_shipped"))
    return rolled.select(
        F.coalesce("category", F.lit(OVERALL)).alias("category"),
        (F.col("_g") == 1).alias("is_overall"),
        "units_ordered", "units_shipped",
        percent("units_shipped", "units_ordered", 2, 5).alias("fill_rate_pct"),
        F.when(share_below("units_shipped", "units_ordered", guardrail), F.lit(guardrail_label(guardrail)))
         .otherwise(F.lit("OK")).alias("guardrail_status"),
    ).orderBy("is_overall", F.col("fill_rate_pct").asc_nulls_last(), "category")


def return_rate_by_category(sales: DataFrame, returns: DataFrame, skus: DataFrame) -> DataFrame:
    """Return rate by value and by units per category, plus an overall row.

    Each fact is reduced to one row per SKU before the two meet on the product
    table, so sales and returns are never joined line to line.
    """
    s = sku_sales(sales).select("sku_id", "revenue", F.col("units_shipped").alias("units_sold"))
    r = sku_returns(returns)
    per_sku = (skus.select("sku_id", "category").join(s, "sku_id", "left").join(r, "sku_id", "left"))
    rolled = per_sku.rollup("category").agg(
        F.grouping("category").alias("_g"),
        money_sum("revenue").alias("revenue"), money_sum("return_value").alias("return_value"),
        unit_sum("units_sold").alias("units_sold"), unit_sum("units_returned").alias("units_returned"),
        money_sum("handling_cost").alias("total_handling_cost"))
    return rolled.select(
        F.coalesce("category", F.lit(OVERALL)).alias("category"),
        (F.col("_g") == 1).alias("is_overall"),
        "revenue", "return_value",
        percent("return_value", "revenue", 2, 5).alias("return_rate_value_pct"),
        "units_sold", "units_returned",
        percent("units_returned", "units_sold", 2, 5).alias("return_rate_unit_pct"),
        "total_handling_cost",
    ).orderBy("is_overall", F.col("return_rate_value_pct").desc_nulls_last(), "category")


def return_reasons(returns: DataFrame) -> DataFrame:
    """Lines, units, value, value share and handling cost per stated reason (exact text)."""
    per_reason = returns.groupBy("return_reason").agg(
        F.count(F.lit(1)).cast("long").alias("return_lines"),
        unit_sum("units_returned").alias("units_returned"),
        money_sum("return_value").alias("return_value"),
        money_sum("handling_cost").alias("handling_cost"))
    out = share_of_total(per_reason, "return_value", (), "pct_of_return_value", 2, 5)
    return out.select("return_reason", "return_lines", "units_returned", "return_value",
                      "pct_of_return_value", "handling_cost").orderBy(F.col("return_value").desc(), "return_reason")
