"""What customers earn the company, and what unfilled orders cost it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import week_ending
from ..functions.flags import flag
from ..functions.numeric import MONEY, money_sum, percent, unit_sum


def customer_profitability(sales: DataFrame, customers: DataFrame, skus: DataFrame, returns: DataFrame) -> DataFrame:
    """Net margin per buying customer: revenue less the cost of goods, returned value and handling.

    What comes back and can be sold again gives its cost back.  Units of a SKU
    without a known cost count as free; ``uncosted_revenue`` says how much
    revenue that touches.  Sales and returns are summed per customer and SKU
    before costs are joined, so neither a large customer nor a fast-moving SKU
    fills a task.
    """
    keys = ["customer_id", "sku_id"]
    cost = skus.select("sku_id", "unit_cost")
    goods = F.coalesce(F.col("_units") * F.col("unit_cost"), F.lit(0))
    sold = sales.groupBy(*keys).agg(unit_sum("units_shipped").alias("_units"), money_sum("revenue").alias("_revenue")).join(cost, "sku_id", "left")
    earned = sold.groupBy("customer_id").agg(
        money_sum("_revenue").alias("revenue"), money_sum(goods).alias("cost_of_goods"),
        money_sum(F.when(F.col("unit_cost").isNull(), F.col("_revenue"))).alias("uncosted_revenue"))
    back = returns.groupBy(*keys).agg(
        unit_sum(F.when(flag("restockable"), F.col("units_returned"))).alias("_units"),
        money_sum("return_value").alias("_value"), money_sum("handling_cost").alias("_handling")).join(cost, "sku_id", "left")
    lost = back.groupBy("customer_id").agg(
        money_sum("_value").alias("return_value"), money_sum("_handling").alias("handling_cost"), money_sum(goods).alias("restocked_cost"))

    def known(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast(MONEY).alias(name)

    out = (earned.join(customers.select("customer_id", "customer_type"), "customer_id").join(lost, "customer_id", "left")
                 .select("customer_id", "customer_type", "revenue", "cost_of_goods", "uncosted_revenue",
                         *[known(c) for c in ("return_value", "handling_cost", "restocked_cost")]))
    margin = F.col("revenue") - F.col("cost_of_goods") - F.col("return_value") - F.col("handling_cost") + F.col("restocked_cost")
    return (out.withColumn("net_margin", margin.cast(MONEY))
               .withColumn("net_margin_pct", percent("net_margin", "revenue", 2, 22)))


def unfilled_demand_causes(sales: DataFrame, snapshots: DataFrame, skus: DataFrame) -> DataFrame:
    """Units ordered but not shipped per SKU, by whether the SKU was out of stock in the week of the order.

    Out of stock means that a count of that week is 0; with other counts only, the
    SKU was in stock and shipping failed; without any, the cause is unknown.
    """
    missing = F.greatest(F.col("units_ordered") - F.col("units_shipped"), F.lit(0))
    short = sales.where(F.col("units_ordered") > F.col("units_shipped")).groupBy("sku_id", week_ending("order_date").alias("week_ending")).agg(
        unit_sum(missing).alias("_units"), money_sum(missing * F.col("unit_price")).alias("_value"))
    weeks = snapshots.where(F.col("units_on_hand").isNotNull()).groupBy("sku_id", "week_ending").agg(F.min(F.abs("units_on_hand")).alias("_least"))
    by_week = short.join(weeks, ["sku_id", "week_ending"], "left")
    causes = {"out_of_stock_units": F.col("_least") == 0, "in_stock_units": F.col("_least") > 0, "uncounted_units": F.col("_least").isNull()}
    per_sku = by_week.groupBy("sku_id").agg(
        unit_sum("_units").alias("unfilled_units"), *[unit_sum(F.when(c, F.col("_units"))).alias(n) for n, c in causes.items()],
        money_sum("_value").alias("unfilled_value"))
    return skus.select("sku_id", "category").join(per_sku, "sku_id")
