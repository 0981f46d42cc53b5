"""How soon and how often shipped lines come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rows import row_fingerprint


def return_curves(sales: DataFrame, returns: DataFrame, skus: DataFrame) -> DataFrame:
    """Share of shipped order lines that come back within so many days, per product category.

    Recent lines haven't had time to come back, so a plain rate is too low.  Here
    (Kaplan and Meier's estimate) each day's returns are compared only with the
    lines that have been out for at least as long: ``at_risk`` of them, of which
    ``returned`` came back on that day.  ``returned_pct`` is the share that has
    come back by then.

    A line counts if all rows of its transaction id are equal, it shipped units,
    and it shipped by the latest order date.  Its first return from the ship date
    up to that day counts.  A category without a name is a group of its own;
    lines without a product row are left out.  Lines are counted per category and
    age first, so no task holds a category's lines.
    """
    as_of = sales.agg(F.max("order_date")).scalar()
    columns = ["sku_id", "ship_date", "units_shipped"]
    ids = sales.groupBy("transaction_id").agg(
        F.min(row_fingerprint(sales.columns)).alias("_least"), F.max(row_fingerprint(sales.columns)).alias("_most"),
        *[F.first(c).alias(c) for c in columns])
    lines = (ids.where((F.col("_least") == F.col("_most")) & (F.col("units_shipped") > 0) & (F.col("ship_date") <= as_of))
                .select("transaction_id", "sku_id", "ship_date"))
    back = returns.where(F.col("return_date") <= as_of).select("transaction_id", "return_date").distinct()
    first = (lines.join(back, "transaction_id").where(F.col("return_date") >= F.col("ship_date"))
                  .groupBy("transaction_id").agg(F.min("return_date").alias("_back")))
    ages = (lines.join(first, "transaction_id", "left").join(skus.select("sku_id", "category"), "sku_id")
                 .groupBy("category", F.datediff(F.coalesce("_back", as_of), "ship_date").alias("days_since_ship"))
                 .agg(F.count(F.lit(1)).alias("_lines"), F.count("_back").alias("returned")))
    by_age = Window.partitionBy("category").orderBy("days_since_ship")
    at_risk = F.sum("_lines").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stay = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ages.withColumn("at_risk", at_risk).withColumn("returned_pct", 100 * (1 - stay)).where(F.col("returned") > 0)
                .select("category", "days_since_ship", "at_risk", "returned", "returned_pct"))
