"""Stock at hand: promising it to open orders, and explaining how it changed between counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.flags import flag
from ..functions.numeric import unit_sum
from ..functions.rows import row_fingerprint
from ..operators.ranking import ranked_running_total


def counts_by_week(snapshots: DataFrame) -> DataFrame:
    """``sku_id``, ``week_ending`` and ``units_on_hand`` of each SKU's weekly counts.

    Of several counts of a week the one with the greatest snapshot id is taken;
    rows without a count or a week are left out.
    """
    known = snapshots.where(F.col("units_on_hand").isNotNull() & F.col("week_ending").isNotNull())
    last = known.groupBy("sku_id", "week_ending").agg(F.max(F.struct("snapshot_id", "units_on_hand")).alias("_last"))
    return last.select("sku_id", "week_ending", F.col("_last.units_on_hand").alias("units_on_hand"))


def units_by_day(rows: DataFrame, key: str, day: str, units: str) -> DataFrame:
    """``sku_id``, ``day`` and ``units``; rows equal in all columns count once, and rows without a date not at all."""
    return (rows.where(F.col(day).isNotNull()).select("sku_id", key, F.col(day).alias("day"), units, row_fingerprint(rows.columns).alias("_row")).distinct()
                .groupBy("sku_id", "day").agg(unit_sum(units).alias("units")))


def stock_at_hand(snapshots: DataFrame, *shipments: DataFrame) -> DataFrame:
    """``sku_id`` and ``stock``: each SKU's latest count less what shipped after that week, at least 0."""
    latest = (counts_by_week(snapshots).groupBy("sku_id").agg(F.max(F.struct("week_ending", "units_on_hand")).alias("_last"))
              .select("sku_id", "_last.*"))
    shipped = None
    for rows in shipments:
        days = units_by_day(rows, "transaction_id", "ship_date", "units_shipped")
        shipped = days if shipped is None else shipped.union(days)
    since = (shipped.join(latest, "sku_id").where(F.col("day") > F.col("week_ending"))
                    .groupBy("sku_id").agg(F.sum("units").alias("_since")))
    left = F.col("units_on_hand").cast("long") - F.coalesce("_since", F.lit(0))
    return latest.join(since, "sku_id", "left").select("sku_id", F.greatest(F.lit(0).cast("long"), left).alias("stock"))


def open_order_allocation(open_lines: DataFrame, snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Promise the stock at hand to the lines that have not shipped, oldest first.

    A line gets what the lines before it leave, up to its order; the rest is
    backordered.  Lines wait by order date (without one: last), then transaction
    id.  With 5 units in stock, lines of 3, 4 and 1 get 3, 2 and 0.  A SKU without
    a count has no stock, and an order of NULL or fewer than 0 units counts as 0.

    The queue is a running total over ranges of the sorted lines, so a SKU that
    everyone waits for spreads over many tasks.
    """
    waiting = open_lines.where(F.col("ship_date").isNull()).select(
        "transaction_id", "sku_id", "customer_id", "order_date", "units_ordered",
        F.greatest(F.lit(0), F.coalesce("units_ordered", F.lit(0))).cast("long").alias("_wanted"))
    queue = ranked_running_total(waiting, "_wanted", "transaction_id", ["sku_id"], running_col="_through",
                                 order=[F.col("order_date").asc_nulls_last()])
    stock = F.coalesce("stock", F.lit(0).cast("long"))
    gets = F.greatest(F.lit(0).cast("long"), F.least(F.col("_wanted"), stock - (F.col("_through") - F.col("_wanted"))))
    return (queue.join(stock_at_hand(snapshots, sales, open_lines), "sku_id", "left")
                 .select("transaction_id", "sku_id", "customer_id", "order_date", "units_ordered",
                         gets.alias("units_allocated"), (F.col("_wanted") - gets).alias("units_backordered")))


def stock_roll_forward(snapshots: DataFrame, sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Explain the change between each two successive counts of a SKU by shipments and restocked returns.

    ``unexplained_units`` is what the count exceeds the expected stock by: above 0
    stock came in without a record, below 0 it is missing.  Each movement belongs
    to the first count on or after its day.  Movements are summed per SKU and day
    before they meet the counts, so a window holds a SKU's days, not its lines.
    """
    counts = counts_by_week(snapshots)
    back = returns.where(flag("restockable"))
    moves = (units_by_day(sales, "transaction_id", "ship_date", "units_shipped").select("sku_id", "day", "units", F.lit(0).alias("_back"))
             .union(units_by_day(back, "return_id", "return_date", "units_returned").select("sku_id", "day", F.lit(0), "units")))
    days = (moves.select("sku_id", "day", F.lit(None).cast("date").alias("week_ending"), F.lit(None).cast("int").alias("units_on_hand"),
                         "units", "_back")
            .union(counts.select("sku_id", "week_ending", "week_ending", "units_on_hand", F.lit(0), F.lit(0))))
    onward = Window.partitionBy("sku_id").orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    weeks = (days.withColumn("_week", F.min("week_ending").over(onward)).where(F.col("_week").isNotNull())
                 .groupBy("sku_id", F.col("_week").alias("week_ending"))
                 .agg(F.max("units_on_hand").alias("units_counted"), F.sum("units").alias("units_shipped"),
                      F.sum("_back").alias("units_restocked")))
    before = Window.partitionBy("sku_id").orderBy("week_ending")
    pairs = (weeks.withColumn("previous_week_ending", F.lag("week_ending").over(before))
                  .withColumn("units_before", F.lag("units_counted").over(before))
                  .where(F.col("previous_week_ending").isNotNull()))
    expected = F.col("units_before") - F.col("units_shipped") + F.col("units_restocked")
    return pairs.select("sku_id", "week_ending", "previous_week_ending", "units_before", "units_shipped", "units_restocked",
                        "units_counted", (F.col("units_counted") - expected).alias("unexplained_units"))
