"""Derived tables: prices, valued returns, demand, reorder policy and stock position.

Each derivation turns business rules into column expressions over the input
tables; nothing is drawn at random.  Chains such as demand → policy →
position stay lazy DataFrames, so Spark plans each chain as one job.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import iso_week, week_ending
from ..functions.numeric import MONEY, money_sum, number, percent, rounded_quotient, unit_sum
from ..functions.rows import row_fingerprint
from ..sources.schemas import SALES_HISTORY

TRAILING_DAYS = 364
DEMAND_FLOOR = Decimal("0.05")
#: Holds the squares of any 64-bit sums.
WIDE = "decimal(38,0)"


def price_from_margin(skus: DataFrame) -> DataFrame:
    """List price implied by unit cost and target margin: ``cost / (1 − margin/100)``, to cents.

    NULL when an input is NULL or the margin is at least 100%.
    """
    cost, margin = F.col("unit_cost"), F.col("gross_margin_pct")
    calc = F.when(margin < 100, rounded_quotient(cost * F.lit(100), F.lit(100) - margin, 2, 10))
    return skus.select(
        "sku_id", "unit_cost", "gross_margin_pct", "list_price",
        calc.alias("list_price_calc"),
    ).withColumn("price_gap", (F.col("list_price") - F.col("list_price_calc")).cast("decimal(11,2)"))


def net_price(list_price, discount_pct) -> Column:
    """``list_price × (1 − discount/100)`` rounded half away from zero to cents, exactly."""
    lp = F.col(list_price) if isinstance(list_price, str) else list_price
    dp = F.col(discount_pct) if isinstance(discount_pct, str) else discount_pct
    return rounded_quotient(lp * (F.lit(100) - dp), F.lit(100), 2, 10)


def price_order_lines(lines: DataFrame, skus: DataFrame, customers: DataFrame) -> DataFrame:
    """Price new order lines and take the ship-to state from the customer.

    The unit price is rounded to cents before it bills the shipped units.  A
    missing product or customer leaves the dependent columns NULL; the result
    has the sales-history column order.
    """
    priced = (lines.join(skus.select("sku_id", "list_price"), "sku_id", "left")
                   .join(customers.select("customer_id", F.col("primary_state").alias("state_code")),
                         "customer_id", "left")
                   .withColumn("unit_price", net_price("list_price", "discount_pct")))
    priced = priced.withColumn("revenue", (F.col("units_shipped") * F.col("unit_price")).cast("decimal(12,2)"))
    return priced.select(*SALES_HISTORY.names)


def add_week_ending(df: DataFrame, date_col: str, week_col: str = "week_ending",
                    iso_col: str | None = "iso_week") -> DataFrame:
    """Add the Saturday closing each date's Sunday-to-Saturday week and that Saturday's ISO week."""
    out = df.withColumn(week_col, week_ending(date_col))
    return out.withColumn(iso_col, iso_week(week_col).cast("int")) if iso_col else out


def order_weeks(sales: DataFrame) -> DataFrame:
    """Every distinct order date with its Saturday week ending, ISO week and line count."""
    return (sales.where(F.col("order_date").isNotNull())
                 .groupBy("order_date").agg(F.count(F.lit(1)).cast("long").alias("lines"))
                 .select("order_date", week_ending("order_date").alias("week_ending"),
                         iso_week(week_ending("order_date")).cast("int").alias("iso_week"), "lines")
                 .orderBy("order_date"))


RESTOCK_REASONS = ("Overstock", "Duplicate Order")
CONDITIONAL_RESTOCK_REASON = "Wrong Part"


def unique_sales(sales: DataFrame, ids: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the sale of each transaction id in ``ids`` that has exactly one distinct row.

    Sales are first cut to the requested ids (a semi join, which adaptive
    execution broadcasts when the id list is small); an id with two different
    rows is ambiguous and dropped.  A fingerprint tells rows apart, so the other
    columns are never shuffled.
    """
    narrow = sales.select("transaction_id", *columns, row_fingerprint(SALES_HISTORY.names).alias("_row"))
    per_id = (narrow.join(ids.select("transaction_id").distinct(), "transaction_id", "left_semi").groupBy("transaction_id")
                    .agg(F.min("_row").alias("_least"), F.max("_row").alias("_most"), *[F.first(c).alias(c) for c in columns]))
    return per_id.where(F.col("_least") == F.col("_most")).drop("_least", "_most")


def value_returns(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Turn return requests into valued return lines from the original sale.

    A request counts once however often it repeats, and yields a row only when
    its sale is unambiguous and shipped units.  Units returned are the request
    capped by the units shipped, at least 1.
    """
    reqs = requests.distinct()
    sale = unique_sales(sales, reqs, "sku_id", "customer_id", "ship_date", "units_shipped", "unit_price").where(F.col("units_shipped") > 0)
    joined = reqs.join(sale, "transaction_id")
    req_units = F.col("units_requested")
    units = F.when(req_units.isNotNull(),
                   F.greatest(F.lit(1), F.least(F.col("units_shipped"), req_units))).cast("int")
    reason = F.col("return_reason")
    restock = (reason.isin(*RESTOCK_REASONS)
               | ((reason == CONDITIONAL_RESTOCK_REASON) & F.coalesce(F.col("resellable"), F.lit(False))))
    return joined.withColumn("units_returned", units).select(
        "return_id", "transaction_id", "sku_id", "customer_id",
        F.date_add("ship_date", F.col("lag_days")).alias("return_date"),
        "units_returned", "return_reason",
        (F.col("units_returned") * F.col("unit_price")).cast("decimal(12,2)").alias("return_value"),
        F.coalesce(restock, F.lit(False)).alias("restockable"),
        F.round(F.col("units_returned") * F.col("handling_rate"), 2).cast("decimal(10,2)").alias("handling_cost"),
    )


def latest_order_date(sales: DataFrame) -> Column:
    return sales.agg(F.max("order_date")).scalar()


def trailing_demand(sales: DataFrame, skus: DataFrame, as_of=None, days: int = TRAILING_DAYS,
                    floor: Decimal = DEMAND_FLOOR) -> DataFrame:
    """Shipped units and average daily demand per SKU over the ``days + 1`` dates up to ``as_of``.

    Demand is units / ``days``; a SKU with no positive units gets ``floor``
    instead, which is not a minimum for small positive demand.  ``as_of``
    defaults to the latest order date.
    """
    end = latest_order_date(sales) if as_of is None else F.lit(as_of).cast("date")
    window = (F.col("order_date") >= F.date_sub(end, days)) & (F.col("order_date") <= end)
    units = sales.where(window).groupBy("sku_id").agg(unit_sum("units_shipped").alias("trailing_units"))
    out = (skus.select("sku_id").join(units, "sku_id", "left")
               .withColumn("trailing_units", F.coalesce("trailing_units", F.lit(0)).cast("long")))
    return out.withColumn(
        "avg_daily_demand",
        F.when(F.col("trailing_units") > 0, F.col("trailing_units").cast("double") / F.lit(float(days)))
         .otherwise(F.lit(float(floor))))


def reorder_policy(demand: DataFrame, lead_times: DataFrame, z: float = 1.88, cv: float = 0.6,
                   cover_days: int = 28, days: int = TRAILING_DAYS, floor: Decimal = DEMAND_FLOOR) -> DataFrame:
    """Reorder point with safety stock, and reorder quantity, per SKU.

    ``reorder_point = ceil(d·L + z·(cv·d)·√L)`` in double precision, in that
    order.  ``reorder_qty = max(1, ceil(cover_days · units / days))`` in exact
    integers, or ``max(1, ceil(cover_days · floor))`` for SKUs on the floor.
    """
    d, lead = F.col("avg_daily_demand"), F.col("lead_days")
    point = F.ceil(d * lead + F.lit(z) * (F.lit(cv) * d) * F.sqrt(lead)).cast("long")
    floor_qty = max(1, int((Decimal(cover_days) * Decimal(floor)).to_integral_value(ROUND_CEILING)))
    units = F.col("trailing_units")
    qty = F.when(units > 0, F.greatest(F.lit(1), F.call_function(
        "div", units * F.lit(cover_days) + F.lit(days - 1), F.lit(days))).cast("long")) \
           .otherwise(F.lit(floor_qty).cast("long"))
    return (demand.join(lead_times.select("sku_id", "lead_days"), "sku_id")
                  .select("sku_id", "trailing_units", "avg_daily_demand", "lead_days",
                          F.when(lead.isNotNull(), point).alias("reorder_point"),
                          qty.alias("reorder_qty")))


def inventory_position(snapshots: DataFrame, policy: DataFrame, skus: DataFrame,
                       days: int = TRAILING_DAYS, floor: Decimal = DEMAND_FLOOR,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Recompute units on order, days on hand, stock value and stock-out per snapshot.

    Only the count is read from the snapshot; policy comes from ``policy``.
    Days on hand are exact: ``on_hand × days / trailing_units``, or
    ``on_hand / floor`` on the demand floor.  Weeks are independent.
    Snapshot columns named in ``carry`` come along as ``stored_<name>``.
    """
    on_hand = F.col("units_on_hand")
    point, qty = F.col("reorder_point"), F.col("reorder_qty")
    stored = [F.col(c).alias(f"stored_{c}") for c in carry]
    joined = (snapshots.select("snapshot_id", "week_ending", "sku_id", "units_on_hand", *stored)
                       .join(policy.select("sku_id", "trailing_units", "reorder_point", "reorder_qty"), "sku_id")
                       .join(skus.select("sku_id", "unit_cost"), "sku_id", "left"))
    on_order = F.when(on_hand.isNull() | point.isNull(), F.lit(None).cast("long")) \
                .when(on_hand <= point, qty).otherwise(F.lit(0).cast("long"))
    days_on_hand = F.when(F.col("trailing_units") > 0,
                          rounded_quotient(on_hand * F.lit(days), "trailing_units", 1, 12)) \
                    .otherwise(rounded_quotient(on_hand, number(floor), 1, 12))
    return joined.select(
        "snapshot_id", "week_ending", "sku_id", "units_on_hand",
        on_order.alias("units_on_order"),
        days_on_hand.alias("days_on_hand"),
        (on_hand * F.col("unit_cost")).cast(MONEY).alias("inventory_value"),
        (on_hand == 0).alias("stockout"),
        "reorder_point", "reorder_qty", "unit_cost", *[f"stored_{c}" for c in carry],
    )


def replenishment_plan(position: DataFrame) -> DataFrame:
    """SKUs whose latest counted stock is at or below the reorder point.

    The latest count is a ``max`` over (week, snapshot id) structs, an
    ordinary aggregate with map-side combining, not a window over each SKU.
    """
    latest = (position.where(F.col("units_on_hand").isNotNull())
                      .groupBy("sku_id")
                      .agg(F.max(F.struct("week_ending", "snapshot_id", "units_on_hand", "reorder_point",
                                          "reorder_qty", "unit_cost")).alias("_last")))
    last = latest.select("sku_id", "_last.*")
    return (last.where(F.col("reorder_point").isNotNull() & (F.col("units_on_hand") <= F.col("reorder_point")))
                .select("sku_id", "week_ending", "units_on_hand", "reorder_point", "reorder_qty",
                        (F.col("reorder_qty") * F.col("unit_cost")).cast(MONEY).alias("order_value"))
                .orderBy("sku_id"))


def weekly_sku_demand(sales: DataFrame) -> DataFrame:
    """Shipped units, lines and revenue per SKU and Saturday week ending (weeks with rows only)."""
    return (sales.where(F.col("order_date").isNotNull())
                 .groupBy("sku_id", week_ending("order_date").alias("week_ending"))
                 .agg(unit_sum("units_shipped").alias("units_shipped"),
                      F.count(F.lit(1)).cast("long").alias("lines"),
                      money_sum("revenue").alias("revenue")))


def stockout_frequency(snapshots: DataFrame, skus: DataFrame) -> DataFrame:
    """Weeks counted, weeks with a zero count, and their percentage, per SKU.

    Counts collapse to one row per SKU-week first, so a re-posted week counts once.
    Counts without a week are left out.
    """
    weeks = (snapshots.where(F.col("units_on_hand").isNotNull() & F.col("week_ending").isNotNull())
                      .groupBy("sku_id", "week_ending")
                      .agg(F.max((F.col("units_on_hand") == 0).cast("int")).alias("_out")))
    per_sku = weeks.groupBy("sku_id").agg(
        F.count(F.lit(1)).cast("long").alias("weeks_counted"),
        F.sum("_out").cast("long").alias("stockout_weeks"))
    return (per_sku.join(skus.select("sku_id", "category"), "sku_id")
                   .select("sku_id", "category", "weeks_counted", "stockout_weeks",
                           percent("stockout_weeks", "weeks_counted", 2, 5).alias("stockout_pct")))


def stockout_streaks(snapshots: DataFrame, skus: DataFrame) -> DataFrame:
    """Runs of consecutive out-of-stock weeks per SKU.

    A week is out of stock when any of its non-NULL counts is zero (a re-posted
    week counts once).  Runs are consecutive calendar weeks: a week without a
    count ends a run, and counts without a week are left out.  Per SKU of the product table with counted weeks:
    stockout_weeks, streaks (number of runs), longest_streak and the week
    ending of the latest run's last week.

    Counts collapse to one row per SKU-week first; runs are then found with
    the difference of a week index and a row number (gaps and islands), a
    window over one SKU's out-of-stock weeks at a time.
    """
    weeks = (snapshots.where(F.col("units_on_hand").isNotNull() & F.col("week_ending").isNotNull())
                      .groupBy("sku_id", "week_ending")
                      .agg(F.max((F.col("units_on_hand") == 0).cast("int")).alias("_out")))
    out_weeks = weeks.where(F.col("_out") == 1).withColumn(
        "_idx", F.floor(F.datediff("week_ending", F.lit("1970-01-03").cast("date")) / 7).cast("long"))
    per_sku = Window.partitionBy("sku_id").orderBy("_idx")
    runs = (out_weeks.withColumn("_run", F.col("_idx") - F.row_number().over(per_sku))
                     .groupBy("sku_id", "_run")
                     .agg(F.count(F.lit(1)).cast("long").alias("_len"), F.max("week_ending").alias("_end")))
    per_run = runs.groupBy("sku_id").agg(
        F.count(F.lit(1)).cast("long").alias("streaks"),
        F.max("_len").cast("long").alias("longest_streak"),
        F.sum("_len").cast("long").alias("stockout_weeks"),
        F.max("_end").alias("last_streak_end"))
    counted = weeks.select("sku_id").distinct()
    return (counted.join(skus.select("sku_id", "category"), "sku_id")
                   .join(per_run, "sku_id", "left")
                   .select("sku_id", "category",
                           F.coalesce("stockout_weeks", F.lit(0).cast("long")).alias("stockout_weeks"),
                           F.coalesce("streaks", F.lit(0).cast("long")).alias("streaks"),
                           F.coalesce("longest_streak", F.lit(0).cast("long")).alias("longest_streak"),
                           "last_streak_end"))


def weekly_demand_statistics(sales: DataFrame, skus: DataFrame, weeks: int = 52, as_of=None) -> DataFrame:
    """Mean, population standard deviation and CV of weekly shipped units, and weeks with demand, per SKU.

    Weeks are the ``weeks`` Saturday-ending weeks up to the one holding
    ``as_of``; weeks without sales count 0.  Weekly sums and their squares are
    exact decimals, so ``std = sqrt(n·Σu² − (Σu)²) / n`` has a single rounding.
    """
    end = latest_order_date(sales) if as_of is None else F.lit(as_of).cast("date")
    last_week = week_ending(end)
    first_week = F.date_sub(last_week, 7 * (weeks - 1))
    wk = week_ending("order_date")
    per_week = (sales.where((wk >= first_week) & (wk <= last_week))
                     .groupBy("sku_id", wk.alias("_week"))
                     .agg(unit_sum("units_shipped").alias("_u")))
    per_sku = per_week.groupBy("sku_id").agg(
        F.sum("_u").cast("long").alias("_s1"),
        F.sum((F.col("_u").cast("decimal(19,0)") * F.col("_u").cast("decimal(19,0)")).cast(WIDE)).cast(WIDE).alias("_s2"),
        F.count_if(F.col("_u") > 0).alias("active_weeks"))
    n = F.lit(weeks)
    out = (skus.select("sku_id").join(per_sku, "sku_id", "left")
               .withColumn("_s1", F.coalesce("_s1", F.lit(0)).cast("long"))
               .withColumn("_s2", F.coalesce("_s2", F.lit(0)).cast(WIDE))
               .withColumn("active_weeks", F.coalesce("active_weeks", F.lit(0))))
    mean = F.col("_s1").cast("double") / F.lit(float(weeks))
    s1 = F.col("_s1").cast("decimal(19,0)")
    std = F.sqrt(((n * F.col("_s2")).cast(WIDE) - (s1 * s1).cast(WIDE)).cast("double")) / F.lit(float(weeks))
    return out.select("sku_id", mean.alias("mean_units"), std.alias("std_units"),
                      F.when(mean != 0, std / mean).alias("cv"), "active_weeks")


def demand_variability(sales: DataFrame, skus: DataFrame, weeks: int = 52, as_of=None) -> DataFrame:
    """Mean, population standard deviation and CV of weekly shipped units per SKU."""
    return weekly_demand_statistics(sales, skus, weeks, as_of).drop("active_weeks")


def inventory_carrying_cost(snapshots: DataFrame, skus: DataFrame, carrying_rate=Decimal("0.25")) -> DataFrame:
    """Average stock value per SKU and the annual cost of carrying it at ``carrying_rate``."""
    stock = snapshots.groupBy("sku_id").agg(
        F.sum("inventory_value").alias("_sum"), F.count("inventory_value").alias("_n"))
    joined = skus.select("sku_id", "category").join(stock, "sku_id", "left")
    return joined.select(
        "sku_id", "category",
        rounded_quotient("_sum", "_n", 6, 22).alias("avg_inventory_value"),
        rounded_quotient(F.col("_sum") * number(carrying_rate), "_n", 2, 22).alias("annual_carrying_cost"),
    )


def carrying_cost_by_category(snapshots: DataFrame, skus: DataFrame, carrying_rate=Decimal("0.25")) -> DataFrame:
    """Average stock value and annual carrying cost rolled up per product category.

    Per category of the product table (exact text; NULL is a group): skus,
    stocked_skus (SKUs with at least one stock value), avg_inventory_value (the
    sum of the SKUs' average stock values, each rounded to 6 places as
    ``inventory_carrying_cost`` gives them) and annual_carrying_cost (that sum
    times the carrying rate, rounded half away from zero to cents).
    """
    per_sku = inventory_carrying_cost(snapshots, skus, carrying_rate)
    per_cat = per_sku.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("skus"),
        F.count("avg_inventory_value").cast("long").alias("stocked_skus"),
        F.sum("avg_inventory_value").cast("decimal(28,6)").alias("avg_inventory_value"))
    return per_cat.select(
        "category", "skus", "stocked_skus", "avg_inventory_value",
        rounded_quotient(F.col("avg_inventory_value") * number(carrying_rate), F.lit(1), 2, 24)
         .alias("annual_carrying_cost"),
    ).orderBy(F.col("category").asc_nulls_first())


def dead_stock(sales: DataFrame, skus: DataFrame, snapshots: DataFrame, as_of=None,
               days: int = TRAILING_DAYS) -> DataFrame:
    """SKUs holding stock that shipped nothing over the trailing year.

    A SKU is listed when its latest counted week (greatest week ending with a
    non-NULL count; ties to the greatest snapshot id) shows units on hand and
    its trailing units (as ``trailing_demand`` counts them up to ``as_of``)
    are 0.  Columns: the latest count's week and units, their value at unit
    cost, the last order date of any of the SKU's lines (NULL if never) and the
    days from it to ``as_of``.
    """
    end = latest_order_date(sales) if as_of is None else F.lit(as_of).cast("date")
    demand = trailing_demand(sales, skus, as_of=as_of, days=days).select("sku_id", "trailing_units")
    last_order = sales.groupBy("sku_id").agg(F.max("order_date").alias("last_order_date"))
    latest = (snapshots.where(F.col("units_on_hand").isNotNull())
                       .groupBy("sku_id")
                       .agg(F.max(F.struct("week_ending", "snapshot_id", "units_on_hand")).alias("_last"))
                       .select("sku_id", "_last.week_ending", "_last.units_on_hand"))
    idle = (latest.where(F.col("units_on_hand") > 0)
                  .join(demand.where(F.col("trailing_units") == 0), "sku_id")
                  .join(skus.select("sku_id", "category", "unit_cost"), "sku_id")
                  .join(last_order, "sku_id", "left"))
    return idle.select(
        "sku_id", "category", "week_ending", "units_on_hand",
        (F.col("units_on_hand") * F.col("unit_cost")).cast(MONEY).alias("stock_value"),
        "last_order_date",
        F.datediff(end, F.col("last_order_date")).alias("days_since_last_order"),
    ).orderBy(F.col("stock_value").desc_nulls_last(), "sku_id")
