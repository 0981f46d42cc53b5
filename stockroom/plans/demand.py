"""Forecasts of weekly demand, and demand corrected for weeks without stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import week_ending
from ..functions.numeric import unit_sum

YEAR = 52
HORIZON = 13
#: How much a forecast leans on the latest weeks instead of the whole year, and on the seasons of earlier years.
#: Seasons are damped: most SKUs sell a few units in single weeks, and the whole seasonal rise would miss more than it hits.
MIXES = tuple((recent, season) for recent in (0.0, 0.25) for season in (0.0, 0.5))


def _units(first: int, last: int) -> Column:
    """Units of weeks ``first`` to ``last``, by number."""
    return F.coalesce(F.sum(F.when(F.col("_week").between(first, last), F.col("_units"))), F.lit(0)).cast("double")


def _forecasts(weekly: DataFrame, skus: DataFrame, known: int, first: int) -> DataFrame:
    """A row per SKU and week after week ``known``, with a forecast for each of ``MIXES`` in the array ``_mixes``.

    Only weeks up to ``known`` are read.  A year's mean is split by season: the
    category's share of these weeks in up to two whole years since week
    ``first``, smoothed over three weeks, since a single SKU sells too little to
    show its own.
    """
    years = min(2, (known + 1 - first) // YEAR)
    past = weekly.where(F.col("_week") <= known)
    level = past.groupBy("sku_id").agg((_units(known - YEAR + 1, known) / YEAR).alias("_year"),
                                       (_units(known - HORIZON + 1, known) / HORIZON).alias("_recent"))
    by_category = past.join(skus.select("sku_id", F.coalesce("category", F.lit("")).alias("_category")).distinct(), "sku_id")
    mean = _units(known - years * YEAR + 1, known) / max(1, years * YEAR)

    def season(start: int, end: int) -> Column:
        """Mean units of these weeks in earlier years, against the mean of all weeks; 1 without sales."""
        units = sum([_units(start - n * YEAR, end - n * YEAR) for n in range(1, years + 1)], F.lit(0.0))
        return F.when(mean > 0, units / max(1, years * (end - start + 1)) / mean).otherwise(F.lit(1.0))

    ahead = F.array(*[season(known + h - 1, known + h + 1) for h in range(1, HORIZON + 1)])
    seasons = by_category.groupBy("_category").agg(ahead.alias("_ahead"), season(known - HORIZON + 1, known).alias("_now"))
    rows = (skus.select("sku_id", F.coalesce("category", F.lit("")).alias("_category"))
                .join(level, "sku_id", "left").join(seasons, "_category", "left")
                .select("sku_id", F.coalesce("_year", F.lit(0.0)).alias("_year"), F.coalesce("_recent", F.lit(0.0)).alias("_recent"),
                        F.coalesce("_now", F.lit(1.0)).alias("_now"),
                        F.posexplode(F.coalesce("_ahead", F.array_repeat(F.lit(1.0), HORIZON))).alias("_h", "_season")))

    def mixed(recent: float, season: float) -> Column:
        now = F.pow(F.greatest(F.col("_now"), F.lit(0.2)), F.lit(season))
        return (F.col("_year") * (1 - recent) + F.col("_recent") / now * recent) * F.pow("_season", F.lit(season))

    return rows.select("sku_id", (F.col("_h") + known + 1).cast("int").alias("_week"), F.array(*[mixed(*m) for m in MIXES]).alias("_mixes"))


def _best_mix(weekly: DataFrame, skus: DataFrame, known: int, first: int) -> int:
    """The place in ``MIXES`` of the mix that would have forecast earlier quarters best.

    These are the last one up to ``known``, and the one a year before those to be forecast.
    """
    errors = [0.0] * len(MIXES)
    for before in (known - HORIZON, known - YEAR):
        tried = _forecasts(weekly, skus, before, first).join(weekly, ["sku_id", "_week"], "left")
        actual = F.coalesce("_units", F.lit(0)).cast("double")
        found = tried.agg(*[F.round(F.sum(F.abs(F.col("_mixes")[i] - actual)), 3) for i in range(len(MIXES))]).first()
        errors = [e + (f or 0.0) for e, f in zip(errors, found)]
    return errors.index(min(errors))


def demand_forecast(sales: DataFrame, skus: DataFrame) -> DataFrame:
    """Expected shipped units of every SKU in the next 13 weeks, and a back-test on the last 13 known ones.

    Weeks run from Sunday to Saturday; the last known one is the last that the
    latest order date completes.  A forecast combines the SKU's mean over a year,
    its latest weeks and its category's seasons.  How much of each is chosen by
    how well it would have forecast the quarter before.  The back-test forecasts
    read nothing of the weeks that they are compared with, nor of later ones.
    Without any order date there are no rows.
    """
    earliest, latest = sales.agg(F.min("order_date"), F.max("order_date")).first()
    first = -((latest - earliest).days // 7) if latest else 0
    last = F.date_sub(F.next_day(F.date_add(F.lit(latest).cast("date"), 1), "Sat"), 7)  # a Saturday is its own
    week = F.floor(F.datediff(week_ending("order_date"), last) / 7).cast("int")
    weekly = (sales.where(F.col("order_date").isNotNull()).groupBy("sku_id", week.alias("_week"))
                   .agg(unit_sum("units_shipped").alias("_units")))
    out = None
    for known in (-HORIZON, 0):
        best = _best_mix(weekly, skus, known, first) if latest else 0
        part = _forecasts(weekly, skus, known, first).select("sku_id", "_week", F.greatest(F.lit(0.0), F.col("_mixes")[best]).alias("forecast_units"))
        out = part if out is None else out.union(part)
    actual = F.when(F.col("_week") <= 0, F.coalesce("_units", F.lit(0)).cast("long"))
    return (out.join(weekly, ["sku_id", "_week"], "left").where(F.lit(latest is not None))
               .select("sku_id", F.date_add(last, F.col("_week") * 7).alias("week_ending"), actual.alias("actual_units"), "forecast_units"))


def _censored_mean(weeks: DataFrame, units: str, short: str, name: str) -> DataFrame:
    """``sku_id`` and its mean ``units`` per week, where a ``short`` week's true figure may be any from ``units`` on.

    This is the Kaplan-Meier mean.  In ascending order, every short week hands its
    weight to the weeks after it in equal parts, as its demand was like that of the
    weeks in which at least as much was sold.  A last week keeps its own.
    """
    order = [F.col(units), (~F.col(short)).cast("int"), "week_ending"]
    ranked = weeks.withColumn("_left", F.row_number().over(
        Window.partitionBy("sku_id").orderBy(F.col(units).desc(), F.col(short).cast("int"), F.col("week_ending").desc())) - 1)
    hands_on = F.col(short) & (F.col("_left") > 0)
    before = Window.partitionBy("sku_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    grown = F.coalesce(F.sum(F.when(hands_on, F.log((F.col("_left") + 1) / F.col("_left"))).otherwise(0.0)).over(before), F.lit(0.0))
    weighted = ranked.withColumn("_weight", F.when(hands_on, 0.0).otherwise(F.exp(grown)))
    return weighted.groupBy("sku_id").agg((F.sum(F.col("_weight") * F.col(units)) / F.count(F.lit(1))).alias(name))


def unconstrained_demand(sales: DataFrame, snapshots: DataFrame, skus: DataFrame) -> DataFrame:
    """Mean weekly demand per SKU had stock never run out, over the 52 weeks up to the latest order.

    In a week whose count is 0, customers wanted at least what was shipped
    (``short_weeks``); ``demand_units`` replaces these weeks by the SKU's other
    ones in which as much or more was sold.  It is never below ``recorded_units``,
    the mean of what was shipped.

    ``trial_units`` tests the estimate on weeks whose demand is known, whatever
    was in stock: every second week is cut at the mean of the others, as if stock
    had run out there, and the estimate sees only what is left.  The closer it is
    to ``recorded_units``, the better.
    """
    last = week_ending(sales.agg(F.max("order_date")).scalar())
    span = F.sequence(F.date_sub(last, 7 * (YEAR - 1)), last, F.expr("interval 7 days"))
    shipped = (sales.where(F.col("order_date").isNotNull()).groupBy("sku_id", week_ending("order_date").alias("week_ending"))
                    .agg(unit_sum("units_shipped").alias("_units")))
    empty = snapshots.where(F.col("units_on_hand") == 0).select("sku_id", "week_ending", F.lit(True).alias("_short")).distinct()
    nth = F.posexplode_outer(span).alias("_nth", "week_ending")
    weeks = (skus.select("sku_id", nth).join(shipped, ["sku_id", "week_ending"], "left").join(empty, ["sku_id", "week_ending"], "left")
                 .select("sku_id", "week_ending", "_nth", F.coalesce("_units", F.lit(0)).cast("long").alias("_units"),
                         F.coalesce("_short", F.lit(False)).alias("_short")))
    first_half = F.avg(F.when(F.col("_nth") % 2 == 0, F.col("_units"))).over(Window.partitionBy("sku_id"))
    trial = weeks.withColumn("_cap", F.coalesce(F.floor(first_half), F.lit(0))).withColumn("_hit", (F.col("_nth") % 2 == 1) & (F.col("_units") >= F.col("_cap")))
    trial = trial.withColumn("_seen", F.when(F.col("_hit"), F.col("_cap")).otherwise(F.col("_units")))
    recorded = weeks.groupBy("sku_id").agg(F.count_if("_short").cast("int").alias("short_weeks"),
                                           (F.sum("_units") / F.lit(float(YEAR))).alias("recorded_units"))
    demand = F.when(F.col("short_weeks") > 0, F.greatest("recorded_units", "_demand")).otherwise(F.col("recorded_units"))
    return (recorded.join(_censored_mean(weeks, "_units", "_short", "_demand"), "sku_id")
                    .join(_censored_mean(trial, "_seen", "_hit", "trial_units"), "sku_id")
                    .select("sku_id", "short_weeks", "recorded_units", demand.alias("demand_units"), "trial_units"))
