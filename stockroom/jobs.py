"""Jobs: each query as a function of ``(spark, root)``.

``root`` is the folder holding one Parquet data set per table
(``<root>/<table>.parquet``).  A job reads the tables it needs with their
declared schemas and returns the result as a lazy DataFrame; jobs that load or
write tables do their writing under the session's shared checkpoint folder and
return a summary DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.numeric import MONEY, money_sum
from .operators import ranking as RK
from .operators import series as SER
from .plans import baskets, demand, margins, refresh, returning, stock
from .plans import derive as D
from .plans import integrity as I
from .plans import loads as L
from .plans import reports as R
from .plans import scorecards as S
from .plans import segments as SG
from .session import work_folder
from .sources.schemas import ALL_TABLES, CORE_TABLES, SALES_HISTORY
from .sources.tables import read_table, read_tables
from .streaming import jobs as ST
from .streaming.sources import read_table_stream


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# --------------------------------------------------------------------------- reports

def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per product category over the whole sales span, with the value a year earlier."""
    sales, skus = _t(spark, root, "sales_history", "sku_master")
    return R.revenue_trend(sales, skus)


def sku_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Every sold SKU ranked by revenue with its share, running share and 80/20 segment."""
    sales, skus = _t(spark, root, "sales_history", "sku_master")
    return R.sku_pareto(sales, skus)


def customer_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Every buying customer ranked by revenue with share, running share and dependency tier."""
    sales, customers = _t(spark, root, "sales_history", "customer_master")
    return R.customer_concentration(sales, customers)


def top10_customer_share(spark: SparkSession, root: str) -> DataFrame:
    """One row: how much of all revenue the ten largest customers hold."""
    sales, customers = _t(spark, root, "sales_history", "customer_master")
    return R.top_customer_share(sales, customers, 10)


def regional_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per thousand registered vehicles by sales region, ranked."""
    sales, locations = _t(spark, root, "sales_history", "location_master")
    return R.regional_penetration(sales, locations)


def abc_classification(spark: SparkSession, root: str) -> DataFrame:
    """A/B/C class of every SKU within its category at 80 and 95 percent of revenue."""
    sales, skus = _t(spark, root, "sales_history", "sku_master")
    return R.abc_classification(sales, skus)


def abc_distribution(spark: SparkSession, root: str) -> DataFrame:
    """SKU counts and revenue shares of the A, B and C classes inside each category."""
    sales, skus = _t(spark, root, "sales_history", "sku_master")
    return R.abc_distribution(R.abc_classification(sales, skus))


def inventory_turns(spark: SparkSession, root: str) -> DataFrame:
    """Annualised cost of goods sold, average stock value, turns and days on hand per SKU."""
    sales, skus, inv = _t(spark, root, "sales_history", "sku_master", "inventory_snapshot")
    return R.inventory_turns(sales, skus, inv)


def fill_rate_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Shipped over ordered units per sold SKU, flagged against the 97 percent guardrail."""
    sales, skus = _t(spark, root, "sales_history", "sku_master")
    return R.fill_rate_by_sku(sales, skus)


def fill_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Unit fill rate per category and overall, flagged against the 97 percent guardrail."""
    sales, skus = _t(spark, root, "sales_history", "sku_master")
    return R.fill_rate_by_category(sales, skus)


def return_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Return rates by value and by units per category, plus an overall row."""
    sales, returns, skus = _t(spark, root, "sales_history", "return_lines", "sku_master")
    return R.return_rate_by_category(sales, returns, skus)


def return_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Returned lines, units, value, value share and handling cost per stated reason."""
    (returns,) = _t(spark, root, "return_lines")
    return R.return_reasons(returns)


# --------------------------------------------------------------------------- reusable operators on the tables

def densify_months(spark: SparkSession, root: str) -> DataFrame:
    """Dense customer-month revenue and line counts over the whole sales span."""
    (sales,) = _t(spark, root, "sales_history")
    out = SER.densify_months(sales, ["customer_id"], "order_date",
                             {"revenue": F.sum(F.coalesce("revenue", F.lit(0))).cast(MONEY),
                              "line_count": F.count(F.lit(1)).cast("long")})
    return out.select("customer_id", "month_start", "revenue", "line_count")


def period_over_period(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change per customer on the dense customer-month series."""
    dense = densify_months(spark, root).select("customer_id", "month_start", "revenue")
    return SER.period_over_period(dense, ["customer_id"], "month_start", "revenue", prior_col="revenue_prior_year")


def cumulative_share(spark: SparkSession, root: str) -> DataFrame:
    """Customers banded A/B/C by cumulative revenue share within their customer type."""
    sales, customers = _t(spark, root, "sales_history", "customer_master")
    rev = sales.groupBy("customer_id").agg(money_sum("revenue").alias("revenue"))
    every = (customers.select("customer_id", "customer_type").join(rev, "customer_id", "left")
                      .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast(MONEY))))
    out = RK.cumulative_share(every, "revenue", "customer_id", ["customer_type"], cutoffs=(80, 95),
                              labels=("A", "B", "C"), rank_col="rank", share_col="share_pct",
                              cumulative_col="cumulative_pct", band_col="band")
    return out.select("customer_id", "customer_type", "revenue", F.col("rank").cast("int").alias("rank"),
                      "share_pct", "cumulative_pct", "band")


def share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each state's share of its region's revenue and of all located revenue."""
    sales, locations = _t(spark, root, "sales_history", "location_master")
    per_state = (sales.groupBy("state_code").agg(money_sum("revenue").alias("revenue"))
                      .join(locations.select("state_code", "region"), "state_code"))
    out = RK.share_of_total(per_state, "revenue", ["region"], "pct_of_region", 2, 5)
    out = RK.share_of_total(out, "revenue", (), "pct_of_total", 2, 5)
    return out.select("state_code", "region", "revenue", "pct_of_region", "pct_of_total")


# --------------------------------------------------------------------------- derivations

def price_from_margin(spark: SparkSession, root: str) -> DataFrame:
    """List price implied by cost and target margin, next to the stored price."""
    (skus,) = _t(spark, root, "sku_master")
    return D.price_from_margin(skus)


def price_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """New order lines priced from list price and discount, billed on shipped units."""
    lines, skus, customers = _t(spark, root, "open_order_lines", "sku_master", "customer_master")
    return D.price_order_lines(lines, skus, customers)


def week_ending(spark: SparkSession, root: str) -> DataFrame:
    """Every order date with its Saturday week ending, ISO week and line count."""
    (sales,) = _t(spark, root, "sales_history")
    return D.order_weeks(sales)


def value_returns(spark: SparkSession, root: str) -> DataFrame:
    """Return requests turned into valued return lines from their original sale."""
    requests, sales = _t(spark, root, "return_requests", "sales_history")
    return D.value_returns(requests, sales)


def trailing_demand(spark: SparkSession, root: str) -> DataFrame:
    """Shipped units and average daily demand per SKU over the last 52 weeks."""
    sales, skus = _t(spark, root, "sales_history", "sku_master")
    return D.trailing_demand(sales, skus)


def _policy(spark: SparkSession, root: str) -> DataFrame:
    sales, skus, leads = _t(spark, root, "sales_history", "sku_master", "sku_lead_times")
    return D.reorder_policy(D.trailing_demand(sales, skus), leads)


def reorder_policy(spark: SparkSession, root: str) -> DataFrame:
    """Reorder point with safety stock and reorder quantity per SKU."""
    return _policy(spark, root)


def _position(spark: SparkSession, root: str, carry=()) -> DataFrame:
    snaps, skus = _t(spark, root, "inventory_snapshot", "sku_master")
    return D.inventory_position(snaps, _policy(spark, root), skus, carry=tuple(carry))


def inventory_position(spark: SparkSession, root: str) -> DataFrame:
    """Units on order, days on hand, stock value and stock-out per weekly count, recomputed."""
    return _position(spark, root).select("snapshot_id", "week_ending", "sku_id", "units_on_hand",
                                         "units_on_order", "days_on_hand", "inventory_value", "stockout")


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    """SKUs whose latest count is at or below the reorder point, with quantity and value."""
    return D.replenishment_plan(_position(spark, root))


def weekly_sku_demand(spark: SparkSession, root: str) -> DataFrame:
    """Shipped units, lines and revenue per SKU and Saturday week."""
    (sales,) = _t(spark, root, "sales_history")
    return D.weekly_sku_demand(sales)


def stockout_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Weeks counted and weeks out of stock per SKU."""
    snaps, skus = _t(spark, root, "inventory_snapshot", "sku_master")
    return D.stockout_frequency(snaps, skus)


def carrying_cost_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Average stock value and annual carrying cost per product category."""
    snaps, skus = _t(spark, root, "inventory_snapshot", "sku_master")
    return D.carrying_cost_by_category(snaps, skus)


def dead_stock(spark: SparkSession, root: str) -> DataFrame:
    """SKUs holding stock that shipped nothing over the trailing year, with the idle value."""
    sales, skus, snaps = _t(spark, root, "sales_history", "sku_master", "inventory_snapshot")
    return D.dead_stock(sales, skus, snaps)


def stockout_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive out-of-stock weeks per SKU: count, longest and latest end."""
    snaps, skus = _t(spark, root, "inventory_snapshot", "sku_master")
    return D.stockout_streaks(snaps, skus)


def demand_variability(spark: SparkSession, root: str) -> DataFrame:
    """Mean, standard deviation and CV of weekly shipped units per SKU over 52 weeks."""
    sales, skus = _t(spark, root, "sales_history", "sku_master")
    return D.demand_variability(sales, skus)


def inventory_carrying_cost(spark: SparkSession, root: str) -> DataFrame:
    """Average stock value per SKU and its annual cost at a 25 percent carrying rate."""
    snaps, skus = _t(spark, root, "inventory_snapshot", "sku_master")
    return D.inventory_carrying_cost(snaps, skus)


# --------------------------------------------------------------------------- integrity and audits

def _core(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, [s.name for s in CORE_TABLES])


def normalize_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every raw flag text per table and column, the boolean it means, and its row count."""
    return I.flag_values(read_tables(spark, root, ["sku_master", "return_lines", "inventory_snapshot"]))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key, not-null and text-length violations per core table and rule."""
    return I.check_constraints(_core(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose foreign key has no parent, for the seven declared keys."""
    return I.check_foreign_keys(_core(spark, root))


def row_count_audit(spark: SparkSession, root: str, expected=None) -> DataFrame:
    """Rows loaded per core table next to an optional expected count."""
    return I.row_count_audit(_core(spark, root), expected)


def remap_regions(spark: SparkSession, root: str) -> DataFrame:
    """Each location's region before and after the state-to-region map."""
    (locations,) = _t(spark, root, "location_master")
    return I.region_changes(locations)


def region_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of states per sales region after the remap."""
    (locations,) = _t(spark, root, "location_master")
    return I.region_state_counts(I.remap_regions(locations))


def customer_region_audit(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose stored region disagrees with their primary state's region."""
    (customers,) = _t(spark, root, "customer_master")
    return I.customer_region_audit(customers)


def sales_state_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Lines shipped to a state other than the customer's primary state, per customer and state."""
    sales, customers = _t(spark, root, "sales_history", "customer_master")
    return I.sales_state_mismatch(sales, customers)


def return_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Return lines that contradict their original sale, per rule."""
    returns, sales = _t(spark, root, "return_lines", "sales_history")
    return I.return_integrity(returns, sales)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose price or revenue disagrees with list price, discount and units."""
    sales, skus = _t(spark, root, "sales_history", "sku_master")
    return I.revenue_reconciliation(sales, skus)


def inventory_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored policy and position columns of each weekly count against their recomputation."""
    snaps = read_table(spark, root, "inventory_snapshot")
    position = _position(spark, root, carry=("units_on_order", "reorder_point", "reorder_qty",
                                             "inventory_value", "days_on_hand", "stockout_flag"))
    return I.inventory_reconciliation(snaps, position)


def date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Lines with missing or contradictory order and ship dates, per rule."""
    (sales,) = _t(spark, root, "sales_history")
    return I.date_anomalies(sales)


def dedup_sales_history(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct order line once, with its number of copies."""
    (sales,) = _t(spark, root, "sales_history")
    return I.dedup_sales_history(sales)


def supplier_profile(spark: SparkSession, root: str) -> DataFrame:
    """Supplier count, lead time, quality, on-time rate and tariff per country of origin."""
    (suppliers,) = _t(spark, root, "supplier_master")
    return I.supplier_profile(suppliers)


# --------------------------------------------------------------------------- trends, mixes and scorecards

def revenue_trend_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per sales region over the whole sales span, with year-over-year change."""
    sales, locations = _t(spark, root, "sales_history", "location_master")
    return S.revenue_trend_by_region(sales, locations)


def revenue_trend_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per order channel over the whole sales span, with year-over-year change."""
    (sales,) = _t(spark, root, "sales_history")
    return S.revenue_trend_by_channel(sales)


def channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each order channel's share of its month's revenue and lines."""
    (sales,) = _t(spark, root, "sales_history")
    return S.channel_mix(sales)


def month_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Category-months of the sales span without any sale."""
    sales, skus = _t(spark, root, "sales_history", "sku_master")
    return S.month_coverage_gaps(sales, skus)


def sku_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per SKU: revenue, ABC class, fill rate, returns and inventory turns."""
    sales, skus, returns, inv = _t(spark, root, "sales_history", "sku_master", "return_lines", "inventory_snapshot")
    return S.sku_scorecard(sales, skus, returns, inv)


def category_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per category: SKUs by ABC class, revenue, fill rate and return rate."""
    sales, skus, returns = _t(spark, root, "sales_history", "sku_master", "return_lines")
    return S.category_scorecard(sales, skus, returns)


def customer_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per buying customer: revenue, activity span, breadth, returns and tier."""
    sales, customers, returns = _t(spark, root, "sales_history", "customer_master", "return_lines")
    return S.customer_scorecard(sales, customers, returns)


def approx_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buying customers per month and region."""
    sales, locations = _t(spark, root, "sales_history", "location_master")
    return S.approx_active_customers(sales, locations)


def approx_heavy_skus(spark: SparkSession, root: str) -> DataFrame:
    """SKUs that carry at least one percent of all order lines, with their share."""
    (sales,) = _t(spark, root, "sales_history")
    return S.approx_heavy_skus(sales)


# --------------------------------------------------------------------------- loads and writes
#
# These jobs write under a fresh folder below the session's shared checkpoint
# folder (``spark.checkpoint.dir``), which on a cluster is storage every
# executor reaches.  They return a summary, or the written table read back.

def _core_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, [s.name for s in CORE_TABLES])


def write_tables(spark: SparkSession, root: str, fmt: str = "parquet", target: str | None = None) -> DataFrame:
    """Full refresh of all ten tables into a folder, as Parquet or CSV with a header."""
    target = target or work_folder(spark, "write_tables")
    return L.write_tables(spark, read_tables(spark, root, [s.name for s in ALL_TABLES]), target, fmt)


def load_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """CSV round trip of the seven core tables: write stand-in files, load them typed, compare."""
    target = target or work_folder(spark, "load_csv")
    return L.csv_round_trip(spark, _core_tables(spark, root), target)


def load_tables(spark: SparkSession, root: str, target: str | None = None, expected=None, strict: bool = False) -> DataFrame:
    """Validated full load; writes the clean tables only when no rule is broken, and reports either way.

    With ``strict`` a broken rule raises ``LoadRejected``, which holds the report.
    """
    target = target or work_folder(spark, "load_tables")
    return L.load_tables(spark, _core_tables(spark, root), target, expected, raise_on_violation=strict)


def quarantine_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load keeping valid rows and quarantining each broken row with its rule."""
    target = target or work_folder(spark, "quarantine_load")
    return L.quarantine_load(spark, _core_tables(spark, root), target)


def quarantine_rejects(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The rows that a quarantine load rejects, each with its table and rule."""
    target = target or work_folder(spark, "quarantine_rejects")
    L.quarantine_load(spark, _core_tables(spark, root), target)
    return L.rejected_rows(spark, target)


def incremental_sales_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge monthly sales extracts, in month order, into a target keyed by transaction id."""
    target = target or work_folder(spark, "incremental_sales_load")
    (sales,) = _t(spark, root, "sales_history")
    return L.incremental_sales_load(spark, L.month_extracts(sales), target)


def run_reports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the eleven reports and write each as its own table."""
    target = target or work_folder(spark, "run_reports")
    return L.run_reports(spark, _core_tables(spark, root), target)


def sku_class_writeback(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The product table with computed ABC classes merged in by SKU, written and read back."""
    target = target or work_folder(spark, "sku_class_writeback")
    sales, skus = _t(spark, root, "sales_history", "sku_master")
    path = os.path.join(target, "sku_master")
    L.sku_class_writeback(skus, R.abc_classification(sales, skus)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sku_master_writeback(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The product table with its ABC and XYZ classes, score and tier filled, written and read back."""
    target = target or work_folder(spark, "sku_master_writeback")
    sales, skus, returns, stock = _t(spark, root, "sales_history", "sku_master", "return_lines", "inventory_snapshot")
    filled = L.fill_columns(
        skus, "sku_id", SG.tier_recommendation(sales, skus).select("sku_id", "abc_class", "tier_recommendation"),
        SG.xyz_classification(sales, skus).select("sku_id", "xyz_class"),
        SG.composite_score(sales, skus, returns, stock).select("sku_id", "composite_score"))
    return _stored(spark, filled, os.path.join(target, "sku_master"))


def customer_master_writeback(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The customer table with its RFM segments and churn probabilities filled, written and read back."""
    target = target or work_folder(spark, "customer_master_writeback")
    sales, customers, returns = _t(spark, root, "sales_history", "customer_master", "return_lines")
    filled = L.fill_columns(
        customers, "customer_id", SG.rfm_segmentation(sales, customers).select("customer_id", "rfm_segment"),
        SG.churn_probability(sales, customers, returns).select("customer_id", "churn_probability"))
    return _stored(spark, filled, os.path.join(target, "customer_master"))


def _stored(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    L.guard_not_reading(path, [table])
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def returns_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The returns fact with newly valued return requests merged in by return id."""
    target = target or work_folder(spark, "returns_merge")
    returns, requests, sales = _t(spark, root, "return_lines", "return_requests", "sales_history")
    path = os.path.join(target, "return_lines")
    L.returns_merge(returns, requests, sales).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def full_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load, clean and fill all core tables, run the eleven reports on them, and publish everything as one version."""
    return refresh.full_refresh(spark, _core_tables(spark, root), target or work_folder(spark, "full_refresh"))


# --------------------------------------------------------------------------- planning

def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Weekly units expected of every SKU for the next 13 weeks, with a back-test on the last 13."""
    return demand.demand_forecast(*_t(spark, root, "sales_history", "sku_master"))


def unconstrained_demand(spark: SparkSession, root: str) -> DataFrame:
    """What customers would have bought of each SKU had stock never run out."""
    return demand.unconstrained_demand(*_t(spark, root, "sales_history", "inventory_snapshot", "sku_master"))


def parts_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of SKUs that customers order on the same day more or less often than chance."""
    return baskets.parts_bought_together(*_t(spark, root, "sales_history"))


def open_order_allocation(spark: SparkSession, root: str) -> DataFrame:
    """The stock at hand promised to open orders, oldest first, and what must be backordered."""
    return stock.open_order_allocation(*_t(spark, root, "open_order_lines", "inventory_snapshot", "sales_history"))


def stock_roll_forward(spark: SparkSession, root: str) -> DataFrame:
    """What shipments and restocked returns don't explain of the change between two stock counts."""
    return stock.stock_roll_forward(*_t(spark, root, "inventory_snapshot", "sales_history", "return_lines"))


def unfilled_demand_causes(spark: SparkSession, root: str) -> DataFrame:
    """Units that each SKU failed to deliver, by whether it was out of stock or shipping failed."""
    return margins.unfilled_demand_causes(*_t(spark, root, "sales_history", "inventory_snapshot", "sku_master"))


def customer_profitability(spark: SparkSession, root: str) -> DataFrame:
    """What each customer earns the company after cost of goods, returns and handling."""
    return margins.customer_profitability(*_t(spark, root, "sales_history", "customer_master", "sku_master", "return_lines"))


def return_curves(spark: SparkSession, root: str) -> DataFrame:
    """The share of shipped lines that come back within so many days, per category."""
    return returning.return_curves(*_t(spark, root, "sales_history", "return_lines", "sku_master"))


# --------------------------------------------------------------------------- streams
#
# Each stream job runs its query over every file present (an ``availableNow``
# trigger), waits for it, and returns the output table read back.  With a
# ``target`` the job keeps its table and progress there, so the next run goes on
# where this one stopped; without one it starts afresh.

def _stream_folders(spark: SparkSession, job: str, target: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = work_folder(spark, job)
    if target:
        return target, checkpoint or target.rstrip("/") + "_checkpoint"
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def stream_sales_dedup(spark: SparkSession, root: str, target: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Order lines ingested as a stream, each transaction id kept once."""
    output, checkpoint = _stream_folders(spark, "stream_sales_dedup", target, checkpoint)
    query = ST.start_sales_dedup(read_table_stream(spark, root, "sales_history"), output, checkpoint)
    query.awaitTermination()
    return spark.read.schema(SALES_HISTORY.schema).parquet(output)


def stream_category_month_revenue(spark: SparkSession, root: str, target: str | None = None,
                                  checkpoint: str | None = None) -> DataFrame:
    """Revenue, units and lines per category and month, kept current from the order-line stream."""
    output, checkpoint = _stream_folders(spark, "stream_category_month_revenue", target, checkpoint)
    (skus,) = _t(spark, root, "sku_master")
    query = ST.start_category_month_revenue(read_table_stream(spark, root, "sales_history"), skus, output, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(output).select("category", "month_start", "revenue", "units_shipped", "lines")


def stream_stockout_alerts(spark: SparkSession, root: str, target: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """One alert per SKU and week whose stock count shows zero units."""
    output, checkpoint = _stream_folders(spark, "stream_stockout_alerts", target, checkpoint)
    query = ST.start_stockout_alerts(read_table_stream(spark, root, "inventory_snapshot"), output, checkpoint)
    query.awaitTermination()
    return ST.current_alerts(spark, output)


# --------------------------------------------------------------------------- segments and scores

def xyz_classification(spark: SparkSession, root: str) -> DataFrame:
    """X/Y/Z class per SKU from the variability of its weekly demand."""
    sales, skus = _t(spark, root, "sales_history", "sku_master")
    return SG.xyz_classification(sales, skus)


def composite_score(spark: SparkSession, root: str) -> DataFrame:
    """A 0-100 score per SKU from value, stability, margin, service and return quality."""
    sales, skus, returns, inv = _t(spark, root, "sales_history", "sku_master", "return_lines", "inventory_snapshot")
    return SG.composite_score(sales, skus, returns, inv)


def tier_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Stocking tier per SKU from its ABC and XYZ classes."""
    sales, skus = _t(spark, root, "sales_history", "sku_master")
    return SG.tier_recommendation(sales, skus)


def rfm_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores and segment per customer."""
    sales, customers = _t(spark, root, "sales_history", "customer_master")
    return SG.rfm_segmentation(sales, customers)


def churn_probability(spark: SparkSession, root: str) -> DataFrame:
    """Estimated probability that each customer has stopped buying."""
    sales, customers, returns = _t(spark, root, "sales_history", "customer_master", "return_lines")
    return SG.churn_probability(sales, customers, returns)


def demand_archetype_clustering(spark: SparkSession, root: str) -> DataFrame:
    """SKUs clustered into stable, moderate and erratic demand archetypes."""
    sales, skus = _t(spark, root, "sales_history", "sku_master")
    return SG.demand_archetype_clustering(sales, skus)


def expected_revenue_index(spark: SparkSession, root: str) -> DataFrame:
    """Expected revenue per region from its vehicle share, and actual over expected."""
    sales, locations = _t(spark, root, "sales_history", "location_master")
    return SG.expected_revenue_index(sales, locations)
