"""Streaming jobs: deduplicated ingest, running category-month revenue and stock-out alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ..functions.dates import month_start
from ..functions.numeric import money_sum, unit_sum
from ..sources.schemas import SALES_HISTORY

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB (off-heap, spills to disk) unless a store is chosen.

    Applies to streaming queries started afterwards; a restarted query keeps
    the store recorded in its checkpoint.
    """
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, ROCKSDB)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")


# --------------------------------------------------------------------------- deduplicated ingest

def dedup_sales(stream: DataFrame) -> DataFrame:
    """Drop order lines whose transaction id was already seen, for the whole life of the stream.

    No watermark: a late line is still checked against every id seen, so
    nothing is dropped for arriving late.  The seen ids are streaming state
    (hash-partitioned by id across the state store).
    """
    return stream.select(*SALES_HISTORY.names).dropDuplicates(["transaction_id"])


def start_sales_dedup(stream: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append first-seen lines to the Parquet table ``target``.

    The file sink commits each batch in its metadata log together with the
    checkpoint, so a restart resumes after the last committed batch with no
    loss and no repeats.
    """
    prefer_rocksdb_state(stream.sparkSession)
    writer = (dedup_sales(stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target))
    return _trigger(writer, once).start()


# --------------------------------------------------------------------------- running revenue per category and month

def category_month_revenue(stream: DataFrame, skus: DataFrame, salts: int = 16) -> DataFrame:
    """Revenue, units and lines per category and order month over all lines so far.

    The product table is a static lookup joined to each micro-batch.  Adaptive
    execution can't split a hot key in a stateful stream, so the lines of a
    product are dealt into ``salts`` parts, and a best seller never lands in one
    task.  The state is one row per category and month, so it stays small however
    long the stream runs, and a late line simply updates its month.
    """
    products = skus.select("sku_id", "category", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    lines = (stream.where(F.col("order_date").isNotNull())
                   .select("sku_id", "order_date", "revenue", "units_shipped",
                           F.pmod(F.xxhash64("transaction_id"), F.lit(salts)).cast("int").alias("salt")))
    return (lines.join(products, ["sku_id", "salt"])
                 .groupBy("category", month_start("order_date").alias("month_start"))
                 .agg(money_sum("revenue").alias("revenue"), unit_sum("units_shipped").alias("units_shipped"),
                      F.count(F.lit(1)).cast("long").alias("lines")))


def start_category_month_revenue(stream: DataFrame, skus: DataFrame, output: str, checkpoint: str,
                                 once: bool = True) -> StreamingQuery:
    """Keep ``output`` equal to the current totals.

    Each batch emits the complete (small) result and overwrites the output
    table; replaying a batch after a restart rewrites the same totals, so
    nothing is counted twice.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (category_month_revenue(stream, skus).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return _trigger(writer, once).start()


# --------------------------------------------------------------------------- stock-out alerts

ALERT_SCHEMA = "sku_id string, week_ending date, first_snapshot_id string"


def _same_week(left: DataFrame, right: DataFrame) -> Column:
    """Equal SKU and week, where a missing week equals a missing week."""
    return left["sku_id"].eqNullSafe(right["sku_id"]) & left["week_ending"].eqNullSafe(right["week_ending"])


def new_alerts(batch: DataFrame, raised: DataFrame | None) -> DataFrame:
    """Zero-stock SKU-weeks of a batch that have no alert yet, with their smallest snapshot id."""
    zero = (batch.where(F.col("units_on_hand") == 0)
                 .groupBy("sku_id", "week_ending").agg(F.min("snapshot_id").alias("first_snapshot_id")))
    if raised is None:
        return zero
    return zero.join(raised, _same_week(zero, raised), "left_anti")


def updates_path(alerts: str) -> str:
    return alerts.rstrip("/") + "_updates"


def alerts_of_weeks(alerts: DataFrame, weeks: list) -> DataFrame:
    """The alerts of some weeks; as the table is partitioned by week, no others are read."""
    week = F.col("week_ending")
    known = week.isin([w for w in weeks if w is not None])
    return alerts.where(known | week.isNull() if None in weeks else known)


def start_stockout_alerts(stream: DataFrame, alerts: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append one alert per SKU and week with a zero count to the table ``alerts``.

    Each batch anti-joins its candidates with the alerts already stored for its
    weeks, so a re-posted week raises nothing and a batch replayed after a
    restart finds its own alerts stored and adds none.  A zero count with a
    smaller snapshot id for a week already alerted is appended to
    ``<alerts>_updates`` instead (see ``current_alerts``).  The two tables are
    the only state.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = new_alerts(batch, None)
        try:
            raised = spark.read.schema(ALERT_SCHEMA).parquet(alerts)
        except AnalysisException:
            raised = None
        if raised is not None:
            weeks = [r.week_ending for r in candidates.select("week_ending").distinct().collect()]  # bounded by the calendar
            raised = alerts_of_weeks(raised, weeks)
            earlier = candidates.join(raised, _same_week(candidates, raised)
                                      & (candidates["first_snapshot_id"] < raised["first_snapshot_id"]), "left_semi")
            earlier.write.mode("append").parquet(updates_path(alerts))
        # One file for each week and batch.
        (new_alerts(batch, raised).repartition("week_ending")
         .write.mode("append").partitionBy("week_ending").parquet(alerts))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, once).start()


def current_alerts(spark, alerts: str) -> DataFrame:
    """The alerts with, per SKU and week, the smallest zero-count snapshot id seen so far."""
    raised = spark.read.schema(ALERT_SCHEMA).parquet(alerts).select("sku_id", "week_ending", "first_snapshot_id")
    try:
        updates = (spark.read.schema(ALERT_SCHEMA).parquet(updates_path(alerts))
                        .groupBy("sku_id", "week_ending").agg(F.min("first_snapshot_id").alias("_earlier"))
                        .select(F.col("sku_id").alias("_sku"), F.col("week_ending").alias("_week"), "_earlier"))
    except AnalysisException:
        return raised
    same = F.col("sku_id").eqNullSafe(F.col("_sku")) & F.col("week_ending").eqNullSafe(F.col("_week"))
    return (raised.join(updates, same, "left")
                  .select("sku_id", "week_ending",
                          F.least("first_snapshot_id", F.coalesce("_earlier", "first_snapshot_id"))
                           .alias("first_snapshot_id")))
