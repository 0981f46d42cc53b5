"""Ranking, running totals and shares (Pareto, ABC and concentration bands).

A running total ordered over a whole table is, in plain SQL, a window without
a partition, which Spark evaluates in one task.  ``ranked_running_total``
instead range-partitions the rows on the full sort key, runs the window inside
each range, and adds the totals of the ranges before it.  Every task then holds
about ``rows / parts`` rows, even when one group (a category, a customer type)
holds most of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import percent, share_at_most
from ..session import checkpoint_root

_PART = "_range_part"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on equal keys where NULL matches NULL; keeps one copy of each key."""
    renamed = right.select([F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[f"_r_{k}" for k in keys])


def ranked_running_total(df: DataFrame, measure: str, tie_break: str, partition_by: Sequence[str] = (),
                         rank_col: str = "rank", running_col: str = "running",
                         total_col: str = "total", parts: int | None = None,
                         order: Sequence[Column] | None = None) -> DataFrame:
    """Rank rows by ``measure`` descending then ``tie_break`` ascending within ``partition_by``.

    ``order`` ranks by other columns instead, still followed by ``tie_break``.

    Adds ``rank_col`` (1, 2, ...; ties broken by ``tie_break``, which must be
    unique within a partition), ``running_col`` (the measure summed through this
    rank, inclusive) and ``total_col`` (the partition's total).  ``measure`` must
    not be NULL.

    Plan: one range shuffle on (partition, measure desc, tie_break), stored
    with each row's range id as a checkpoint; a window inside each (partition,
    range) pair; and a small table of per-range sums (one row per range and
    partition) whose prefix sums give each range its offset.  The input is
    one row per ranked entity (already aggregated), so the checkpoint is
    dimension-sized.
    """
    partition_by = list(partition_by)
    spark = df.sparkSession
    if parts is None:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [*(order or [F.col(measure).desc()]), F.col(tie_break).asc()]
    checkpoint_root(spark)
    # The range id comes from the task that holds the row, so it is only
    # meaningful for this one shuffle: the rows and their ids are checkpointed
    # (written to the shared checkpoint folder) and both branches below read
    # that stored copy, whatever column pruning or task retries do.
    ranged = (df.repartitionByRange(parts, *[F.col(p).asc_nulls_first() for p in partition_by], *order)
                .withColumn(_PART, F.spark_partition_id())
                .checkpoint(eager=True))

    local = Window.partitionBy(*partition_by, _PART).orderBy(*order)
    local_rows = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = (ranged
                  .withColumn("_local_rank", F.row_number().over(local))
                  .withColumn("_local_running", F.sum(measure).over(local_rows)))

    stats = ranged.groupBy(*partition_by, _PART).agg(
        F.sum(measure).alias("_part_sum"), F.count(F.lit(1)).alias("_part_rows"))
    before = (Window.partitionBy(*partition_by).orderBy(_PART)
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*partition_by)
    offsets = stats.select(
        *partition_by, _PART,
        F.coalesce(F.sum("_part_sum").over(before), F.lit(0)).alias("_offset_sum"),
        F.coalesce(F.sum("_part_rows").over(before), F.lit(0)).alias("_offset_rows"),
        F.sum("_part_sum").over(whole).alias("_group_total"),
    )

    joined = _null_safe_join(with_local, offsets, partition_by + [_PART])
    return (joined
            .withColumn(rank_col, (F.col("_offset_rows") + F.col("_local_rank")).cast("long"))
            .withColumn(running_col, (F.col("_offset_sum") + F.col("_local_running")).cast(df.schema[measure].dataType))
            .withColumn(total_col, F.col("_group_total").cast(df.schema[measure].dataType))
            .drop(_PART, "_local_rank", "_local_running", "_offset_sum", "_offset_rows", "_group_total"))


def band(running: Column | str, total: Column | str, cutoffs: Sequence, labels: Sequence[str]) -> Column:
    """Label from the unrounded running share: the first cutoff it does not exceed wins.

    ``labels`` has one more entry than ``cutoffs``; the last is the remainder,
    which also takes every row of a partition whose total is not positive.
    """
    if len(labels) != len(cutoffs) + 1:
        raise ValueError("labels must have one entry more than cutoffs")
    expr = None
    for cut, label in zip(cutoffs, labels):
        cond = share_at_most(running, total, cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(labels[-1]) if expr is None else expr.otherwise(F.lit(labels[-1]))


def cumulative_share(df: DataFrame, measure: str, tie_break: str, partition_by: Sequence[str] = (),
                     cutoffs: Sequence = (), labels: Sequence[str] = (), rank_col: str = "rank",
                     share_col: str | None = "share_pct", cumulative_col: str = "cumulative_pct",
                     band_col: str | None = "band", share_scale: int = 4, share_precision: int = 7,
                     cumulative_scale: int = 4, cumulative_precision: int = 7,
                     parts: int | None = None) -> DataFrame:
    """Rank, share of the partition total, running share and a threshold band.

    Shares are ``x × 100 / total`` rounded once, half away from zero; NULL when
    the total is 0.  The band compares the unrounded running share with each
    cutoff, so the row that crosses a cutoff falls in the next band.
    """
    ranked = ranked_running_total(df, measure, tie_break, partition_by, rank_col=rank_col,
                                  running_col="_running", total_col="_total", parts=parts)
    out = ranked
    if share_col:
        out = out.withColumn(share_col, F.when(F.col("_total") != 0,
                                               percent(measure, "_total", share_scale, share_precision)))
    out = out.withColumn(cumulative_col, F.when(F.col("_total") != 0,
                                                percent("_running", "_total", cumulative_scale, cumulative_precision)))
    if band_col and labels:
        out = out.withColumn(band_col, band("_running", "_total", cutoffs, labels))
    return out.drop("_running", "_total")


def share_of_total(df: DataFrame, measure: str, partition_by: Sequence[str] = (), share_col: str = "pct",
                   scale: int = 2, precision: int = 5) -> DataFrame:
    """Each row's percentage of its partition's total of ``measure`` (or of the grand total).

    The totals are an aggregate joined back on the partition keys (NULL keys
    match), or a scalar subquery when there is no partition, so no window runs
    over all rows in one task.
    """
    partition_by = list(partition_by)
    if partition_by:
        totals = df.groupBy(*partition_by).agg(F.sum(measure).alias("_share_total"))
        out = _null_safe_join(df, totals, partition_by)
    else:
        out = df.withColumn("_share_total", df.agg(F.sum(measure)).scalar())
    return (out.withColumn(share_col, percent(measure, "_share_total", scale, precision))
               .drop("_share_total"))
