"""Calendar expressions: months and Sunday-to-Saturday weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def week_ending(c) -> Column:
    """The Saturday that closes the date's Sunday-to-Saturday week (a Saturday maps to itself).

    ``dayofweek`` numbers Sunday 1 through Saturday 7.
    """
    d = _col(c)
    return F.date_add(d, F.lit(7) - F.dayofweek(d))


def iso_week(c) -> Column:
    """ISO-8601 week number."""
    return F.weekofyear(_col(c))


def month_spine(lo: Column, hi: Column) -> Column:
    """Every month start from ``lo``'s month to ``hi``'s month, as an array to explode."""
    return F.sequence(month_start(lo), month_start(hi), F.expr("interval 1 month"))
