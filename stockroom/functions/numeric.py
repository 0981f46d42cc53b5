"""Exact decimal arithmetic for shares, rates and prices.

Spark's decimal division keeps a limited scale and rounds the quotient, so a
second rounding to the output scale can be off by one in the last digit, and
``col * 100.0`` silently turns a decimal into a double.  The helpers here round
exactly once, half away from zero, using integer division of scaled decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest quotient that fits a long, with margin: beyond it ``div`` would wrap.
_LONG_LIMIT = 9.0e18

MONEY = T.DecimalType(22, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number(value) -> Column:
    """A literal that keeps exact arithmetic: an int, or a Decimal for fractions."""
    d = Decimal(str(value))
    if d == d.to_integral_value():
        return F.lit(int(d))
    return F.lit(d)


def rounded_quotient(num, den, scale: int, precision: int | None = None) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    NULL when either side is NULL or ``den`` is 0.  For |n| and |d| the result is
    ``(2·|n|·10^s + |d|) div (2·|d|)`` scaled back by 10^-s, with the sign of
    ``n·d``.  Operands may be integers or decimals; all arithmetic stays in exact
    decimals inside the JVM.  A quotient beyond the range of a long raises.
    """
    n, d = _col(num), _col(den)
    an, ad = F.abs(n), F.abs(d)
    shifted = an * F.lit(2 * 10 ** scale) + ad
    twice = ad * F.lit(2)
    quotient = F.when(
        shifted.cast("double") >= twice.cast("double") * F.lit(_LONG_LIMIT),
        F.raise_error(F.lit("rounded_quotient: quotient exceeds the long range")).cast("long"),
    ).otherwise(F.call_function("div", shifted, twice))
    signed = quotient * F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    value = signed.cast(T.DecimalType(20, 0))
    if scale > 0:
        value = value * F.lit(Decimal(1).scaleb(-scale))
    if precision is not None:
        value = value.cast(T.DecimalType(precision, scale))
    return F.when(n.isNotNull() & d.isNotNull() & (d != 0), value)


def percent(part, whole, scale: int, precision: int | None = None) -> Column:
    """``part × 100 / whole``, exact and rounded once; NULL when ``whole`` is 0."""
    return rounded_quotient(_col(part) * F.lit(100), whole, scale, precision)


def share_at_most(part, whole, pct) -> Column:
    """True when ``part / whole`` is at most ``pct`` percent, compared unrounded.

    Cross-multiplies instead of dividing, so 80.0000004 is not ≤ 80.  A whole
    that is not positive gives false, which sends the row to the last band.
    """
    p, w = _col(part), _col(whole)
    return F.coalesce((w > 0) & (p * F.lit(100) <= w * number(pct)), F.lit(False))


def share_below(part, whole, pct) -> Column:
    """True when ``part / whole`` is below ``pct`` percent, compared unrounded."""
    p, w = _col(part), _col(whole)
    return F.coalesce((w > 0) & (p * F.lit(100) < w * number(pct)), F.lit(False))


def money_sum(c) -> Column:
    """Sum of a money column with NULL counting 0, as ``decimal(22,2)``; 0 on no rows."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(MONEY)


def unit_sum(c) -> Column:
    """Sum of an integer column with NULL counting 0, as a long; 0 on no rows."""
    return F.coalesce(F.sum(_col(c).cast("long")), F.lit(0)).cast("long")


def round_half_up(c, scale: int, precision: int | None = None) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    value = F.round(_col(c), scale)
    if precision is not None:
        value = value.cast(T.DecimalType(precision, scale))
    return value
