"""Exact money arithmetic on Spark decimals.

Amounts stay decimals from input to output. Products and sums of decimals are
exact in Spark; the only inexact operation is division, whose result scale is
capped, so a ratio rounded from it can be rounded twice. ``ratio_half_away``
avoids that with integer division on scaled unscaled values.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast("decimal(10,2)")


def one_hundredth() -> Column:
    """0.01 as an exact decimal literal; dividing by the float 100.0 would give a double."""
    return F.lit(Decimal("0.01"))


# Scale used to turn decimals into integers before dividing. Every operand of a
# ratio here has at most six decimal places.
_RATIO_SCALE = 6


def _unscaled(c: Column) -> Column:
    """The decimal as an integer count of 10^-6 units (exact for scale <= 6)."""
    return (c * F.lit(10**_RATIO_SCALE)).cast("decimal(38,0)")


# Amounts below this keep every step of a ratio to cents within 64-bit integers.
_SMALL_AMOUNT = 10**10


def ratio_half_away(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator rounded half away from zero, from the exact ratio.

    NULL when either side is NULL or the denominator is zero. The result is a
    decimal with ``places`` fractional digits; callers cast it to its column type.
    Amounts of usual size are divided as 64-bit integers, many times faster than decimals.
    """
    wide = _wide_ratio(numerator, denominator, places)
    if places > 2:
        return wide
    small = (F.abs(numerator) < _SMALL_AMOUNT) & (F.abs(denominator) < _SMALL_AMOUNT)
    return F.when(small, _small_ratio(numerator, denominator, places)).otherwise(wide)


def _small_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    n = (numerator * F.lit(10**_RATIO_SCALE)).cast("bigint")
    d = (denominator * F.lit(10**_RATIO_SCALE)).cast("bigint")
    # |n/d| * 10^places rounded half up, as in _wide_ratio; integer division is exact.
    whole = F.call_function("div", F.lit(2 * 10**places) * F.abs(n) + F.abs(d), F.lit(2) * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    return F.when(d != 0, signed.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-places)))


def _wide_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    n = _unscaled(numerator)
    d = _unscaled(denominator)
    factor = F.lit(10**places).cast("decimal(38,0)")
    # floor((2 * 10^places * |n| + |d|) / (2 * |d|)) is |n/d| * 10^places rounded half up.
    top = (F.lit(2) * factor * F.abs(n) + F.abs(d)).cast("decimal(38,0)")
    bottom = (F.lit(2) * F.abs(d)).cast("decimal(38,0)")
    estimate = F.floor(top / bottom).cast("decimal(38,0)")
    # The quotient is rounded to six places before the floor, which can lift it
    # onto the next integer; step back in that case so the floor is exact.
    whole = F.when((estimate * bottom).cast("decimal(38,0)") > top, estimate - 1).otherwise(estimate)
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    return F.when(d != 0, signed.cast("decimal(38,0)") / factor)


def margin(profit: Column, revenue: Column, places: int = 2) -> Column:
    """Profit margin: 0 when revenue is 0 (even with NULL profit), else the ratio."""
    return F.when(revenue == 0, F.lit(0)).otherwise(ratio_half_away(profit, revenue, places))
