"""Exact decimal formatting and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE8 = 100_000_000


def rate_text(rate: Column) -> Column:
    """A ``decimal(16,8)`` rate as plain text with exactly 8 decimals.

    ``0.92`` becomes ``'0.92000000'`` and ``-1.5`` becomes ``'-1.50000000'``,
    never exponent notation, whatever the session's casting rules.
    """
    units = (rate.cast("decimal(16,8)") * F.lit(_SCALE8)).cast("bigint")
    mag = F.abs(units)
    return F.concat(
        F.when(units < 0, F.lit("-")).otherwise(F.lit("")),
        ((mag - F.pmod(mag, F.lit(_SCALE8))) / F.lit(_SCALE8)).cast("decimal(20,0)").cast("string"),
        F.lit("."),
        F.lpad(F.pmod(mag, F.lit(_SCALE8)).cast("string"), 8, "0"),
    )


def _exact_floor_div(num: Column, den: Column) -> Column:
    """Floor of ``num / den`` for non-negative integral decimals, exactly.

    Subtracting the remainder first makes the division exact, so the decimal
    quotient carries no rounding.
    """
    return ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")


def percent_2dp(part: Column, total: Column) -> Column:
    """``part * 100 / total`` exactly, rounded half up to 2 decimals, as ``decimal(5,2)``.

    Counts are combined in integer arithmetic, so no intermediate rounding can
    move a result across a half-cent boundary.  NULL when ``total`` is 0 or NULL.
    """
    p = part.cast("decimal(38,0)")
    t = total.cast("decimal(38,0)")
    hundredths = _exact_floor_div(p * F.lit(20000) + t, t * F.lit(2))
    return F.when(total > 0, (hundredths / F.lit(100)).cast("decimal(5,2)"))


def exact_mean(total: Column, count: Column, scale: int) -> Column:
    """Mean of a decimal column rounded half away from zero to ``scale`` places.

    ``total`` is the decimal ``sum``; dividing it by the count keeps about 20
    decimals before the final rounding, unlike ``avg``, which rounds early.
    """
    return F.round(total / count, scale)
