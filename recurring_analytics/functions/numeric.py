"""Exact percentages, float rounding and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_percent(part: Column, whole: Column) -> Column:
    """``round(100 * part / whole, 2)`` with ties away from zero, exactly.

    Both arguments are integers and ``whole`` is positive; ``part`` may be
    negative. The quotient is computed in integer arithmetic as
    ``floor((20000 * |part| + whole) / (2 * whole))`` hundredths with the sign
    of ``part``, so no intermediate rounding can move a tie. NULL when
    ``whole`` is not positive or NULL. Returns ``decimal(38,2)``.
    """
    # Decimals hold sums of cents that would overflow 64-bit integers here.
    p = part.cast("decimal(20,0)")
    w = whole.cast("decimal(20,0)")
    num = F.abs(p) * 20000 + w
    den = w * 2
    # num - num % den is a multiple of den, so the decimal division is exact.
    value = (num - num % den).cast("decimal(38,0)") / (den * 100).cast("decimal(38,0)")
    signed = F.when(p < 0, -value).otherwise(value)
    return F.when(w > 0, signed.cast("decimal(38,2)"))


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round a double as NumPy does: ``rint(x * 10^d) / 10^d``."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def money_label(x: Column) -> Column:
    """``$`` then the value with thousands separators and two decimals."""
    return F.when(x.isNotNull(), F.concat(F.lit("$"), F.format_number(x, 2)))


def percent_label(x: Column) -> Column:
    """Value rounded half away from zero to one decimal, then ``%``."""
    rounded = F.round(x, 1) + F.lit(0.0)
    return F.when(x.isNotNull(), F.format_string("%.1f%%", rounded))
