"""Numeric column expressions: coercion, rounding and equal-width bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_numeric(c: Column | str) -> Column:
    """Parse to double; text that is not a number, and NaN, become null."""
    v = col_(c).try_cast("double")
    return F.when(~F.isnan(v), v)


def nan_to_null(c: Column | str) -> Column:
    v = col_(c)
    return F.when(~F.isnan(v), v)


def round_half_even(c: Column | str, scale: int = 0) -> Column:
    """Banker's rounding: 2.5 → 2, 3.5 → 4."""
    return F.bround(col_(c), scale)


def round_half_up_int(c: Column | str) -> Column:
    """floor(v + 0.5), the rounding used for colour channels."""
    return F.floor(col_(c) + F.lit(0.5))


def truncate_to_long(c: Column | str) -> Column:
    """Cast toward zero: 10.9 → 10, -10.9 → -10."""
    return col_(c).cast("long")


def equal_width_bin(c: Column | str, lo: float, hi: float, bins: int) -> Column:
    """Bin number 0..bins-1 of x in [lo, hi]; the maximum lands in the last bin.

    Multiplies before dividing so that edges fall where expected
    (floor(0.3 · 10 / 1) is 3, whereas floor(0.3 / 0.1) is 2 on doubles).
    """
    x = col_(c)
    width = float(hi) - float(lo)
    if width == 0:
        return F.when(x.isNotNull(), F.lit(0))
    raw = F.floor((x - F.lit(float(lo))) * F.lit(float(bins)) / F.lit(width)).cast("int")
    return F.when(raw > bins - 1, F.lit(bins - 1)).otherwise(raw)
