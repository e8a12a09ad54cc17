"""Exact rounding of rates and means.

Reports round half up "from the exact quotient".  Dividing in floating point
first and rounding afterwards can land on the wrong side of a half, so counts
are divided with integer arithmetic: for n >= 0 and d > 0,

    round_half_up(n / d, s) = floor((2 * n * 10^s + d) / (2 * d)) / 10^s

Doubles that are already inexact (means of means) are rounded through a
decimal with ten places, which makes the result independent of the last bits
of the summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """num / den rounded half up to ``scale`` places; null when den is 0 or null.

    Exact for non-negative integer counts; the arithmetic is in DECIMAL(38, 0).
    """
    n = _as_col(num).cast(T.DecimalType(38, 0))
    d = _as_col(den).cast(T.DecimalType(38, 0))
    factor = F.lit(10**scale).cast(T.DecimalType(38, 0))
    two = F.lit(2).cast(T.DecimalType(38, 0))
    top = two * n * factor + d
    bottom = two * d
    # Subtracting the remainder first makes the decimal division exact, so
    # no intermediate rounding can push the result across a half.
    whole = (top - F.pmod(top, bottom)) / bottom
    return F.when(d > 0, whole.cast(T.DoubleType()) / F.lit(float(10**scale)))


def pct_half_up(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """num / den x 100, rounded half up to ``scale`` places from the exact quotient."""
    return ratio_half_up(_as_col(num).cast("long") * F.lit(100), den, scale)


def round_double_half_up(value: Column | str, scale: int = 2) -> Column:
    """Round an inexact double half up to ``scale`` places via DECIMAL(28, 10)."""
    v = _as_col(value).cast(T.DecimalType(28, 10))
    return F.round(v, scale).cast(T.DoubleType())
