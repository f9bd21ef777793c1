"""Exact arithmetic on measures and margins.

Money and quantities are summed as decimals, so totals do not depend on the
order in which partitions are combined. Rounding is half-even: ratios are rounded
from the decimal written, plain numbers as stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal used to sum measures: 18 integer digits per value, 6 decimals (pesos
# are whole or in cents; weighed units have up to 3 decimals).
MEASURE_DECIMAL = DecimalType(24, 6)

# Decimal used to read a margin as the decimal number written in the sheet.
MARGIN_DECIMAL = DecimalType(30, 10)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so aggregates skip it as missing."""
    return F.when(~F.isnan(c), c)


def exact_sum(c: Column) -> Column:
    """Sum of a double measure computed as an exact decimal."""
    return F.sum(c.cast(MEASURE_DECIMAL))


def to_double(c: Column) -> Column:
    return c.cast("double")


def round_half_even(c: Column, decimals: int = 0) -> Column:
    """Round a double as stored to ``decimals`` places, ties to even.

    1.015 is stored as slightly less and gives 1.01, as in other tools that
    work on doubles.
    """
    scale = F.lit(10.0 ** decimals)
    return F.rint(c * scale) / scale


def points_to_ratio(points: Column, decimals: int = 3) -> Column:
    """Margin in percentage points to a ratio, rounded half-even.

    25.34 points becomes 0.253.
    """
    return F.bround(points.cast(MARGIN_DECIMAL) / F.lit(100), decimals).cast("double")


def relative_change(current: Column, base: Column) -> Column:
    """``(current - base) / base``; null when either is missing or base is 0.

    A negative base is used as it is, so the sign follows the arithmetic.
    """
    return F.try_divide(current - base, base)
