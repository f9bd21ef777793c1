"""Display formats for report numbers.

All formats are native column expressions; a null value stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _format_pattern(c: Column, decimals: int) -> Column:
    """Half-even rounding to ``decimals`` places, no grouping: ``1234.5``."""
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", c, F.lit(pattern))


def format_thousands(c: Column) -> Column:
    """Round half-even to a whole number and group thousands with dots.

    1234567.5 becomes ``1.234.568``; negatives keep a leading ``-``.
    """
    return F.translate(F.format_number(c, 0), ",", ".")


def format_percent(ratio: Column, decimals: int = 1) -> Column:
    """A ratio as a percentage with one decimal: 0.253 becomes ``25.3%``."""
    return F.concat(_format_pattern(ratio * F.lit(100.0), decimals), F.lit("%"))


def format_scaled(c: Column, divisor: float, suffix: str, decimals: int = 1) -> Column:
    """Divide, round half-even to ``decimals`` places and add a unit suffix.

    With divisor 1e9 and suffix `` M mill`` 2,500,000,000 reads ``2.5 M mill``;
    with 1e6 and `` mill`` it reads ``2500.0 mill``.
    """
    return F.concat(_format_pattern(c / F.lit(float(divisor)), decimals), F.lit(suffix))
