"""Column expressions: dates, exact numbers, codes and display formats."""

from shelfscope.functions.dates import month_index, month_start, parse_period
from shelfscope.functions.numbers import (
    exact_sum,
    nan_to_null,
    points_to_ratio,
    relative_change,
    round_half_even,
    to_double,
)
from shelfscope.functions.text import strip_numeric_suffix
from shelfscope.functions.formatting import (
    format_percent,
    format_scaled,
    format_thousands,
)

__all__ = [
    "month_index",
    "month_start",
    "parse_period",
    "exact_sum",
    "nan_to_null",
    "points_to_ratio",
    "relative_change",
    "round_half_even",
    "to_double",
    "strip_numeric_suffix",
    "format_percent",
    "format_scaled",
    "format_thousands",
]
