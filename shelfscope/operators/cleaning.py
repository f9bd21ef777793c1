"""Cleaning rules for typed sales and generic column housekeeping."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfscope.config import (
    DROP_NULL_COLUMNS,
    EXCLUDED_VALUES,
    MEASURES,
    TEXT_COLUMNS,
    ZERO_FILL_COLUMNS,
)


def exclude_values(df: DataFrame, excluded: Mapping[str, Iterable]) -> DataFrame:
    """Drop rows whose column equals one of the listed values exactly.

    Rows with a null in that column are kept (null equals nothing).
    """
    for column, values in excluded.items():
        values = list(values)
        if values:
            df = df.filter(~F.coalesce(F.col(column).isin(values), F.lit(False)))
    return df


def drop_null_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    columns = list(columns)
    return df.na.drop(how="any", subset=columns) if columns else df


def fill_null_measures(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Null measures become 0; other columns are untouched."""
    columns = list(columns)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in columns})


def clean_by_rules(df: DataFrame,
                   excluded: Mapping[str, Iterable] | None = None,
                   drop_null: Iterable[str] | None = None,
                   zero_fill: Iterable[str] | None = None) -> DataFrame:
    """Apply the configured cleaning rules in order.

    By default: drop the non-merchandise business, then rows with a null
    business, then zero-fill amount and units. Nothing else changes; repeated
    rows all stay, and applying the rules twice gives the same rows.
    """
    excluded = EXCLUDED_VALUES if excluded is None else excluded
    drop_null = DROP_NULL_COLUMNS if drop_null is None else drop_null
    zero_fill = ZERO_FILL_COLUMNS if zero_fill is None else zero_fill
    return (df.transform(exclude_values, excluded)
              .transform(drop_null_keys, drop_null)
              .transform(fill_null_measures, zero_fill))


def fill_all_nulls(df: DataFrame,
                   text_columns: Iterable[str] = TEXT_COLUMNS,
                   measures: Iterable[str] = MEASURES) -> DataFrame:
    """Blank cells become zero: null text becomes ``'0'``, null measures 0.

    This reproduces loading where every blank cell is zero-filled before the
    cleaning rules run, so a null business survives as the business ``'0'``.
    """
    fills = {c: F.coalesce(F.col(c), F.lit("0")) for c in text_columns
             if isinstance(df.schema[c].dataType, StringType)}
    fills.update({m: F.coalesce(F.col(m), F.lit(0).cast(df.schema[m].dataType))
                  for m in measures})
    return df.withColumns(fills)


def filter_members(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows whose ``column`` is exactly one of ``values`` (non-empty)."""
    values = list(values)
    if not values:
        raise ValueError(f"choose at least one {column}")
    return df.filter(F.col(column).isin(values))
