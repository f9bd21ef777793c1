"""Typed sales: validated workbooks, parsed periods, normalised codes.

The sheet rows arrive as text plus two measures. A workbook is accepted when
its header row carries every required header; all rows of other workbooks go
to the quarantine, as do rows whose period is not a date. Accepted rows are
typed and otherwise passed through unchanged, repeated rows included.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType, TimestampNTZType

from shelfscope.config import (
    MEASURES,
    SHEET_COLUMNS,
    TEXT_COLUMNS,
    TYPED_SALES_COLUMNS,
)
from shelfscope.functions.dates import month_start, parse_period
from shelfscope.functions.numbers import nan_to_null
from shelfscope.functions.text import strip_numeric_suffix
from shelfscope.sources.headers import validate_headers

MISSING_HEADER = "missing header"
BAD_PERIOD = "bad period"

_CODE_COLUMNS = ("ean", "product_id")

#: A table without rows has no Parquet files to take its columns from.
TYPED_SALES_SCHEMA = ", ".join(
    f"{name} {'date' if name == 'period' else 'double' if name in MEASURES else 'string'}"
    for name in TYPED_SALES_COLUMNS[:-1]) + ", received_at timestamp_ntz"
QUARANTINE_SCHEMA = TYPED_SALES_SCHEMA.replace("period date", "period string") + ", reason string"


class SalesLoad(NamedTuple):
    typed: DataFrame
    quarantine: DataFrame


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Raise naming every expected column that ``df`` lacks (no job runs)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def _typed_measure(df: DataFrame, name: str) -> Column:
    """The measure as a double with NaN as null; fails naming the column when
    a non-numeric value cannot be read as a number."""
    source = df.schema[name].dataType
    c = F.col(name)
    if isinstance(source, NumericType):
        return nan_to_null(c.cast(DoubleType()))
    typed = c.try_cast(DoubleType())
    checked = F.when(
        c.isNotNull() & typed.isNull(),
        F.raise_error(F.lit(f"column {name}: value cannot be read as a number")),
    ).otherwise(typed)
    return nan_to_null(checked.cast(DoubleType()))


def _typed_text(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if not isinstance(df.schema[name].dataType, StringType):
        c = c.cast(StringType())
    if name in _CODE_COLUMNS:
        c = strip_numeric_suffix(c)
    return c


def annotate_sales(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Every sheet row with its typed columns and a rejection ``reason``.

    ``reason`` is null for rows that load, ``missing header`` for rows of a
    workbook whose header row lacks a required header (or has no header row)
    and ``bad period`` for rows whose period is not a date. The raw period
    text is kept as ``period_text`` for the quarantine.

    The verdict table has one row per workbook; adaptive execution broadcasts
    it once its measured size is under the broadcast threshold and otherwise
    keeps a sort-merge join, splitting any workbook that is a hot key.
    """
    require_columns(rows, ["source_file", "received_at"] + SHEET_COLUMNS, "sales sheet")
    verdicts = validate_headers(headers).select("source_file", "accepted")
    with_verdict = rows.join(verdicts, "source_file", "left")
    period = parse_period(F.col("period"))
    reason = (
        F.when(~F.coalesce(F.col("accepted"), F.lit(False)), F.lit(MISSING_HEADER))
        .when(period.isNull(), F.lit(BAD_PERIOD))
    )
    typed_cols = [
        F.col("source_file"),
        period.alias("period"),
        *[_typed_text(with_verdict, c).alias(c) for c in TEXT_COLUMNS],
        *[_typed_measure(with_verdict, m).alias(m) for m in MEASURES],
        F.col("received_at").cast(TimestampNTZType()).alias("received_at"),
    ]
    return with_verdict.select(
        *typed_cols,
        F.col("period").cast(StringType()).alias("period_text"),
        reason.alias("reason"),
    )


def typed_sales(annotated: DataFrame) -> DataFrame:
    """Rows that load, in the typed column order."""
    return annotated.filter(F.col("reason").isNull()).select(*TYPED_SALES_COLUMNS)


def quarantined_sales(annotated: DataFrame) -> DataFrame:
    """Rejected rows with their workbook, raw period text and reason."""
    return annotated.filter(F.col("reason").isNotNull()).select(
        "source_file",
        F.col("period_text").alias("period"),
        *TEXT_COLUMNS,
        *MEASURES,
        "received_at",
        "reason",
    )


def load_sales(rows: DataFrame, headers: DataFrame) -> SalesLoad:
    """Validate and type delivered sales rows; see :func:`annotate_sales`."""
    annotated = annotate_sales(rows, headers)
    return SalesLoad(typed_sales(annotated), quarantined_sales(annotated))


def write_by_month(sales: DataFrame, path: str) -> None:
    """Write sales rows partitioned by month, replacing the whole table.

    Months that the new rows lack go, whatever the session's overwrite mode.
    Rows are brought together by month first, so that a month is a few large
    files; a month too large for one task is split.
    """
    (sales.withColumn("month", month_start(F.col("period"))).hint("rebalance", F.col("month"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("month").parquet(path))


def write_sales(load: SalesLoad, typed_path: str, quarantine_path: str) -> None:
    """Write typed sales partitioned by month, and the quarantine.

    Partitioning by month lets period filters prune whole folders.
    """
    write_by_month(load.typed, typed_path)
    load.quarantine.write.mode("overwrite").parquet(quarantine_path)


def read_typed_sales(spark, path: str) -> DataFrame:
    """Read a typed sales table written by :func:`write_by_month`; it may be empty."""
    return spark.read.schema(TYPED_SALES_SCHEMA).parquet(path).select(*TYPED_SALES_COLUMNS)
