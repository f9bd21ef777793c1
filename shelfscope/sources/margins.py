"""Gross-margin sheets: business, brand and product margins.

Each sheet has four columns read by position: code, name, actual margin and
budget margin, in percentage points. Codes and names stay text exactly as
written; margins are doubles with NaN read as null.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from shelfscope.config import MARGIN_SHEETS
from shelfscope.functions.numbers import nan_to_null


class MarginTables(NamedTuple):
    business: DataFrame
    brand: DataFrame
    product: DataFrame


def type_margin_sheet(sheet: DataFrame, sheet_name: str,
                      names: list[str]) -> DataFrame:
    """Name the four columns by position and type them.

    Fails naming the sheet when it is not exactly four columns wide; the check
    reads only the schema.
    """
    if len(sheet.columns) != 4:
        raise ValueError(
            f"margin sheet {sheet_name} must have 4 columns, found {len(sheet.columns)}")
    positional = sheet.toDF(*names)
    code, name, actual, budget = names
    return positional.select(
        F.col(code).cast(StringType()).alias(code),
        F.col(name).cast(StringType()).alias(name),
        nan_to_null(F.col(actual).cast(DoubleType())).alias(actual),
        nan_to_null(F.col(budget).cast(DoubleType())).alias(budget),
    )


def load_margin_sheet(spark: SparkSession, folder: str, level: str) -> DataFrame:
    """Read and type one margin sheet (``business``, ``brand`` or ``product``)
    stored as ``<table>.parquet``; a missing sheet fails with its name."""
    from shelfscope.sources.tables import read_table

    for sheet_name, table, sheet_level, names in MARGIN_SHEETS:
        if sheet_level == level:
            try:
                raw = read_table(spark, folder, table)
            except Exception as exc:
                raise ValueError(f"margin sheet {sheet_name} is missing ({folder})") from exc
            return type_margin_sheet(raw, sheet_name, names)
    raise ValueError(f"unknown margin level {level}")


def load_margin_tables(spark: SparkSession, folder: str) -> MarginTables:
    """Read and type the three margin sheets stored as ``<table>.parquet``.

    A missing sheet fails with its name before any job runs.
    """
    return MarginTables(*[load_margin_sheet(spark, folder, level)
                          for _sheet, _table, level, _names in MARGIN_SHEETS])


def margin_rows(margins: MarginTables) -> DataFrame:
    """All margin rows of the three levels in one table.

    Columns: level, code, name, margin_actual, margin_budget.
    """
    parts = []
    for (_sheet, _table, level, names), df in zip(MARGIN_SHEETS, margins):
        code, name, actual, budget = names
        parts.append(df.select(
            F.lit(level).alias("level"),
            F.col(code).alias("code"),
            F.col(name).alias("name"),
            F.col(actual).alias("margin_actual"),
            F.col(budget).alias("margin_budget"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_margin_tables(margins: MarginTables, folder: str, mode: str = "overwrite") -> None:
    """Write the business, brand and product margin tables."""
    for (_sheet, table, _level, _names), df in zip(MARGIN_SHEETS, margins):
        df.write.mode(mode).parquet(f"{folder.rstrip('/')}/{table}")


def read_margin_tables(spark: SparkSession, folder: str) -> MarginTables:
    """Read the tables written by :func:`write_margin_tables`."""
    return MarginTables(*[spark.read.parquet(f"{folder.rstrip('/')}/{table}")
                          for _sheet, table, _level, _names in MARGIN_SHEETS])
