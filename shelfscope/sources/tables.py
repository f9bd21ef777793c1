"""Reading the delivered tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Session setting: number of partitions the sales rows are dealt to after reading.
SCAN_PARTITIONS = "spark.shelfscope.scanPartitions"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the columns it has now."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """Deal the rows out evenly to ``partitions``, or leave them as read.

    Spark splits a Parquet file by row group, so a large file with a single
    one is read by one task. Only for such deliveries is the extra shuffle
    worth it; tables of many files or row groups have enough splits.
    """
    return df.repartition(partitions) if partitions else df


def sales_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales sheet rows as decoded from the workbooks, one row per sheet row.

    They are dealt out to as many partitions as the session's
    ``spark.shelfscope.scanPartitions`` says; unset, they stay as read.
    """
    partitions = spark.conf.get(SCAN_PARTITIONS, None)
    return spread(read_table(spark, folder, "sellout_rows"), int(partitions) if partitions else None)


def workbook_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header row of every delivered sales workbook, one row per position."""
    return read_table(spark, folder, "workbook_headers")
