"""Ordering helpers, per-group top-k and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.session import new_folder


def sort_descending(df: DataFrame, column: str, *tie_breakers: str) -> DataFrame:
    """Largest first, nulls last, then the tie-breakers ascending."""
    return df.orderBy(F.desc_nulls_last(column), *[F.asc_nulls_last(c) for c in tie_breakers])


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Number rows within each group by ``order`` and keep ranks 1..k.

    Meant for aggregated input (one row per group member), so a partition
    holds the members of a group, not its fact rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
              .filter(F.col(rank_name) <= k))


def ranked_running_total(df: DataFrame, order: list[Column], value: str) -> DataFrame:
    """Number all rows by ``order`` from 1 and add up ``value`` along the way.

    Adds ``rank``, ``running`` (this row included) and ``whole`` (all rows).
    ``order`` must leave no ties. Rows are dealt out by ranges of the order and
    written; each range is then summed on its own and starts from the total of
    those before it, so no task sees the whole table.
    """
    path = new_folder(df.sparkSession, "ranges")
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges.write.parquet(path)
    ranges = df.sparkSession.read.schema(ranges.schema).parquet(path)
    # One row per range from here: a few thousand at most.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rank"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_running"),
        F.sum("_sum").over(Window.partitionBy(F.lit(1))).alias("whole"))
    inside = Window.partitionBy("_range").orderBy(*order)
    return (ranges.withColumn("rank", F.row_number().over(inside))
            .withColumn("running", F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
            .join(starts, "_range")
            .withColumns({"rank": F.col("rank") + F.col("_rank"), "running": F.col("running") + F.col("_running")})
            .select(*df.columns, "rank", "running", "whole"))
