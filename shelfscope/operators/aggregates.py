"""Grouped totals, period statistics and distinct counts.

Measures are summed as exact decimals and returned as doubles, so results do
not depend on partitioning. All groupings are ordinary hash aggregations with
map-side partial aggregation: a hot key (a brand with a third of the rows)
is reduced inside each task before the shuffle, so no task receives more than
one partial row per key from each input split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.dates import month_start
from shelfscope.functions.numbers import exact_sum, round_half_even
from shelfscope.operators.joins import null_safe_join


def group_sum(df: DataFrame, keys: list[str], measures: list[str],
              order: bool = False) -> DataFrame:
    """Sum measures by keys; a group whose values are all null sums to 0."""
    out = df.groupBy(*keys).agg(*[
        F.coalesce(exact_sum(F.col(m)), F.lit(0)).cast("double").alias(m)
        for m in measures])
    return out.orderBy(*[F.asc_nulls_last(k) for k in keys]) if order else out


#: A name of ``REDUCTIONS``, a function from a column to an aggregate of it, or an aggregating pandas or Arrow function.
Reduction = str | Callable[[Column], Column]

REDUCTIONS: dict[str, Callable[[Column], Column]] = {
    "sum": lambda c: F.coalesce(exact_sum(c), F.lit(0)).cast("double"),
    "mean": lambda c: F.try_divide(exact_sum(c).cast("double"), F.count(c)),
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "nunique": F.count_distinct,
    "median": F.median,
}


def group_aggregate(df: DataFrame, keys: list[str],
                    spec: Mapping[str, tuple[str, Reduction]],
                    sort_by: Iterable[str] = ()) -> DataFrame:
    """Aggregate by any keys with a ``{name: (column, reduction)}`` spec.

    A reduction is a name of ``REDUCTIONS`` or the caller's own function from
    a column to an aggregate of it, such as
    ``lambda c: F.avg((c < 0).cast("double"))``. Built from Spark's aggregates,
    it is combined inside each task first, so no group is gathered in one place.

    Functions of pandas or Arrow values, made with ``F.pandas_udf`` or
    ``F.arrow_udf``, are reductions as well. They see a group's values at once, so
    a group must fit in a task's memory.
    """
    columns = {name: (REDUCTIONS[reduction] if isinstance(reduction, str) else reduction)(F.col(column)).alias(name)
               for name, (column, reduction) in spec.items()}
    # Spark doesn't run both kinds of aggregates in one grouping.
    in_python = [name for name, (_, reduction) in spec.items() if hasattr(reduction, "evalType")]
    parts = [df.groupBy(*keys).agg(*[columns[name] for name in names])
             for names in ([n for n in spec if n not in in_python], in_python) if names]
    out = parts[0] if len(parts) == 1 else null_safe_join(*parts, keys).select(*keys, *spec)
    return out.orderBy(*[F.asc_nulls_last(c) for c in sort_by]) if sort_by else out


def period_totals(df: DataFrame, keys: list[str], period: str = "period",
                  by_month: bool = False) -> DataFrame:
    """Exact sums per group and period: the shared base of most reports.

    Columns: keys, ``period`` (or ``month`` when ``by_month``), ``amount_exact``
    and ``units_exact`` (decimals) and ``row_count``. Periods without rows are
    absent. Every report derived from it needs only this table, which is as
    small as groups x periods whatever the number of fact rows.
    """
    when = month_start(F.col(period)).alias("month") if by_month else F.col(period)
    return df.groupBy(*keys, when).agg(
        F.coalesce(exact_sum(F.col("amount")), F.lit(0)).alias("amount_exact"),
        F.coalesce(exact_sum(F.col("units")), F.lit(0)).alias("units_exact"),
        F.count(F.lit(1)).alias("row_count"),
    )


def describe_periods(totals: DataFrame, keys: list[str],
                     value: str = "amount_exact", approx_median: bool = False,
                     accuracy: int = 100000) -> DataFrame:
    """Statistics of each group's period totals.

    total, mean, stddev (sample; null for one period), median (mean of the
    two middle values for an even count), min and max.

    The exact form sorts each group's period totals (one value per period,
    so the list is bounded by the calendar) and derives every statistic from
    that sorted list in a fixed order: reruns give bit-identical results,
    which merging partial moments across tasks would not. ``approx_median``
    keeps no list: a mergeable sketch gives the median and partial moments
    the standard deviation.
    """
    v = F.col(value).cast("double")
    total = F.sum(F.col(value)).cast("double")
    n = F.count(F.lit(1))
    if approx_median:
        return totals.groupBy(*keys).agg(
            total.alias("total"),
            F.try_divide(total, n).alias("mean"),
            F.stddev_samp(v).alias("stddev"),
            F.percentile_approx(v, 0.5, accuracy).cast("double").alias("median"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
        )
    grouped = totals.groupBy(*keys).agg(
        total.alias("total"), n.alias("_n"), F.array_sort(F.collect_list(v)).alias("_v"))
    count = F.col("_n")
    mean = F.try_divide(F.col("total"), count)
    squares = F.aggregate("_v", F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    half = (count / 2).cast("int")
    median = F.when(count % 2 == 1, F.element_at("_v", half + 1)).otherwise(
        (F.element_at("_v", half) + F.element_at("_v", half + 1)) / 2)
    return grouped.select(
        *keys, "total",
        mean.alias("mean"),
        F.when(count > 1, F.sqrt(squares / (count - 1))).alias("stddev"),
        median.alias("median"),
        F.element_at("_v", 1).alias("min"),
        F.element_at("_v", -1).alias("max"),
    )


def grand_total(df: DataFrame, value: str = "amount") -> DataFrame:
    """One row: the sum of ``value`` rounded half-even to a whole number (0
    when there are no rows)."""
    total = F.coalesce(exact_sum(F.col(value)), F.lit(0))
    return df.agg(F.bround(total, 0).cast("double").alias("grand_total"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-null values of a column (binary, code-point order)."""
    return (df.select(column).filter(F.col(column).isNotNull()).distinct()
              .orderBy(column))


def group_distinct_count(df: DataFrame, keys: list[str], column: str,
                         approx: bool = False, rsd: float = 0.01,
                         name: str = "product_count") -> DataFrame:
    """Distinct non-null values of ``column`` per group.

    The exact count is rewritten by Spark into a two-stage aggregation keyed
    by (group, value), so a hot group's values are still spread over tasks.
    ``approx`` uses HyperLogLog++ with relative standard deviation ``rsd``.
    """
    counter = (F.approx_count_distinct(F.col(column), rsd) if approx
               else F.count_distinct(F.col(column)))
    return df.groupBy(*keys).agg(counter.cast("long").alias(name))


def month_pivot(df: DataFrame, key: str, value: str = "amount",
                period: str = "period") -> DataFrame:
    """Wide table of monthly sums: one row per key, one column per month.

    Column names are the months as ``yyyy-MM-dd``, in date order; absent
    cells are null. The month list is read from the data first, which bounds
    the width by the calendar span.
    """
    monthly = df.select(F.col(key), month_start(F.col(period)).alias("month"),
                        F.col(value).cast("decimal(24,6)").alias("v"))
    months = [r[0] for r in monthly.select("month").distinct().orderBy("month").collect()]
    labels = [m.isoformat() for m in months]
    wide = (monthly.withColumn("month", F.date_format("month", "yyyy-MM-dd"))
            .groupBy(key).pivot("month", labels).agg(F.sum("v")))
    return wide.select(key, *[F.col(f"`{m}`").cast("double").alias(m) for m in labels])


def approx_quantiles(df: DataFrame, keys: list[str], value: str,
                     probabilities: Iterable[float], names: Iterable[str],
                     accuracy: int = 10000) -> DataFrame:
    """Per-group approximate quantiles with a mergeable sketch.

    Rank error is at most ``n / accuracy``; memory per group is bounded by the
    accuracy, not by the group size.
    """
    probabilities = list(probabilities)
    q = F.percentile_approx(F.col(value).cast("double"), probabilities, accuracy)
    out = df.groupBy(*keys).agg(F.count(F.col(value)).alias("n"), q.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].cast("double").alias(n)
                                    for i, n in enumerate(names)])


__all__ = [
    "group_sum", "group_aggregate", "period_totals", "describe_periods",
    "grand_total", "distinct_values", "group_distinct_count",
    "month_pivot", "approx_quantiles", "round_half_even",
]
