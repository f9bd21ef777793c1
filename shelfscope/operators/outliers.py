"""Interquartile outlier screening of margins.

Quartiles use linear interpolation between order statistics:
Q(p) = x_i + (h - i)(x_{i+1} - x_i) with h = (n - 1)p and i = floor(h),
over the sorted non-null values. Fences are Q1 - 1.5 IQR and Q3 + 1.5 IQR and
are inclusive.

The fences are found without gathering the column in one task: a mergeable
quantile sketch brackets each needed order statistic, then only the values
inside the bracket (a few thousandths of the column, plus ties folded into
counts) are ranked exactly. The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Sketch accuracy for bracketing: the rank error of the sketch is at most
# n / accuracy, so the bracket holds about 4 n / accuracy values.
_ACCURACY = 10000
_MARGIN = 2.0 / _ACCURACY


def exact_quantiles(df: DataFrame, value: str, probabilities: list[float],
                    keys: Sequence[str] = ()) -> DataFrame:
    """One row: ``n`` and the exact interpolated quantile ``q<k>`` for each
    probability (``q0``, ``q1``, ...), over the non-null values of ``value``.

    With no values every quantile is null and n is 0. With ``keys`` there is
    one row for each of their combinations that has values and no null key.
    """
    v = F.col(value).cast("double")
    values = df.select(*keys, v.alias("v")).filter(F.col("v").isNotNull())
    # Without keys, a table of brackets has one row per probability.
    small = (lambda table: table) if keys else F.broadcast
    k_range = range(len(probabilities))
    lows = [max(0.0, p - _MARGIN) for p in probabilities]
    highs = [min(1.0, p + _MARGIN) for p in probabilities]
    sketch = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").alias("vmin"), F.max("v").alias("vmax"),
        F.percentile_approx("v", lows, _ACCURACY).alias("lo"),
        F.percentile_approx("v", highs, _ACCURACY).alias("hi"),
    )
    # One row per probability: its bracket and the ranks to interpolate.
    per_target = []
    for k, p in enumerate(probabilities):
        h = (F.col("n") - 1) * F.lit(p)
        i = F.floor(h)
        per_target.append(F.struct(
            F.lit(k).alias("t"),
            (F.col("vmin") if lows[k] <= 0 else F.col("lo")[k]).alias("lo"),
            (F.col("vmax") if highs[k] >= 1 else F.col("hi")[k]).alias("hi"),
            i.alias("i"), F.least(i + 1, F.col("n") - 1).alias("j"), (h - i).alias("w"),
        ))
    brackets = sketch.select(*keys, "n", F.inline(F.array(*per_target)))
    # Each value once per target, with that target's bracket.
    tagged = (values.select(*keys, "v", F.explode(F.array(*[F.lit(k) for k in k_range])).alias("t"))
              .join(small(brackets.select(*keys, "t", "lo", "hi")), [*keys, "t"]))
    # Per target: rows below the bracket, the largest value below it and the
    # smallest above it (an order statistic can sit one rank outside the
    # sketch's bracket), then counts per distinct value inside the bracket.
    edges = tagged.groupBy(*keys, "t").agg(
        F.count(F.when(F.col("v") < F.col("lo"), 1)).alias("below"),
        F.max(F.when(F.col("v") < F.col("lo"), F.col("v"))).alias("prev"),
        F.min(F.when(F.col("v") > F.col("hi"), F.col("v"))).alias("next"),
    )
    inside = (tagged.filter(F.col("v").between(F.col("lo"), F.col("hi")))
              .groupBy(*keys, "t", "v").agg(F.count(F.lit(1)).alias("c")))
    # Cumulative counts within each target's bracket; the window is
    # partitioned by target and sees only bracketed distinct values.
    w = Window.partitionBy(*keys, "t").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (inside.join(edges, [*keys, "t"], "right")
              .join(small(brackets.select(*keys, "t", "i", "j", "w", "n")), [*keys, "t"])
              .withColumn("upto", F.col("below") + F.sum("c").over(w))
              .withColumn("from", F.col("upto") - F.col("c")))

    def pick(rank: str) -> Column:
        # The value at 0-based rank r is the v with from <= r < upto.
        r = F.col(rank)
        top = F.coalesce(F.max("upto"), F.first("below"))
        return F.coalesce(
            F.min(F.when((F.col("from") <= r) & (r < F.col("upto")), F.col("v"))),
            F.when(F.first(r) == F.first("below") - 1, F.first("prev")),
            F.when(F.first(r) == top, F.first("next")),
        )

    picks = ranked.groupBy(*keys, "t", "i", "j", "w", "n").agg(
        pick("i").alias("xi"), pick("j").alias("xj"))
    quantile = F.col("xi") + F.col("w") * (F.col("xj") - F.col("xi"))
    # Without keys this is a global aggregate: exactly one row, also when there
    # are no values.
    return picks.groupBy(*keys).agg(
        F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("n"),
        *[F.max(F.when(F.col("t") == k, quantile)).alias(f"q{k}") for k in k_range])


def quartile_fences(df: DataFrame, value: str, k: float = 1.5, keys: Sequence[str] = ()) -> DataFrame:
    """One row, or one per combination of ``keys``: n, q1, q3, iqr, lower_fence, upper_fence."""
    q = exact_quantiles(df, value, [0.25, 0.75], keys)
    iqr = F.col("q1") - F.col("q0")
    return q.select(
        *keys,
        "n",
        F.col("q0").alias("q1"),
        F.col("q1").alias("q3"),
        iqr.alias("iqr"),
        (F.col("q0") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q1") + F.lit(k) * iqr).alias("upper_fence"),
    )


def iqr_filter(df: DataFrame, value: str, fences: DataFrame | None = None) -> DataFrame:
    """Rows whose ``value`` lies within the fences, bounds included.

    Fences are computed once over the whole input; null values are dropped.
    """
    fences = fences if fences is not None else quartile_fences(df, value)
    bounds = fences.select(F.struct("lower_fence", "upper_fence")).scalar()
    return df.filter(F.col(value).between(bounds["lower_fence"], bounds["upper_fence"]))


def outlier_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Distinct keys of ``before`` that have no row in ``after``.

    Set difference treats null as a value, so a null key with no kept row is
    listed once.
    """
    return before.select(key).subtract(after.select(key))
