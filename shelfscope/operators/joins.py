"""Equi-joins between reports and margin tables.

Joins carry no uniqueness check: a margin key on two rows yields two output
rows, as in SQL. Adaptive execution picks the strategy from runtime sizes:
a margin table is broadcast only once its measured size is under the
broadcast threshold, otherwise both sides are shuffled on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_mapped_key(left: DataFrame, right: DataFrame, left_key: str,
                    right_key: str, how: str = "left") -> DataFrame:
    """Join ``left[left_key] == right[right_key]``; both key columns stay."""
    return left.join(right, left[left_key] == right[right_key], how)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Join two aggregates of the same groups, where a null key is a group.

    The keys are those of the side that has the group.
    """
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("right", "outer", "full"):
        joined = joined.withColumns({k: F.coalesce(F.col(k), F.col(f"_r_{k}")) for k in keys})
    return joined.drop(*[f"_r_{k}" for k in keys])


def attach_value(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str,
                 value: Column, name: str) -> DataFrame:
    """Left-join ``value`` from ``lookup`` rows whose key equals exactly.

    Null keys match nothing; unmatched rows get null; each matching lookup
    row yields its own output row.
    """
    side = lookup.select(F.col(lookup_key).alias(f"_lk_{name}"), value.alias(name))
    return (df.join(side, df[key] == side[f"_lk_{name}"], "left")
              .drop(f"_lk_{name}"))


def as_of_join(df: DataFrame, history: DataFrame, key: str, at: str, since: str, values: list[str]) -> DataFrame:
    """Each row of ``df`` with the ``values`` in force at its date ``at``.

    ``history`` says which values hold for a key from ``since`` on. A row takes
    those with the latest start not after its date, nulls if there are none or
    the key is null. Of several from the same date the largest count. A key's
    history is gathered in one row, which its revisions bound, and never sorts
    or gathers the rows of ``df``: a key with many rows is split like in any join.
    """
    revisions = (history.where(F.col(key).isNotNull() & F.col(since).isNotNull()).groupBy(F.col(key).alias("_of"))
                 .agg(F.array_sort(F.collect_set(F.struct(since, *values))).alias("_history")))
    started = F.filter("_history", lambda revision: revision[since] <= F.col(at))
    return (df.join(revisions, df[key] == F.col("_of"), "left").withColumn("_last", F.try_element_at(started, F.lit(-1)))
            .select(*df.columns, *[F.col("_last")[v].alias(v) for v in values]))
