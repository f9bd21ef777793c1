"""Period-over-period growth against a shared anchor month.

All variations compare each group with one anchor: T, the latest calendar
month over the whole input, even if it is incomplete. Baselines are given in
months before T:

* ``change_month``: T-1
* ``change_quarter``: mean of the group's present months among T-4..T-2
  (T-1 is not part of it)
* ``change_semester``: mean of the group's present months among T-6..T-1
* ``change_year``: T-12

A multi-month baseline exists only when every month of its window has rows
for some group; otherwise it is null for all groups. Missing months are
skipped, real zeros count. A change is null when the current value or its
base is missing, or the base is 0; a negative base is used as it is.

Months are compared through their index (year*12 + month), never by row
position, so groups that skip months get correct baselines.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.dates import month_index
from shelfscope.functions.numbers import relative_change


class Windows(NamedTuple):
    previous: int = 1
    quarter: tuple[int, int] = (2, 4)
    semester: tuple[int, int] = (1, 6)
    year: int = 12


DEFAULT_WINDOWS = Windows()


def anchor_table(totals: DataFrame, month: str = "month",
                 windows: Windows = DEFAULT_WINDOWS, totals_of: Sequence[str] = ()) -> DataFrame:
    """One row describing the comparison months of ``totals``.

    Columns: latest_month, previous_month, year_ago_month, quarter_covered,
    semester_covered, months, and the internal ``latest_index``. The set of
    distinct months is bounded by the calendar span of the data, so the
    partial aggregate of every task is small. For each column of
    ``totals_of`` the row also carries ``total_<column>``, its sum, from the same
    pass.
    """
    # Reduce to one row per month first (a plain hash aggregation), then
    # gather the months present, which the calendar bounds.
    per_month = totals.groupBy(month_index(F.col(month)).alias("_idx")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(f"total_{c}") for c in totals_of])
    sums = [F.coalesce(F.sum(f"total_{c}"), F.lit(0)).alias(f"total_{c}") for c in totals_of]
    base = per_month.agg(F.array_distinct(F.collect_set("_idx")).alias("_months"), *sums)
    latest = F.array_max("_months")

    def covered(lo: int, hi: int) -> Column:
        return F.forall(F.sequence(latest - hi, latest - lo),
                        lambda m: F.array_contains(F.col("_months"), m))

    def month_of(offset: int) -> Column:
        # index back to a date: year = idx div 12, month = idx mod 12 + 1
        i = latest - F.lit(offset)
        return F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))

    return base.select(
        month_of(0).alias("latest_month"),
        month_of(windows.previous).alias("previous_month"),
        month_of(windows.year).alias("year_ago_month"),
        covered(*windows.quarter).alias("quarter_covered"),
        covered(*windows.semester).alias("semester_covered"),
        F.size("_months").cast("long").alias("months"),
        latest.alias("latest_index"),
        *[f"total_{c}" for c in totals_of],
    )


def with_offsets(totals: DataFrame, month: str, anchor: Column) -> DataFrame:
    """Add ``_k`` (months before the anchor) and the two coverage flags.

    The anchor is read once per row here rather than inside every aggregate
    expression, so the plan holds one scalar subquery.
    """
    return totals.withColumns({
        "_k": anchor["latest_index"] - month_index(F.col(month)),
        "_quarter_covered": anchor["quarter_covered"],
        "_semester_covered": anchor["semester_covered"],
    })


def variation_columns(value: Column, windows: Windows = DEFAULT_WINDOWS) -> list[Column]:
    """Aggregate expressions of the latest value and the four changes.

    Input rows carry ``_k`` and the coverage flags from :func:`with_offsets`;
    ``value`` is an exact (decimal) monthly or period sum. Several period rows
    of the same month add up into that month's value.
    """
    k = F.col("_k")

    def at(offset: int) -> Column:
        return F.sum(F.when(k == offset, value)).cast("double")

    def window_mean(lo: int, hi: int, flag: str) -> Column:
        # Months present in the window, as a bitmask of their offsets: a plain
        # hash aggregate (no per-group set) that works for windows up to 62
        # months back.
        if not 0 <= lo <= hi <= 62:
            raise ValueError("baseline windows must lie within 62 months of the anchor")
        inside = k.between(lo, hi)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), k.cast("int"))
        months_present = F.bit_count(F.bit_or(F.when(inside, bit)))
        mean = F.try_divide(F.sum(F.when(inside, value)).cast("double"),
                            months_present)
        return F.when(F.max(F.col(flag)), mean)

    latest = at(0)
    return [
        latest.alias("latest_amount"),
        relative_change(latest, at(windows.previous)).alias("change_month"),
        relative_change(latest, window_mean(*windows.quarter, "_quarter_covered"))
        .alias("change_quarter"),
        relative_change(latest, window_mean(*windows.semester, "_semester_covered"))
        .alias("change_semester"),
        relative_change(latest, at(windows.year)).alias("change_year"),
    ]


def anchor_scalar(totals: DataFrame, month: str = "month",
                  windows: Windows = DEFAULT_WINDOWS, totals_of: Sequence[str] = ()) -> Column:
    """The anchor as a scalar subquery: one struct, computed once per query.

    If ``totals`` is aggregated and ``totals_of`` names all measures that the
    query takes from it, Spark runs that aggregation once for both.
    """
    anchor = anchor_table(totals, month, windows, totals_of)
    return anchor.select(F.struct(*anchor.columns).alias("anchor")).scalar()


def fill_missing_months(monthly: DataFrame, key: str, month: str = "month",
                        measures: tuple[str, ...] = ("amount", "units"),
                        start: Column | None = None,
                        end: Column | None = None) -> DataFrame:
    """Dense key x month grid with zero where a key has no row.

    ``monthly`` has one row per (key, month) with summed measures. Months run
    from the earliest to the latest month of the input (or ``start``/``end``).
    ``filled`` marks the added cells. Each key's months, a few hundred at most,
    are gathered in a map and laid over the calendar; a null key is one group.
    """
    bounds = monthly.agg(F.min(month).alias("lo"), F.max(month).alias("hi"))
    span = bounds.select(F.struct("lo", "hi")).scalar()
    lo = start if start is not None else span["lo"]
    hi = end if end is not None else span["hi"]
    sold = monthly.groupBy(key).agg(F.map_from_entries(F.collect_list(
        F.struct(F.col(month), F.struct(*measures)))).alias("_sold"))
    calendar = sold.select(key, "_sold", F.explode(
        F.sequence(lo, hi, F.expr("interval 1 month"))).alias(month))
    cell = F.try_element_at("_sold", F.col(month))
    return calendar.select(
        key, month, *[F.coalesce(cell[m], F.lit(0.0)).alias(m) for m in measures],
        cell.isNull().alias("filled"))
