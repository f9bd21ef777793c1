"""Sales and margin reports.

Each report is a function of DataFrames: typed or clean sales (see
:mod:`shelfscope.sources.sales` and :func:`clean_sales`) and the typed margin
sheets. Reports are lazy; ordering is applied last.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.config import DEFAULT_DRILLDOWN_BRANDS
from shelfscope.functions.dates import month_start
from shelfscope.functions.formatting import format_percent, format_scaled, format_thousands
from shelfscope.functions.numbers import (
    exact_sum,
    points_to_ratio,
    round_half_even,
)
from shelfscope.operators.aggregates import (
    approx_quantiles,
    describe_periods,
    distinct_values,
    grand_total,
    group_aggregate,
    group_distinct_count,
    group_sum,
    month_pivot,
    period_totals,
)
from shelfscope.operators.cleaning import (
    clean_by_rules,
    fill_all_nulls,
    fill_null_measures,
    filter_members,
)
from shelfscope.operators.joins import attach_value, join_mapped_key, null_safe_join
from shelfscope.operators.outliers import iqr_filter, outlier_keys, quartile_fences
from shelfscope.operators.periods import (
    DEFAULT_WINDOWS,
    Windows,
    anchor_scalar,
    anchor_table,
    fill_missing_months,
    variation_columns,
    with_offsets,
)
from shelfscope.operators.ranking import sort_descending, top_k_per_group

VARIATION_COLUMNS = ["latest_amount", "change_month", "change_quarter",
                     "change_semester", "change_year"]
CHANGE_COLUMNS = ["change_year", "change_month", "change_quarter", "change_semester"]


def _asc(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(c) for c in columns]


# --- cleaning -------------------------------------------------------------

def clean_sales(typed: DataFrame) -> DataFrame:
    """Typed sales with the configured cleaning rules applied."""
    return clean_by_rules(typed)


def clean_sales_as_coded(typed: DataFrame) -> DataFrame:
    """Clean sales where every blank cell was zero-filled before cleaning."""
    return clean_by_rules(fill_all_nulls(typed))


# --- business reports -----------------------------------------------------

def business_monthly_trend(clean: DataFrame) -> DataFrame:
    """Monthly sales per business line (the trend chart's data)."""
    monthly = clean.withColumn("month", month_start(F.col("period")))
    return (group_sum(monthly, ["month", "business"], ["amount"])
            .orderBy(*_asc("month", "business")))


def business_share_trend(clean: DataFrame) -> DataFrame:
    """Each business line's part of every month's sales; null in a month that adds up to 0."""
    monthly = period_totals(clean, ["business"], by_month=True)
    whole = F.sum("amount_exact").over(Window.partitionBy("month")).cast("double")
    amount = F.col("amount_exact").cast("double")
    return (monthly.select("month", "business", amount.alias("amount"),
                           F.try_divide(amount, whole).alias("sales_share"))
            .orderBy(*_asc("month", "business")))


def custom_group_report(clean: DataFrame, keys: Iterable[str] = ("business", "brand"),
                        spec=None, sort_by: Iterable[str] = ("amount", "business", "brand")) -> DataFrame:
    """Clean sales by any columns, reduced as ``spec`` says (see ``group_aggregate``).

    By default: sales, mean units a row, products and the part of rows that are
    returns, by business and brand.
    """
    spec = spec or {
        "amount": ("amount", "sum"), "avg_units": ("units", "mean"), "product_count": ("product_id", "nunique"),
        "return_rate": ("amount", lambda c: F.avg((c < 0).cast("double")))}
    return group_aggregate(clean, list(keys), spec, sort_by)


def sales_margin_reconciliation(clean: DataFrame, margin_product: DataFrame, how: str = "outer") -> DataFrame:
    """Sold products beside their margin rows.

    ``how`` is ``left`` (all sold products), ``right`` (all margin rows),
    ``inner`` (only matches) or ``outer`` (all of both). Codes match exactly; a
    missing code matches nothing.
    """
    sold = group_sum(clean, ["product_id"], ["amount", "units"]).toDF(
        "sold_product_id", "total_amount", "total_units")
    margins = margin_product.select(F.col("product_id").alias("margin_product_id"), "margin_actual", "margin_budget")
    return join_mapped_key(sold, margins, "sold_product_id", "margin_product_id", how)


def hierarchy_monthly_trend(clean: DataFrame) -> DataFrame:
    """Monthly pesos and units per business, category and subcategory."""
    keys = ["month", "business", "category", "subcategory"]
    monthly = clean.withColumn("month", month_start(F.col("period")))
    return group_sum(monthly, keys, ["amount", "units"]).orderBy(*_asc(*keys))


def business_margins(margin_business: DataFrame) -> DataFrame:
    """Actual margin per business line in points, two decimals."""
    return margin_business.select(
        "business", round_half_even(F.col("margin_actual"), 2).alias("margin_points"))


def group_statistics(clean: DataFrame, keys: list[str],
                     approx_median: bool = False) -> DataFrame:
    """Statistics of each group's period totals (see describe_periods)."""
    totals = period_totals(clean, keys)
    return describe_periods(totals, keys, approx_median=approx_median)


def business_summary(clean: DataFrame, margin_business: DataFrame,
                     approx_median: bool = False) -> DataFrame:
    """Statistics of each business's period totals plus its margin in points.

    Largest total first. Each margin row whose name equals the business
    exactly gives its own output row.
    """
    stats = group_statistics(clean, ["business"], approx_median)
    out = attach_value(stats, margin_business, "business", "business",
                       round_half_even(F.col("margin_actual"), 2), "margin_points")
    return sort_descending(out, "total", "business")


def brand_statistics(clean: DataFrame) -> DataFrame:
    """Statistics of each brand's period totals, largest first."""
    return sort_descending(group_statistics(clean, ["brand"]), "total", "brand")


# --- brand reports ----------------------------------------------------------

def brand_average_sales(clean: DataFrame) -> DataFrame:
    """Average period sales per brand, ascending by amount.

    The mean of per-period sums is the total over the number of distinct
    periods, so one aggregation with a bounded set of periods suffices.
    """
    n_periods = F.count_distinct(F.col("period"))
    out = clean.groupBy("brand").agg(
        F.try_divide(F.coalesce(exact_sum(F.col("amount")), F.lit(0)).cast("double"), n_periods)
        .alias("avg_amount"),
        F.try_divide(F.coalesce(exact_sum(F.col("units")), F.lit(0)).cast("double"), n_periods)
        .alias("avg_units"))
    return out.orderBy(*_asc("avg_amount", "brand"))


def brand_totals(clean: DataFrame) -> DataFrame:
    """Total pesos, units and exact distinct products per brand."""
    out = clean.groupBy("brand").agg(
        F.coalesce(exact_sum(F.col("amount")), F.lit(0)).cast("double").alias("total_amount"),
        F.coalesce(exact_sum(F.col("units")), F.lit(0)).cast("double").alias("total_units"),
        F.count_distinct(F.col("product_id")).cast("long").alias("product_count"),
    )
    return out.orderBy(*_asc("brand"))


def brand_monthly_sales(clean: DataFrame) -> DataFrame:
    """Sales, units and row count per brand and calendar month."""
    totals = period_totals(clean, ["brand"], by_month=True)
    return totals.select(
        "brand", "month",
        F.col("amount_exact").cast("double").alias("amount"),
        F.col("units_exact").cast("double").alias("units"),
        F.col("row_count").cast("long").alias("row_count"),
    ).orderBy(*_asc("brand", "month"))


def brand_cumulative_sales(clean: DataFrame) -> DataFrame:
    """Running total of clean sales per brand by calendar month.

    Built on the brand x month sums; the running window is partitioned by
    brand, so a partition holds one brand's months, never its fact rows.
    """
    monthly = period_totals(clean, ["brand"], by_month=True)
    w = (Window.partitionBy("brand").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (monthly.select(
        "brand", "month",
        F.col("amount_exact").cast("double").alias("amount"),
        F.sum("amount_exact").over(w).cast("double").alias("cumulative_amount"),
        F.sum("units_exact").over(w).cast("double").alias("cumulative_units"))
        .orderBy(*_asc("brand", "month")))


def brand_month_pivot(clean: DataFrame) -> DataFrame:
    """One row per brand, one column of monthly sales per month."""
    return month_pivot(clean, "brand").orderBy(*_asc("brand"))


def brand_month_gap_fill(clean: DataFrame) -> DataFrame:
    """Dense brand x month grid over the whole span, zero where nothing sold."""
    monthly = period_totals(clean, ["brand"], by_month=True).select(
        "brand", "month",
        F.col("amount_exact").cast("double").alias("amount"),
        F.col("units_exact").cast("double").alias("units"))
    return fill_missing_months(monthly, "brand").orderBy(*_asc("brand", "month"))


def brand_list(typed: DataFrame) -> DataFrame:
    """Distinct non-null brands of uncleaned sales, in code-point order."""
    return distinct_values(typed, "brand")


def sales_grand_total(clean: DataFrame) -> DataFrame:
    """Grand total of clean sales, rounded half-even to a whole number."""
    return grand_total(clean)


# --- variations and scorecards ---------------------------------------------

def variation_anchor(clean: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """The comparison months shared by all variations (one row)."""
    months = clean.select(month_start(F.col("period")).alias("month"))
    return anchor_table(months, "month", windows).drop("latest_index")


def group_variations(clean: DataFrame, keys: list[str],
                     windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Latest-month sales and four relative changes per group.

    Sales are summed per group and month first; the anchor month and the
    changes both come from those sums, so the sales are read once.
    """
    monthly = period_totals(clean, keys, by_month=True)
    anchor = anchor_scalar(monthly, "month", windows, ["amount_exact"])
    out = (with_offsets(monthly, "month", anchor).groupBy(*keys)
           .agg(*variation_columns(F.col("amount_exact"), windows)))
    return out.select(*keys, *VARIATION_COLUMNS).orderBy(*_asc(*keys))


def scorecard(clean: DataFrame, keys: list[str],
              margin: DataFrame | None = None, margin_key: str | None = None,
              with_product_count: bool = True,
              windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Totals, period averages, latest month, growth, share and margin per group.

    * total_amount: sum of amount rounded half-even; total_units: sum of units
    * avg_amount, avg_units: mean of the group's per-period sums, i.e. its
      total over its number of distinct period dates
    * latest_amount and the four changes, against the global anchor month
    * product_count: distinct non-null product codes over all time
    * sales_share: total_amount over the rounded grand total (null if 0)
    * margin: margin_actual / 100 rounded half-even to 3 decimals, from the
      margin rows whose key equals the group exactly

    Everything but the product count comes from one set of sums per group and
    period.
    """
    products = group_distinct_count(clean, keys, "product_id", name="product_count") if with_product_count else None
    return scorecard_from_totals(period_totals(clean, keys), keys, products, margin, margin_key, windows)


def scorecard_from_totals(totals: DataFrame, keys: list[str],
                          product_counts: DataFrame | None = None,
                          margin: DataFrame | None = None, margin_key: str | None = None,
                          windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """The scorecard from exact group x period sums (see :func:`scorecard`).

    ``totals`` has keys, ``period``, ``amount_exact`` and ``units_exact``;
    ``product_counts`` has keys and ``product_count``. Streaming jobs keep
    exactly these two tables as state.
    """
    totals = totals.withColumn("_month", month_start(F.col("period")))
    anchor = anchor_scalar(totals, "_month", windows, ["amount_exact", "units_exact"])
    grand = F.bround(anchor["total_amount_exact"], 0).cast("double")
    n = F.count(F.lit(1))
    core = with_offsets(totals, "_month", anchor).groupBy(*keys).agg(
        F.bround(F.sum("amount_exact"), 0).cast("double").alias("total_amount"),
        F.sum("units_exact").cast("double").alias("total_units"),
        F.try_divide(F.sum("amount_exact").cast("double"), n).alias("avg_amount"),
        F.try_divide(F.sum("units_exact").cast("double"), n).alias("avg_units"),
        *variation_columns(F.col("amount_exact"), windows),
    ).withColumn("sales_share", F.try_divide(F.col("total_amount"), grand))
    columns = [*keys, "total_amount", "total_units", "avg_amount", "avg_units",
               "latest_amount"]
    if product_counts is not None:
        core = null_safe_join(core, product_counts, keys, "left")
    if margin is not None:
        core = attach_value(core, margin, keys[0], margin_key,
                            points_to_ratio(F.col("margin_actual")), "margin")
        columns.append("margin")
    if product_counts is not None:
        columns.append("product_count")
    columns += ["sales_share", *CHANGE_COLUMNS]
    return core.select(*columns).orderBy(F.desc_nulls_last("total_amount"), *_asc(*keys))


def brand_scorecard(clean: DataFrame, margin_brand: DataFrame) -> DataFrame:
    """The flagship per-brand scorecard, largest total first."""
    return scorecard(clean, ["brand"], margin_brand, "brand")


def business_scorecard(clean: DataFrame, margin_business: DataFrame) -> DataFrame:
    return scorecard(clean, ["business"], margin_business, "business")


def category_scorecard(clean: DataFrame) -> DataFrame:
    return scorecard(clean, ["business", "category"])


def product_scorecard(clean: DataFrame, margin_product: DataFrame) -> DataFrame:
    return scorecard(clean, ["product_id"], margin_product, "product_id",
                     with_product_count=False)


def sales_share(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Rounded total per group and its share of the rounded grand total."""
    totals = clean.groupBy(*keys).agg(F.coalesce(exact_sum(F.col("amount")), F.lit(0)).alias("amount_exact"))
    grand = totals.agg(F.bround(F.sum("amount_exact"), 0).cast("double")).scalar()
    out = totals.select(*keys, F.bround("amount_exact", 0).cast("double").alias("total_amount"))
    out = out.withColumn("sales_share", F.try_divide(F.col("total_amount"), grand))
    return out.orderBy(F.desc_nulls_last("total_amount"), *_asc(*keys))


def top_brands_per_business(clean: DataFrame, k: int = 10) -> DataFrame:
    """Brands ranked by total sales within each business, top ``k``."""
    totals = (clean.filter(F.col("brand").isNotNull())
              .groupBy("business", "brand")
              .agg(F.coalesce(exact_sum(F.col("amount")), F.lit(0))
                   .cast("double").alias("total_amount")))
    ranked = top_k_per_group(totals, ["business"],
                             [F.desc("total_amount"), F.asc("brand")], k, "brand_rank")
    return (ranked.select("business", "brand_rank", "brand", "total_amount")
            .orderBy(*_asc("business", "brand_rank")))


# --- approximate variants ----------------------------------------------------

def brand_product_count_approx(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per brand."""
    return group_distinct_count(clean, ["brand"], "product_id", approx=True, rsd=rsd,
                                name="approx_product_count").orderBy(*_asc("brand"))


def product_amount_quartiles_approx(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of product-month sales within each business."""
    monthly = period_totals(clean, ["business", "product_id"], by_month=True)
    return approx_quantiles(monthly, ["business"], "amount_exact", [0.25, 0.5, 0.75],
                            ["q1", "median", "q3"], accuracy).orderBy(*_asc("business"))


# --- margins -------------------------------------------------------------------

def brand_margin_fences(margin_brand: DataFrame) -> DataFrame:
    return quartile_fences(margin_brand, "margin_actual")


def product_margin_fences(margin_product: DataFrame) -> DataFrame:
    return quartile_fences(margin_product, "margin_actual")


def brand_margins_typical(margin_brand: DataFrame) -> DataFrame:
    """Brand margins inside the interquartile fences, ascending (points)."""
    kept = iqr_filter(margin_brand, "margin_actual")
    return (kept.select("brand", F.col("margin_actual").alias("margin_points"))
            .orderBy(*_asc("margin_points", "brand")))


def margin_outlier_brands(margin_brand: DataFrame) -> DataFrame:
    """Brands none of whose margin rows survived the fences."""
    kept = iqr_filter(margin_brand, "margin_actual")
    return outlier_keys(margin_brand, kept, "brand").orderBy(*_asc("brand"))


def product_margins_typical(margin_product: DataFrame) -> DataFrame:
    kept = iqr_filter(margin_product, "margin_actual")
    return (kept.select("product_id", "product_name",
                        F.col("margin_actual").alias("margin_points"))
            .orderBy(*_asc("margin_points", "product_id")))


def product_margin_outliers(margin_product: DataFrame) -> DataFrame:
    kept = iqr_filter(margin_product, "margin_actual")
    return outlier_keys(margin_product, kept, "product_id").orderBy(*_asc("product_id"))


# --- product drill-down -------------------------------------------------------

DRILLDOWN_KEYS = ["product_id", "product_name", "plu", "business", "category", "brand"]


def product_drilldown(typed: DataFrame, margin_product: DataFrame,
                      margin_brand: DataFrame,
                      brands: Iterable[str] | None = DEFAULT_DRILLDOWN_BRANDS) -> DataFrame:
    """Per-row average sales and both margins per product of chosen brands.

    Reads uncleaned typed sales (null measures count as 0). The brand filter
    is on a grouping key, so Catalyst applies it before the aggregation.
    ``brands=None`` keeps every brand.
    """
    sales = fill_null_measures(typed, ["amount", "units"])
    if brands is not None:
        sales = filter_members(sales, "brand", brands)
    n = F.count(F.lit(1))
    groups = sales.groupBy(*DRILLDOWN_KEYS).agg(
        F.try_divide(exact_sum(F.col("amount")).cast("double"), n).alias("avg_amount"),
        F.try_divide(exact_sum(F.col("units")).cast("double"), n).alias("avg_units"),
    )
    with_product = attach_value(groups, margin_product, "product_id", "product_id",
                                points_to_ratio(F.col("margin_actual")), "product_margin")
    out = attach_value(with_product, margin_brand, "brand", "brand",
                       points_to_ratio(F.col("margin_actual")), "brand_margin")
    return out.orderBy(F.desc_nulls_last("brand"), F.desc_nulls_last("avg_amount"),
                       F.asc_nulls_last("product_id"))


# --- display formats -----------------------------------------------------------

def brand_scorecard_display(scorecard_df: DataFrame) -> DataFrame:
    """Sales as dotted thousands, ratios as one-decimal percentages."""
    money = ["total_amount", "total_units", "avg_amount", "avg_units", "latest_amount"]
    ratios = ["margin", "sales_share", *CHANGE_COLUMNS]
    return scorecard_df.withColumns({
        **{c: format_thousands(F.col(c)) for c in money},
        **{c: format_percent(F.col(c)) for c in ratios},
    })


def business_summary_display(summary: DataFrame, large_divisor: float = 1e9,
                             large_suffix: str = " M mill", small_divisor: float = 1e6,
                             small_suffix: str = " mill") -> DataFrame:
    """Totals in thousands of millions, averages in millions of pesos."""
    return summary.withColumns({
        **{c: format_scaled(F.col(c), large_divisor, large_suffix) for c in ("total", "min", "max")},
        **{c: format_scaled(F.col(c), small_divisor, small_suffix)
           for c in ("mean", "stddev", "median")},
    })


def product_drilldown_display(drilldown: DataFrame) -> DataFrame:
    return drilldown.withColumns({
        "avg_amount": format_thousands(F.col("avg_amount")),
        "avg_units": format_thousands(F.col("avg_units")),
        "product_margin": format_percent(F.col("product_margin")),
        "brand_margin": format_percent(F.col("brand_margin")),
    })
