"""Jobs over a folder of delivered tables.

Each job takes a session and the folder holding ``sellout_rows``,
``workbook_headers`` and the three margin sheets (``<name>.parquet``), runs
the load and cleaning steps it needs and returns its report as a lazy
DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import DEFAULT_DRILLDOWN_BRANDS, MARGIN_SHEETS
from shelfscope.plans import history, matching, names, products, quality, reports, summaries, trends
from shelfscope.sources.headers import validate_headers
from shelfscope.sources.margins import (
    MarginTables,
    load_margin_sheet,
    load_margin_tables,
    margin_rows,
    read_margin_tables,
    write_margin_tables,
)
from shelfscope.session import new_folder, shared_folder, written
from shelfscope.sources.sales import load_sales, read_typed_sales, write_by_month, write_sales
from shelfscope.sources.tables import read_table, sales_sheet_rows, workbook_headers
from shelfscope.sources.workbooks import (
    decode_workbooks,
    typed_workbook_margins,
    typed_workbook_sales,
)


# --- inputs -------------------------------------------------------------------

def load_typed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales of accepted workbooks with valid periods."""
    return load_sales(sales_sheet_rows(spark, folder), workbook_headers(spark, folder)).typed


def load_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected sales rows with their reason."""
    return load_sales(sales_sheet_rows(spark, folder),
                      workbook_headers(spark, folder)).quarantine


def load_clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.clean_sales(load_typed_sales(spark, folder))


def load_margins(spark: SparkSession, folder: str) -> MarginTables:
    return load_margin_tables(spark, folder)


def load_margin(spark: SparkSession, folder: str, level: str) -> DataFrame:
    return load_margin_sheet(spark, folder, level)


# --- load and validation ---------------------------------------------------------

def run_sales_workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed sales by month and the rejected rows; returns the typed table."""
    output = new_folder(spark, "sales")
    load = load_sales(sales_sheet_rows(spark, folder), workbook_headers(spark, folder))
    write_sales(load, f"{output}/typed", f"{output}/quarantine")
    return read_typed_sales(spark, f"{output}/typed")


def run_sales_header_validation(spark: SparkSession, folder: str) -> DataFrame:
    return validate_headers(workbook_headers(spark, folder)).orderBy("source_file")


def run_margin_workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three margin tables; returns all their rows."""
    output = new_folder(spark, "margins")
    write_margin_tables(load_margins(spark, folder), output)
    return margin_rows(read_margin_tables(spark, output))


def _workbook_files(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Delivered workbooks of one kind, dealt out evenly: a few can be most of the bytes."""
    return (read_table(spark, folder, "workbook_files").where(F.col("kind") == kind)
            .select(F.col("path").alias("source_file"), F.lit(None).alias("received_at"), "content")
            .repartition(spark.sparkContext.defaultParallelism))


def run_sales_xlsx_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales rows of the delivered ``.xlsx`` workbooks and what was rejected; returns the rows."""
    output = new_folder(spark, "sales-workbooks")
    typed, rejected = typed_workbook_sales(written(
        decode_workbooks(_workbook_files(spark, folder, "ventas"), first_sheet_only=True), "decoded-workbooks"))
    typed.write.parquet(f"{output}/typed")
    rejected.write.parquet(f"{output}/quarantine")
    return spark.read.parquet(f"{output}/typed")


def run_margin_xlsx_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the margins of the delivered ``.xlsx`` workbooks, one table for each level; returns all rows."""
    output = new_folder(spark, "margin-workbooks")
    margins = typed_workbook_margins(written(decode_workbooks(
        _workbook_files(spark, folder, "margen"), sheets=[sheet for sheet, *_ in MARGIN_SHEETS]), "decoded-workbooks"))
    margins.write.partitionBy("level").parquet(output)
    return spark.read.schema(margins.schema).parquet(output).select(*margins.columns)


def run_sales_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean sales by month; returns them."""
    output = new_folder(spark, "clean-sales")
    write_by_month(load_clean_sales(spark, folder), output)
    return read_typed_sales(spark, output)


def run_sales_redelivery_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales by month with rows delivered twice counted once; returns them."""
    output = new_folder(spark, "merged-sales")
    merged = products.merge_redeliveries(load_typed_sales(spark, folder))
    write_by_month(merged, output)
    return spark.read.schema(merged.schema).parquet(output).select(*merged.columns)


def run_sales_name_harmonization(spark: SparkSession, folder: str) -> DataFrame:
    """Write the spellings to replace and the sales by month with one spelling for each name; returns the sales."""
    output = new_folder(spark, "harmonized-sales")
    typed = load_typed_sales(spark, folder)
    replaced = written(names.replaced_spellings(typed), "replaced-spellings")
    write_by_month(names.with_usual_spellings(typed, replaced), output)
    return read_typed_sales(spark, output)


# --- business reports -------------------------------------------------------------

def run_business_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.business_monthly_trend(load_clean_sales(spark, folder))


def run_business_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.business_share_trend(load_clean_sales(spark, folder))


def run_custom_group_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.custom_group_report(load_clean_sales(spark, folder))


def run_sales_margin_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_margin_reconciliation(load_clean_sales(spark, folder),
                                               load_margin(spark, folder, "product"))


def run_hierarchy_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hierarchy_monthly_trend(load_clean_sales(spark, folder))


def run_hierarchy_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return trends.hierarchy_subtotals(load_clean_sales(spark, folder))


def run_business_margins(spark: SparkSession, folder: str) -> DataFrame:
    return reports.business_margins(load_margin(spark, folder, "business"))


def run_business_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.business_summary(load_clean_sales(spark, folder),
                                    load_margin(spark, folder, "business"))


def run_business_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.business_summary(load_clean_sales(spark, folder),
                                    load_margin(spark, folder, "business"), approx_median=True)


def run_business_summary_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    clean = reports.clean_sales_as_coded(load_typed_sales(spark, folder))
    return reports.business_summary(clean, load_margin(spark, folder, "business"))


def run_business_summary_display(spark: SparkSession, folder: str) -> DataFrame:
    return reports.business_summary_display(run_business_summary(spark, folder))


def run_business_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.business_scorecard(load_clean_sales(spark, folder),
                                      load_margin(spark, folder, "business"))


def run_business_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_share(load_clean_sales(spark, folder), ["business"])


def run_business_period_variations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.group_variations(load_clean_sales(spark, folder), ["business"])


# --- brand reports ----------------------------------------------------------------

def run_brand_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_scorecard(load_clean_sales(spark, folder),
                                   load_margin(spark, folder, "brand"))


def run_brand_scorecard_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    clean = reports.clean_sales_as_coded(load_typed_sales(spark, folder))
    return reports.brand_scorecard(clean, load_margin(spark, folder, "brand"))


def run_brand_scorecard_display(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_scorecard_display(run_brand_scorecard(spark, folder))


def run_brand_average_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_average_sales(load_clean_sales(spark, folder))


def run_brand_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_totals(load_clean_sales(spark, folder))


def run_brand_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_monthly_sales(load_clean_sales(spark, folder))


def run_brand_cumulative_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_cumulative_sales(load_clean_sales(spark, folder))


def run_brand_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_month_pivot(load_clean_sales(spark, folder))


def run_brand_month_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_month_gap_fill(load_clean_sales(spark, folder))


def run_brand_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_statistics(load_clean_sales(spark, folder))


def run_brand_period_variations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.group_variations(load_clean_sales(spark, folder), ["brand"])


def run_brand_seasonal_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return trends.brand_seasonal_breaks(load_clean_sales(spark, folder))


def run_brand_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_list(load_typed_sales(spark, folder))


def run_brand_product_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_product_count_approx(load_clean_sales(spark, folder))


def run_brand_rolling_range_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Write the summaries of every brand and month; returns rolling years computed from them."""
    output = new_folder(spark, "brand-summaries")
    summaries.write_summaries(load_clean_sales(spark, folder), output)
    return summaries.brand_rolling_range(summaries.read_summaries(spark, output))


def run_top_brands_per_business(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_brands_per_business(load_clean_sales(spark, folder))


def run_business_brand_period_variations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.group_variations(load_clean_sales(spark, folder), ["business", "brand"])


# --- category and product reports ----------------------------------------------------

def run_category_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_scorecard(load_clean_sales(spark, folder))


def run_category_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_share(load_clean_sales(spark, folder), ["business", "category"])


def run_category_period_variations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.group_variations(load_clean_sales(spark, folder), ["business", "category"])


def run_product_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_scorecard(load_clean_sales(spark, folder),
                                     load_margin(spark, folder, "product"))


def run_product_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_share(load_clean_sales(spark, folder), ["product_id"])


def run_product_period_variations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.group_variations(load_clean_sales(spark, folder), ["product_id"])


def run_product_amount_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_amount_quartiles_approx(load_clean_sales(spark, folder))


def run_product_master(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product table; returns it."""
    output = new_folder(spark, "products")
    master = products.product_master(load_typed_sales(spark, folder))
    master.write.parquet(output)
    return spark.read.schema(master.schema).parquet(output)


def run_product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_abc_classes(load_clean_sales(spark, folder))


def run_product_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.product_attribute_history(load_typed_sales(spark, folder))


def run_sales_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_price_trend(load_clean_sales(spark, folder))


def run_product_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    return trends.product_price_levels(load_clean_sales(spark, folder))


def run_sales_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return products.sales_change_drivers(load_clean_sales(spark, folder))


def run_product_drilldown(spark: SparkSession, folder: str,
                          brands: Iterable[str] = DEFAULT_DRILLDOWN_BRANDS) -> DataFrame:
    return reports.product_drilldown(load_typed_sales(spark, folder),
                                     load_margin(spark, folder, "product"),
                                     load_margin(spark, folder, "brand"), brands)


def run_product_drilldown_all(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_drilldown(load_typed_sales(spark, folder),
                                     load_margin(spark, folder, "product"),
                                     load_margin(spark, folder, "brand"), None)


def run_product_drilldown_display(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_drilldown_display(run_product_drilldown(spark, folder))


# --- shared figures ---------------------------------------------------------------------

def run_sales_grand_total(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_grand_total(load_clean_sales(spark, folder))


def run_variation_anchor(spark: SparkSession, folder: str) -> DataFrame:
    return reports.variation_anchor(load_clean_sales(spark, folder))


# --- margins ---------------------------------------------------------------------------

def run_brand_margin_fences(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_margin_fences(load_margin(spark, folder, "brand"))


def run_product_margin_fences(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_margin_fences(load_margin(spark, folder, "product"))


def run_brand_margins_typical(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_margins_typical(load_margin(spark, folder, "brand"))


def run_margin_outlier_brands(spark: SparkSession, folder: str) -> DataFrame:
    return reports.margin_outlier_brands(load_margin(spark, folder, "brand"))


def run_product_margins_typical(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_margins_typical(load_margin(spark, folder, "product"))


def run_product_margin_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_margin_outliers(load_margin(spark, folder, "product"))


def run_product_margin_screening_by_business(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_margin_screening_by_business(load_typed_sales(spark, folder),
                                                         load_margin(spark, folder, "product"))


def run_gross_profit_vs_budget(spark: SparkSession, folder: str) -> DataFrame:
    return products.gross_profit_vs_budget(load_clean_sales(spark, folder), load_margin(spark, folder, "product"))


def run_margin_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.margin_duplicate_keys(load_margins(spark, folder))


def run_margin_vs_budget(spark: SparkSession, folder: str) -> DataFrame:
    return quality.margin_vs_budget(load_margins(spark, folder))


def run_unmatched_margin_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_margin_keys(load_clean_sales(spark, folder),
                                         load_margins(spark, folder))


def run_margin_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    return matching.margin_name_matches(load_clean_sales(spark, folder), load_margins(spark, folder))


# --- delivery quality -------------------------------------------------------------------

def run_sales_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sales_quality_report(sales_sheet_rows(spark, folder),
                                        workbook_headers(spark, folder))


def run_redelivery_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return history.redelivery_restatements(load_typed_sales(spark, folder))


def run_late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_rows_report(load_typed_sales(spark, folder))


def run_duplicate_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_sales_rows(load_typed_sales(spark, folder))


def run_product_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_name_conflicts(load_typed_sales(spark, folder))


def run_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.name_variants(load_typed_sales(spark, folder))


# --- per-delivery refresh ------------------------------------------------------------

def run_analysis_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh every output for the delivery in ``folder`` and return the
    published brand scorecard.

    Outputs go below the session's shared folder (``spark.checkpoint.dir``),
    in ``shelfscope/analysis``; each call publishes a new complete run.
    """
    from shelfscope.plans import refresh

    output = f"{shared_folder(spark)}/shelfscope/analysis"
    run_id = refresh.refresh(spark, folder, output)
    return (refresh.read_output(spark, output, "brand_scorecard", run_id)
            .orderBy(F.desc_nulls_last("total_amount"), F.asc_nulls_last("brand")))
