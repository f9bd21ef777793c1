"""Per-delivery refresh: load, clean and write every report as one set.

Each refresh writes all its tables under ``runs/<run id>/`` and then appends
one row to ``published/``. Readers use the latest published run, so a refresh
that stops midway leaves the previous complete set readable, and a rerun on
unchanged input publishes an identical set.

Typed and clean sales are written first and read back, so every report scans
the written (column-pruned) table instead of repeating validation and cleaning,
and lineage stays short. Typed sales are partitioned by month; clean sales are
written as they are read from there, month after month, without another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import DEFAULT_DRILLDOWN_BRANDS
from shelfscope.plans import reports
from shelfscope.sources.incremental import new_run_id
from shelfscope.sources.margins import load_margin_tables, read_margin_tables, write_margin_tables
from shelfscope.sources.sales import load_sales, read_typed_sales, write_sales
from shelfscope.sources.tables import sales_sheet_rows, workbook_headers


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def refresh(spark: SparkSession, folder: str, output: str,
            brands: Iterable[str] = DEFAULT_DRILLDOWN_BRANDS,
            run_id: str | None = None) -> str:
    """Run the whole analysis for one delivery and publish it; returns the run id."""
    run_id = run_id or new_run_id()
    base = f"{output.rstrip('/')}/runs/{run_id}"
    load = load_sales(sales_sheet_rows(spark, folder), workbook_headers(spark, folder))
    write_sales(load, f"{base}/typed_sales", f"{base}/quarantine")
    typed = read_typed_sales(spark, f"{base}/typed_sales")

    margins = load_margin_tables(spark, folder)
    write_margin_tables(margins, f"{base}/margins")
    margins = read_margin_tables(spark, f"{base}/margins")

    _write(reports.clean_sales(typed), f"{base}/clean_sales")
    clean = read_typed_sales(spark, f"{base}/clean_sales")

    outputs = {
        "business_monthly_trend": reports.business_monthly_trend(clean),
        "business_margins": reports.business_margins(margins.business),
        "business_summary": reports.business_summary(clean, margins.business),
        "brand_average_sales": reports.brand_average_sales(clean),
        "brand_scorecard": reports.brand_scorecard(clean, margins.brand),
        "brand_margins_typical": reports.brand_margins_typical(margins.brand),
        "margin_outlier_brands": reports.margin_outlier_brands(margins.brand),
        "product_drilldown": reports.product_drilldown(typed, margins.product,
                                                       margins.brand, list(brands)),
    }
    for name, df in outputs.items():
        _write(df, f"{base}/{name}")
    (spark.createDataFrame([(run_id,)], "run_id string")
     .withColumn("published_at", F.localtimestamp())
     .write.mode("append").parquet(f"{output.rstrip('/')}/published"))
    return run_id


def latest_run(spark: SparkSession, output: str) -> str:
    """Id of the most recently published refresh."""
    try:
        published = spark.read.parquet(f"{output.rstrip('/')}/published")
    except AnalysisException as exc:
        raise ValueError(f"no refresh published under {output}") from exc
    row = published.orderBy(F.desc("published_at"), F.desc("run_id")).first()
    if row is None:
        raise ValueError(f"no refresh published under {output}")
    return row["run_id"]


def read_output(spark: SparkSession, output: str, name: str,
                run_id: str | None = None) -> DataFrame:
    """A table of the latest (or the given) published refresh."""
    run_id = run_id or latest_run(spark, output)
    return spark.read.parquet(f"{output.rstrip('/')}/runs/{run_id}/{name}")
