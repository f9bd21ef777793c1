"""The streaming jobs: ingest, monthly totals, brand scorecard, workbook
quality and late rows.

Every job has a ``start_*`` function returning the running
:class:`~pyspark.sql.streaming.StreamingQuery` and a ``read_*`` function
returning the result as of the last committed micro-batch. All of a job's
folders live under one ``root``: ``checkpoint`` (Spark's offsets and
commits), ``state`` (mergeable aggregates kept between batches) and
``result`` or ``typed``/``quarantine``.

Jobs whose result is global (monthly totals, the scorecard with its global
anchor month) keep a small merged state and republish the whole result per
batch. Jobs whose result is per workbook (quality, late rows) keep per-batch
partial aggregates sorted by workbook and recompute only the workbooks a batch
touched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from shelfscope.config import TYPED_SALES_COLUMNS
from shelfscope.functions.dates import month_start
from shelfscope.functions.numbers import exact_sum
from shelfscope.operators.aggregates import period_totals
from shelfscope.plans import quality, reports
from shelfscope.sources.margins import type_margin_sheet
from shelfscope.sources.sales import (
    TYPED_SALES_SCHEMA,
    annotate_sales,
    quarantined_sales,
    typed_sales,
    write_by_month,
)
from shelfscope.streaming.state import (
    SHEET_ROW_SCHEMA,
    batch_path,
    merge_state,
    read_committed,
    read_latest_snapshot,
    read_upto,
    sheet_row_stream,
)


#: Files of one micro-batch, so that a backlog is worked off in parts.
FILES_PER_BATCH = 1000


def _paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {name: f"{root}/{name}" for name in
            ("checkpoint", "state", "result", "typed", "quarantine")}


def _start(stream: DataFrame, process: Callable[[DataFrame, int], None], root: str,
           available_now: bool, processing_time: str) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", _paths(root)["checkpoint"]))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def _annotated(batch: DataFrame, headers_path: str) -> DataFrame:
    spark = batch.sparkSession
    return annotate_sales(batch, spark.read.parquet(headers_path))


# --- ingest ------------------------------------------------------------------------

def start_sales_ingest(spark: SparkSession, landing: str, headers_path: str, root: str,
                       max_files_per_trigger: int | None = FILES_PER_BATCH, available_now: bool = True,
                       processing_time: str = "1 minute") -> StreamingQuery:
    """Validate and type arriving rows; append them to the typed table (by
    month) or to the quarantine with their reason."""
    paths = _paths(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        annotated = _annotated(batch, headers_path)
        write_by_month(typed_sales(annotated), batch_path(paths["typed"], batch_id))
        (quarantined_sales(annotated).write.mode("overwrite")
         .parquet(batch_path(paths["quarantine"], batch_id)))

    stream = sheet_row_stream(spark, landing, max_files_per_trigger)
    return _start(stream, process, root, available_now, processing_time)


def read_sales_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales appended by committed batches."""
    paths = _paths(root)
    typed = read_committed(spark, paths["typed"], paths["checkpoint"],
                           StructType.fromDDL(f"{TYPED_SALES_SCHEMA}, batch int"))
    return typed.select(*TYPED_SALES_COLUMNS)


def read_sales_ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(root)
    return read_committed(spark, paths["quarantine"], paths["checkpoint"]).drop("batch")


# --- monthly totals -------------------------------------------------------------------

def start_monthly_totals(spark: SparkSession, landing: str, headers_path: str, root: str,
                         max_files_per_trigger: int | None = FILES_PER_BATCH,
                         available_now: bool = True,
                         processing_time: str = "1 minute") -> StreamingQuery:
    """Running clean sales per (month, business), late rows included."""
    paths = _paths(root)

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("month", "business").agg(F.sum("amount_exact").alias("amount_exact"))

    def process(batch: DataFrame, batch_id: int) -> None:
        clean = reports.clean_sales(typed_sales(_annotated(batch, headers_path)))
        partial = clean.groupBy(month_start(F.col("period")).alias("month"), "business").agg(
            exact_sum(F.col("amount")).alias("amount_exact"))
        state = merge_state(batch.sparkSession, paths["state"], batch_id, partial, merge)
        (state.select("month", "business", F.col("amount_exact").cast("double").alias("amount"))
         .write.mode("overwrite").parquet(batch_path(paths["result"], batch_id)))

    stream = sheet_row_stream(spark, landing, max_files_per_trigger)
    return _start(stream, process, root, available_now, processing_time)


def read_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(root)
    return (read_latest_snapshot(spark, paths["result"], paths["checkpoint"])
            .orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("business")))


# --- brand scorecard --------------------------------------------------------------------

def start_brand_scorecard(spark: SparkSession, landing: str, headers_path: str,
                          margin_brand_path: str, root: str,
                          max_files_per_trigger: int | None = FILES_PER_BATCH,
                          available_now: bool = True,
                          processing_time: str = "1 minute") -> StreamingQuery:
    """Brand scorecard republished after every batch.

    State: exact sums per (brand, period) and the distinct (brand, product)
    pairs. The anchor month, coverage and every change are recomputed from
    that state, so a new month or a late row moves them.
    """
    paths = _paths(root)
    totals_state = f"{paths['state']}/totals"
    products_state = f"{paths['state']}/products"

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("brand", "period").agg(
            F.sum("amount_exact").alias("amount_exact"),
            F.sum("units_exact").alias("units_exact"))

    def merge_products(df: DataFrame) -> DataFrame:
        return df.distinct()

    def process(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        clean = reports.clean_sales(typed_sales(_annotated(batch, headers_path)))
        totals = merge_state(spark_, totals_state, batch_id,
                             period_totals(clean, ["brand"]).drop("row_count"),
                             merge_totals)
        pairs = merge_state(spark_, products_state, batch_id,
                            clean.filter(F.col("product_id").isNotNull())
                            .select("brand", "product_id").distinct(),
                            merge_products)
        counts = pairs.groupBy("brand").agg(F.count(F.lit(1)).cast("long").alias("product_count"))
        margin = type_margin_sheet(spark_.read.parquet(margin_brand_path), "margen_marca",
                                   ["brand_id", "brand", "margin_actual", "margin_budget"])
        card = reports.scorecard_from_totals(totals, ["brand"], counts, margin, "brand")
        # Every brand has a count row, also when it sold no coded product.
        card = card.withColumn("product_count", F.coalesce("product_count", F.lit(0)))
        card.write.mode("overwrite").parquet(batch_path(paths["result"], batch_id))

    stream = sheet_row_stream(spark, landing, max_files_per_trigger)
    return _start(stream, process, root, available_now, processing_time)


def read_brand_scorecard(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(root)
    return (read_latest_snapshot(spark, paths["result"], paths["checkpoint"])
            .orderBy(F.desc_nulls_last("total_amount"), F.asc_nulls_last("brand")))


# --- per-workbook jobs ----------------------------------------------------------------------

def _latest_per_workbook(results: DataFrame) -> DataFrame:
    w = Window.partitionBy("source_file")
    return (results.withColumn("_last", F.max("batch").over(w))
            .filter(F.col("batch") == F.col("_last")).drop("_last", "batch"))


def _with_history(partial: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Keep a batch's partial aggregates, and return those of all batches so far
    for the workbooks that it touched.

    Files are sorted by workbook, not split by it: a delivery of thousands of
    workbooks would otherwise write as many files from every task. Reading skips
    what lies outside the names of the touched workbooks.
    """
    spark = partial.sparkSession
    partial.sortWithinPartitions("source_file").write.mode("overwrite").parquet(batch_path(folder, batch_id))
    touched = spark.read.schema(partial.schema).parquet(batch_path(folder, batch_id)).select("source_file").distinct()
    first, last = touched.agg(F.min("source_file"), F.max("source_file")).first()
    return (read_upto(spark, folder, batch_id, partial.schema)
            .where(F.col("source_file").between(F.lit(first), F.lit(last))).join(touched, "source_file", "left_semi"))


def start_file_quality(spark: SparkSession, landing: str, headers_path: str, root: str,
                       max_files_per_trigger: int | None = FILES_PER_BATCH,
                       available_now: bool = True,
                       processing_time: str = "1 minute") -> StreamingQuery:
    """Per-workbook quality counts that grow as the workbook's rows arrive."""
    paths = _paths(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        history = _with_history(quality.distinct_sheet_rows(batch), paths["state"], batch_id)
        merged = history.groupBy("source_file", *quality.ROW_DIGEST, "defects").agg(
            F.sum("copies").alias("copies"), F.min("received_at").alias("received_at"))
        report = quality.quality_from_distinct_rows(merged, batch.sparkSession.read.parquet(headers_path))
        report.write.mode("overwrite").parquet(batch_path(paths["result"], batch_id))

    stream = sheet_row_stream(spark, landing, max_files_per_trigger)
    return _start(stream, process, root, available_now, processing_time)


def read_file_quality(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(root)
    return _latest_per_workbook(
        read_committed(spark, paths["result"], paths["checkpoint"])).orderBy("source_file")


def start_late_rows(spark: SparkSession, landing: str, headers_path: str, root: str,
                    max_files_per_trigger: int | None = FILES_PER_BATCH,
                    available_now: bool = True,
                    processing_time: str = "1 minute") -> StreamingQuery:
    """Late rows per workbook and month, where a workbook's month is the
    latest month among its rows seen so far."""
    paths = _paths(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        months = quality.workbook_months(typed_sales(_annotated(batch, headers_path)))
        history = _with_history(months, paths["state"], batch_id)
        monthly = history.groupBy("source_file", "month").agg(
            F.sum("row_count").alias("row_count"), F.sum("amount_exact").alias("amount_exact"))
        w = Window.partitionBy("source_file")
        # All months of each touched workbook, so that rows that are no longer
        # late replace an earlier answer.
        (monthly.withColumn("workbook_month", F.max("month").over(w))
         .withColumn("late", F.col("month") < F.col("workbook_month"))
         .select("source_file", "workbook_month", "month",
                 F.col("row_count").cast("long").alias("row_count"),
                 F.col("amount_exact").cast("double").alias("amount"), "late")
         .write.mode("overwrite").parquet(batch_path(paths["result"], batch_id)))

    stream = sheet_row_stream(spark, landing, max_files_per_trigger)
    return _start(stream, process, root, available_now, processing_time)


def read_late_rows(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(root)
    latest = _latest_per_workbook(read_committed(spark, paths["result"], paths["checkpoint"]))
    return (latest.filter("late").drop("late")
            .select("source_file", "workbook_month", "month", "row_count", "amount")
            .orderBy("source_file", "month"))


__all__ = [
    "SHEET_ROW_SCHEMA",
    "start_sales_ingest", "read_sales_ingest", "read_sales_ingest_quarantine",
    "start_monthly_totals", "read_monthly_totals",
    "start_brand_scorecard", "read_brand_scorecard",
    "start_file_quality", "read_file_quality",
    "start_late_rows", "read_late_rows",
]
