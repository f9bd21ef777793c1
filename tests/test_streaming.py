"""Streaming and incremental jobs end with the batch results, whatever the
batching, stops and restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfscope.config import REQUIRED_HEADERS
from shelfscope.plans import quality, reports
from shelfscope.sources import incremental
from shelfscope.sources.sales import load_sales
from shelfscope.streaming import jobs as streams
from shelfscope.streaming.state import merge_state
from tests.compare import compare_rows

RAW_SCHEMA = ("source_file string, period string, product_id string, product_name string, "
              "ean string, plu string, business string, category string, subcategory string, "
              "brand string, amount double, units double, received_at timestamp_ntz")


def _workbook(name, month, arrived, late_month=None, extra=()):
    rows = []
    for i in range(6):
        rows.append((name, f"{month}-01", f"P{i}.0" if i % 2 else f"P{i}", f"Prod {i}",
                     "7701", None, "Coffee" if i % 3 else "Tea", "Cat", "Sub",
                     "A" if i < 3 else "B", 100.0 * (i + 1), 1.5 * i, arrived))
    if late_month:
        rows.append((name, f"{late_month}-01", "P1", "Prod 1", "7701", None, "Coffee", "Cat",
                     "Sub", "A", 55.0, 1.0, arrived))
    rows.extend(extra)
    return rows


def _inputs(spark):
    t = dt.datetime(2025, 1, 3)
    odd = [
        # repeated row, NaN amount, null business, excluded business, bad period
        ("wb3.xlsx", "2025-03-01", "P1", "Prod 1", "7701", None, "Coffee", "Cat", "Sub", "A",
         100.0, 1.0, t + dt.timedelta(days=60)),
        ("wb3.xlsx", "2025-03-01", "P1", "Prod 1", "7701", None, "Coffee", "Cat", "Sub", "A",
         100.0, 1.0, t + dt.timedelta(days=60)),
        ("wb3.xlsx", "45717", "P9", None, None, None, None, None, None, None,
         float("nan"), None, t + dt.timedelta(days=60)),
        ("wb3.xlsx", "2025-03-01", "P9", "Prod 9", None, None, "Otros Oper Cciales", None,
         None, "C", 7.0, 1.0, t + dt.timedelta(days=60)),
        ("wb3.xlsx", "Total", None, None, None, None, None, None, None, None, 1e6, None,
         t + dt.timedelta(days=60)),
    ]
    rows = (_workbook("wb1.xlsx", "2024-12", t)
            + _workbook("wb2.xlsx", "2025-01", t + dt.timedelta(days=30), late_month="2024-11")
            + _workbook("wb3.xlsx", "2025-02", t + dt.timedelta(days=60), extra=odd)
            + _workbook("nohead.xlsx", "2025-02", t + dt.timedelta(days=61))
            + _workbook("wb4.xlsx", "2025-03", t + dt.timedelta(days=90), late_month="2025-01"))
    headers = [(f, "Ventas", i + 1, h) for f in ("wb1.xlsx", "wb2.xlsx", "wb3.xlsx", "wb4.xlsx")
               for i, h in enumerate(REQUIRED_HEADERS)]
    return (spark.createDataFrame(rows, RAW_SCHEMA),
            spark.createDataFrame(headers, "source_file string, sheet string, position int, "
                                           "header string"))


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("stream"))
    rows, headers = _inputs(spark)
    headers.write.parquet(f"{base}/headers")
    return base, rows, spark.read.parquet(f"{base}/headers")


def _drive(spark, base, rows, name, start):
    landing, root = f"{base}/{name}/landing", f"{base}/{name}/job"
    order = ["wb1.xlsx", "wb2.xlsx", "wb3.xlsx", "nohead.xlsx", "wb4.xlsx"]
    for i, wb in enumerate(order[:2]):
        rows.filter(rows.source_file == wb).write.parquet(f"{landing}/w{i}")
    start(f"{landing}/*", root).awaitTermination()
    for i, wb in enumerate(order[2:], start=2):
        rows.filter(rows.source_file == wb).write.parquet(f"{landing}/w{i}")
    start(f"{landing}/*", root).awaitTermination()
    return root


def test_stream_ingest_equals_batch_ingest(spark, landed):
    base, rows, headers = landed
    root = _drive(spark, base, rows, "ingest", lambda landing, root: streams.start_sales_ingest(
        spark, landing, f"{base}/headers", root, max_files_per_trigger=1))
    batch = load_sales(rows, headers)
    assert not compare_rows(streams.read_sales_ingest(spark, root).collect(),
                            batch.typed.collect(), rel=0.0)
    assert not compare_rows(streams.read_sales_ingest_quarantine(spark, root).collect(),
                            batch.quarantine.collect(), rel=0.0)
    # Output of a batch the checkpoint never committed stays invisible.
    (batch.typed.limit(3).withColumn("month", batch.typed.period).write.partitionBy("month")
     .parquet(f"{root}/typed/batch=9999"))
    assert streams.read_sales_ingest(spark, root).count() == batch.typed.count()


def test_stream_monthly_totals_equal_batch(spark, landed):
    base, rows, headers = landed
    root = _drive(spark, base, rows, "monthly", lambda landing, root: streams.start_monthly_totals(
        spark, landing, f"{base}/headers", root, max_files_per_trigger=1))
    clean = reports.clean_sales(load_sales(rows, headers).typed)
    assert not compare_rows(streams.read_monthly_totals(spark, root).collect(),
                            reports.business_monthly_trend(clean).collect(), rel=0.0)


def test_stream_scorecard_equals_batch(spark, landed):
    base, rows, headers = landed
    margins = spark.createDataFrame([("1", "A", 25.35, 20.0), ("2", "A", 30.0, 20.0)],
                                    "brand_id string, brand string, margin_actual double, "
                                    "margin_budget double")
    margins.write.parquet(f"{base}/margin_brand")
    root = _drive(spark, base, rows, "card", lambda landing, root: streams.start_brand_scorecard(
        spark, landing, f"{base}/headers", f"{base}/margin_brand", root,
        max_files_per_trigger=2))
    clean = reports.clean_sales(load_sales(rows, headers).typed)
    want = reports.brand_scorecard(clean, margins).collect()
    got = streams.read_brand_scorecard(spark, root).collect()
    assert not compare_rows(got, want, rel=1e-12)


def test_stream_quality_and_late_rows_equal_batch(spark, landed):
    base, rows, headers = landed
    root = _drive(spark, base, rows, "quality", lambda landing, root: streams.start_file_quality(
        spark, landing, f"{base}/headers", root, max_files_per_trigger=1))
    assert not compare_rows(streams.read_file_quality(spark, root).collect(),
                            quality.sales_quality_report(rows, headers).collect(), rel=0.0)
    root = _drive(spark, base, rows, "late", lambda landing, root: streams.start_late_rows(
        spark, landing, f"{base}/headers", root, max_files_per_trigger=1))
    want = quality.late_rows_report(load_sales(rows, headers).typed).collect()
    assert want, "the input has late rows"
    assert not compare_rows(streams.read_late_rows(spark, root).collect(), want, rel=0.0)


def test_replayed_state_batch_is_idempotent(spark, tmp_path):
    partial = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")

    def merge(df):
        return df.groupBy("k").sum("v").withColumnRenamed("sum(v)", "v")

    folder = str(tmp_path / "state")
    merge_state(spark, folder, 0, partial, merge)
    first = sorted(merge_state(spark, folder, 1, partial, merge).collect())
    replay = sorted(merge_state(spark, folder, 1, partial, merge).collect())
    assert first == replay == [("a", 2), ("b", 4)]


def test_incremental_ingest_exactly_once_across_a_stopped_run(spark, landed, tmp_path):
    _base, rows, headers = landed
    table = str(tmp_path / "sales")
    first = rows.filter(rows.source_file.isin("wb1.xlsx", "wb2.xlsx"))
    incremental.ingest_new_workbooks(spark, first, headers, table)
    # What a run that stopped before committing leaves behind: data, no commit.
    stopped = load_sales(rows.filter(rows.source_file == "wb3.xlsx"), headers).typed
    (stopped.withColumn("month", stopped.period).write.partitionBy("month")
     .parquet(f"{table}/data/run=stopped"))
    assert incremental.read_ingested(spark, table).count() == first.count()
    # The next runs see every row again, committed workbooks included.
    incremental.ingest_new_workbooks(spark, rows, headers, table)
    incremental.ingest_new_workbooks(spark, rows, headers, table)
    want = load_sales(rows, headers).typed.collect()
    assert not compare_rows(incremental.read_ingested(spark, table).collect(), want, rel=0.0)


def test_quality_state_has_few_files_for_many_workbooks(spark, landed, tmp_path):
    _base, rows, headers = landed
    many = rows.crossJoin(spark.range(60)).withColumn("source_file", F.concat("source_file", F.col("id").cast("string"))).drop("id")
    many.write.parquet(f"{tmp_path}/landing/w0")
    headers.write.parquet(f"{tmp_path}/headers")
    for name, start in (("quality", streams.start_file_quality), ("late", streams.start_late_rows)):
        start(spark, f"{tmp_path}/landing/*", f"{tmp_path}/headers", f"{tmp_path}/{name}").awaitTermination()
        assert len(list((tmp_path / name / "state").rglob("*.parquet"))) <= 8
    assert streams.read_file_quality(spark, f"{tmp_path}/quality").count() == 300


def test_rows_that_differ_only_in_where_they_are_null_are_no_repeats(spark, landed):
    _base, rows, headers = landed
    row = rows.limit(1)
    moved = row.withColumns({"plu": F.lit("7701"), "ean": F.lit(None).cast("string")})
    both = row.withColumns({"ean": F.lit("7701"), "plu": F.lit(None).cast("string")}).unionByName(moved)
    assert [r.repeated_rows for r in quality.sales_quality_report(both, headers).collect()] == [0]
    assert [r.repeated_rows for r in quality.sales_quality_report(both.unionByName(moved), headers).collect()] == [1]
