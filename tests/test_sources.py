"""Header validation, period parsing, code normalisation and margin sheets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfscope.config import REQUIRED_HEADERS
from shelfscope.functions.dates import parse_period
from shelfscope.sources.headers import validate_headers
from shelfscope.sources.margins import type_margin_sheet
from shelfscope.sources.sales import (
    BAD_PERIOD,
    MISSING_HEADER,
    load_sales,
    read_typed_sales,
    require_columns,
    write_sales,
)

RAW_SCHEMA = ("source_file string, period string, product_id string, product_name string, "
              "ean string, plu string, business string, category string, subcategory string, "
              "brand string, amount double, units double, received_at timestamp_ntz")
ARRIVED = dt.datetime(2024, 6, 2, 5, 43, 34)


def headers_df(spark, files):
    rows = [(f, "Ventas", i + 1, h) for f, hs in files.items() for i, h in enumerate(hs)]
    return spark.createDataFrame(rows, "source_file string, sheet string, position int, header string")


def raw_row(source_file, period, product_id="10000001", ean="7701234567890", amount=10.0):
    return (source_file, period, product_id, "Name", ean, None, "Coffee", "Cat", "Sub",
            "Brand", amount, 1.0, ARRIVED)


def test_header_validation_is_order_and_padding_insensitive(spark):
    padded = [f"  {h} " for h in reversed(REQUIRED_HEADERS)] + ["Region", "Cadena"]
    lacking = [h for h in REQUIRED_HEADERS if h != "Marca"] + ["marca"]
    rows = {r.source_file: r for r in validate_headers(headers_df(spark, {
        "plain.xlsx": REQUIRED_HEADERS, "padded.xlsx": padded, "lacking.xlsx": lacking,
    })).collect()}
    assert rows["plain.xlsx"].accepted and rows["plain.xlsx"].missing == []
    assert rows["plain.xlsx"].extra == []
    assert rows["padded.xlsx"].accepted and rows["padded.xlsx"].extra == ["Region", "Cadena"]
    assert not rows["lacking.xlsx"].accepted
    assert rows["lacking.xlsx"].missing == ["Marca"] and rows["lacking.xlsx"].extra == ["marca"]


@pytest.mark.parametrize("text, expected", [
    ("2024-05-01", dt.date(2024, 5, 1)),
    ("  2024-05-01 ", dt.date(2024, 5, 1)),
    ("2024-05-01 00:00:00", dt.date(2024, 5, 1)),
    ("45413", dt.date(2024, 5, 1)),
    ("2024-13-01", None), ("2024-02-30", None), ("#N/A", None), ("n/d", None),
    ("Total", None), ("", None), (None, None), ("45413.5", None), ("-5", None),
    ("2024-5-01", None), ("99999999", None),
])
def test_parse_period(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_period(F.col("t"))).collect()[0][0] == expected


def test_load_routes_rows_and_normalises_codes(spark):
    headers = headers_df(spark, {"ok.xlsx": REQUIRED_HEADERS,
                                 "bad.xlsx": REQUIRED_HEADERS[:-1]})
    rows = spark.createDataFrame([
        raw_row("ok.xlsx", "2024-05-01", product_id="1062365.0", ean="7.70950E+12"),
        raw_row("ok.xlsx", "2024-05-01", product_id="00123"),
        raw_row("ok.xlsx", "2024-05-01", product_id="00123"),
        raw_row("ok.xlsx", "Total"),
        raw_row("ok.xlsx", "45413", amount=float("nan")),
        raw_row("bad.xlsx", "2024-05-01"),
        raw_row("nohead.xlsx", "2024-05-01"),
    ], RAW_SCHEMA)
    load = load_sales(rows, headers)
    typed = load.typed.collect()
    assert len(typed) == 4
    assert sorted(r.product_id for r in typed) == ["00123", "00123", "10000001", "1062365"]
    assert {r.ean for r in typed} == {"7.70950E+12", "7701234567890"}
    assert [r.amount for r in typed if r.product_id == "10000001"] == [None]
    reasons = sorted((r.source_file, r.reason) for r in load.quarantine.collect())
    assert reasons == [("bad.xlsx", MISSING_HEADER), ("nohead.xlsx", MISSING_HEADER),
                       ("ok.xlsx", BAD_PERIOD)]
    assert load.typed.columns[:3] == ["source_file", "period", "ean"]


def test_missing_column_fails_naming_it(spark):
    rows = spark.createDataFrame([raw_row("ok.xlsx", "2024-05-01")], RAW_SCHEMA).drop("brand")
    with pytest.raises(ValueError, match="brand"):
        require_columns(rows, ["brand"], "sales sheet")
    with pytest.raises(ValueError, match="brand"):
        load_sales(rows, headers_df(spark, {"ok.xlsx": REQUIRED_HEADERS}))


def test_unreadable_measure_fails_naming_the_column(spark):
    schema = RAW_SCHEMA.replace("amount double", "amount string")
    row = list(raw_row("ok.xlsx", "2024-05-01"))
    row[10] = "12,5 pesos"
    rows = spark.createDataFrame([tuple(row)], schema)
    load = load_sales(rows, headers_df(spark, {"ok.xlsx": REQUIRED_HEADERS}))
    with pytest.raises(Exception, match="amount"):
        load.typed.collect()


def test_margin_sheet_must_be_four_columns(spark):
    sheet = spark.createDataFrame([("1", "A", 1.0, 2.0, "x")], "a string, b string, c double, "
                                                              "d double, e string")
    with pytest.raises(ValueError, match="margen_marca"):
        type_margin_sheet(sheet, "margen_marca", ["brand_id", "brand", "margin_actual",
                                                  "margin_budget"])
    ok = spark.createDataFrame([("1", None, float("nan"), 2.0)],
                               "a string, b string, c double, d double")
    r = type_margin_sheet(ok, "margen_marca", ["brand_id", "brand", "margin_actual",
                                               "margin_budget"]).collect()[0]
    assert r.brand is None and r.margin_actual is None and r.margin_budget == 2.0


def test_typed_sales_are_written_by_month_and_read_back(spark, tmp_path):
    import os

    headers = headers_df(spark, {"ok.xlsx": REQUIRED_HEADERS})
    rows = spark.createDataFrame([raw_row("ok.xlsx", "2024-05-01"), raw_row("ok.xlsx", "45444"),
                                  raw_row("ok.xlsx", "n/d")], RAW_SCHEMA)
    load = load_sales(rows, headers)
    write_sales(load, str(tmp_path / "typed"), str(tmp_path / "quarantine"))
    months = sorted(d for d in os.listdir(tmp_path / "typed") if d.startswith("month="))
    assert months == ["month=2024-05-01", "month=2024-06-01"]
    back = read_typed_sales(spark, str(tmp_path / "typed"))
    assert back.columns == load.typed.columns
    assert sorted(r.period for r in back.collect()) == [dt.date(2024, 5, 1), dt.date(2024, 6, 1)]
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()] == \
        [BAD_PERIOD]


def test_a_smaller_delivery_leaves_no_old_month(spark, tmp_path):
    headers = headers_df(spark, {"ok.xlsx": REQUIRED_HEADERS})
    paths = str(tmp_path / "typed"), str(tmp_path / "quarantine")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for periods in (["2024-05-01", "2024-06-01"], ["2024-06-01"], ["n/d"]):
            rows = spark.createDataFrame([raw_row("ok.xlsx", p) for p in periods], RAW_SCHEMA)
            write_sales(load_sales(rows, headers), *paths)
            left = sorted(str(r.period) for r in read_typed_sales(spark, paths[0]).collect())
            assert left == [p for p in periods if p != "n/d"]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_changed_deliveries_fail_by_name(spark, tmp_path):
    from shelfscope.plans.jobs import run_margin_workbook_ingest, run_sales_workbook_ingest
    from shelfscope.sources.margins import load_margin_sheet

    folder = str(tmp_path)
    sheet = spark.createDataFrame([("1", "Carnes", 20.0, 21.0)], "a string, b string, c double, d double")
    sheet.write.parquet(f"{folder}/margin_business.parquet")
    assert load_margin_sheet(spark, folder, "business").count() == 1
    sheet.withColumn("e", sheet.a).write.mode("overwrite").parquet(f"{folder}/margin_business.parquet")
    with pytest.raises(ValueError, match="margen_sector must have 4 columns, found 5"):
        run_margin_workbook_ingest(spark, folder)

    headers_df(spark, {"ok.xlsx": REQUIRED_HEADERS}).write.parquet(f"{folder}/workbook_headers.parquet")
    rows = spark.createDataFrame([raw_row("ok.xlsx", "2024-05-01")], RAW_SCHEMA)
    rows.write.parquet(f"{folder}/sellout_rows.parquet")
    assert run_sales_workbook_ingest(spark, folder).count() == 1
    rows.drop("brand").write.mode("overwrite").parquet(f"{folder}/sellout_rows.parquet")
    with pytest.raises(ValueError, match="brand"):
        run_sales_workbook_ingest(spark, folder)


def test_half_visible_commits_never_double_rows(spark, tmp_path):
    from shelfscope.sources.incremental import ingest_new_workbooks, read_ingested

    table = str(tmp_path / "sales")
    headers = headers_df(spark, {n: REQUIRED_HEADERS for n in ("a.xlsx", "b.xlsx")})
    bad = spark.createDataFrame([raw_row("c.xlsx", "n/d")], RAW_SCHEMA)
    assert read_ingested(spark, table).count() == 0
    ingest_new_workbooks(spark, bad, headers, table)
    assert read_ingested(spark, table).count() == 0
    rows = spark.createDataFrame([raw_row("a.xlsx", "2024-05-01"), raw_row("b.xlsx", "2024-05-01")], RAW_SCHEMA)
    run = ingest_new_workbooks(spark, rows, headers, table)
    commits = spark.read.parquet(f"{table}/commits")
    half = commits.where("source_file != 'b.xlsx'").toPandas()
    spark.createDataFrame(half, commits.schema).write.mode("overwrite").parquet(f"{table}/commits")
    assert [r.source_file for r in read_ingested(spark, table).collect()] == ["a.xlsx"]
    assert ingest_new_workbooks(spark, rows, headers, table) != run
    assert sorted(r.source_file for r in read_ingested(spark, table).collect()) == ["a.xlsx", "b.xlsx"]


def test_new_workbooks_are_found_without_shuffling_the_sales(spark, tmp_path, monkeypatch):
    from shelfscope.sources import incremental

    plans = []

    def load(pending, headers):
        plans.append(pending._jdf.queryExecution().executedPlan().toString())
        return load_sales(pending, headers)

    monkeypatch.setattr(incremental, "load_sales", load)
    names = ["a.xlsx", "b.xlsx", "c.xlsx"]
    headers = headers_df(spark, {n: REQUIRED_HEADERS for n in names})
    spark.createDataFrame([raw_row(n, "2024-05-01") for n in names], RAW_SCHEMA).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    for seen in (rows.where("source_file = 'a.xlsx'"), rows, rows):
        incremental.ingest_new_workbooks(spark, seen, headers, str(tmp_path / "sales"))
    assert not any("SortMergeJoin" in plan for plan in plans)
    assert "GreaterThanOrEqual(source_file,b.xlsx)" in plans[1]
    assert sorted(r.source_file for r in incremental.read_ingested(spark, str(tmp_path / "sales")).collect()) == names
