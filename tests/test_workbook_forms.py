"""Workbooks that differ in form, and reports worked out by hand."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfscope.config import MARGIN_SHEETS, REQUIRED_HEADERS
from shelfscope.operators.joins import null_safe_join
from shelfscope.plans import quality, reports
from shelfscope.sources.margins import MarginTables
from shelfscope.sources.workbooks import (
    margin_tables,
    scan_workbooks,
    typed_workbook_margins,
    typed_workbook_sales,
)
from tests.xlsx_writer import STYLED, write_xlsx

ROW = [45413, 7701234567890, "P1", "Café", None, "Coffee", "Hot", "Beans", "A", 10.5, 2]


def test_sales_workbooks_of_every_form_load(spark, tmp_path):
    for folder in ("north", "south"):
        (tmp_path / folder).mkdir()
    write_xlsx(str(tmp_path / "north/sales.xlsx"), [("Ventas", [REQUIRED_HEADERS, ROW, ["Total"]])])
    write_xlsx(str(tmp_path / "south/sales.xlsx"), [("Ventas", [REQUIRED_HEADERS, [v or "x" for v in ROW]])], references=False)
    write_xlsx(str(tmp_path / "old.xlsx"), [("Ventas", [REQUIRED_HEADERS, [43951.5, *ROW[1:]]])], date1904=True)
    write_xlsx(str(tmp_path / "text.xlsx"), [("Ventas", [REQUIRED_HEADERS, [*ROW[:9], "n/a", 2], [*ROW[:9], "7.5", " "]])])
    write_xlsx(str(tmp_path / "short.xlsx"), [("Ventas", [REQUIRED_HEADERS[1:], ROW[1:]])])
    (tmp_path / "broken.xlsx").write_bytes(b"PK cut off")
    typed, rejected = typed_workbook_sales(scan_workbooks(spark, str(tmp_path)))
    assert {(r.path, r.row_number, r.period, r.ean, r.plu, r.amount) for r in typed.collect()} == {
        ("north/sales.xlsx", 2, dt.date(2024, 5, 1), "7701234567890", None, 10.5),
        ("south/sales.xlsx", 2, dt.date(2024, 5, 1), "7701234567890", "x", 10.5),
        ("old.xlsx", 2, dt.date(2024, 5, 1), "7701234567890", None, 10.5),
        ("text.xlsx", 3, dt.date(2024, 5, 1), "7701234567890", None, 7.5)}
    assert {(r.path, r.row_number, r.reason.split(":")[0]) for r in rejected.collect()} == {
        ("north/sales.xlsx", 3, "bad period"), ("text.xlsx", 2, "Ventas COP is no number"), ("short.xlsx", None, "missing header"), ("broken.xlsx", None, "unreadable workbook")}


def _margin_workbook(path, margin="25.3", width=4, left_out=None):
    sheets = [(sheet, [["a", "b", "c", "d", "e"][:width], ["1", "Coffee", margin, 20, 1][:width]])
              for sheet, *_ in MARGIN_SHEETS if sheet != left_out]
    write_xlsx(path, [("Notas", [["-"]]), *sheets])


def test_margin_workbooks_load_or_fail_by_name(spark, tmp_path):
    _margin_workbook(str(tmp_path / "margin.xlsx"))
    rows = typed_workbook_margins(scan_workbooks(spark, str(tmp_path))).collect()
    assert sorted((r.level, r.row_number, r.code, r.margin_actual) for r in rows) == [
        ("brand", 2, "1", 25.3), ("business", 2, "1", 25.3), ("product", 2, "1", 25.3)]
    for fault, message in (({"margin": "n/a"}, "margen_.* no number: n/a"), ({"width": 5}, "four columns wide"),
                           ({"left_out": "margen_marca"}, "missing sheet margen_marca")):
        _margin_workbook(str(tmp_path / "margin.xlsx"), **fault)
        with pytest.raises(Exception, match=message):
            typed_workbook_margins(scan_workbooks(spark, str(tmp_path))).collect()
    _margin_workbook(str(tmp_path / "margin.xlsx"), margin="n/a")
    with pytest.raises(Exception, match="no number: n/a"):
        margin_tables(scan_workbooks(spark, str(tmp_path))).brand.collect()


@pytest.mark.parametrize("header, data, valid", [([STYLED], [STYLED], True), (["e"], [], False), ([], [1], False), ([None, STYLED], [None, 1], False)])
def test_margin_sheets_are_as_wide_as_their_filled_cells(spark, tmp_path, header, data, valid):
    rows = [["a", "b", "c", "d", *header], ["1", "Coffee", 20, 21, *data], [STYLED] * 6]
    write_xlsx(str(tmp_path / "margin.xlsx"), [(sheet, rows) for sheet, *_ in MARGIN_SHEETS])
    scanned = scan_workbooks(spark, str(tmp_path))
    if valid:
        assert [r.margin_budget for r in typed_workbook_margins(scanned).collect()] == [21.0] * 3
        assert [r.margin_budget for r in margin_tables(scanned).brand.where("brand is not null").collect()] == [21.0]
        return
    with pytest.raises(Exception, match="not four columns wide: sheet"):
        typed_workbook_margins(scanned).collect()
    with pytest.raises(Exception, match="must have 4 columns"):
        margin_tables(scanned).brand.collect()


@pytest.fixture
def clean(spark):
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    return spark.createDataFrame([
        (may, "Tea", "A", "1", 30.0, 1.0), (may, "Coffee", "A", "2", 90.0, 2.0), (may, "Coffee", "B", None, -20.0, 3.0),
        (june, "Tea", "A", "1", 5.0, 1.0), (june, "Coffee", None, "3", -5.0, 4.0)],
        "period date, business string, brand string, product_id string, amount double, units double")


@pytest.fixture
def margins(spark):
    names = [names for *_, names in MARGIN_SHEETS]
    rows = [("1", "Tea", 10.0, 11.0), ("1", "Tea", 12.0, 11.0), ("9", "Milk", 5.0, None), (None, None, 1.0, 1.0)]
    return MarginTables(*[spark.createDataFrame(rows, ", ".join(
        f"{c} {'double' if c.startswith('margin') else 'string'}" for c in n)) for n in names])


def test_share_trend(clean):
    assert [(r.month.month, r.business, r.amount, r.sales_share) for r in reports.business_share_trend(clean).collect()] == [
        (5, "Coffee", 70.0, 0.7), (5, "Tea", 30.0, 0.3), (6, "Coffee", -5.0, None), (6, "Tea", 5.0, None)]


def test_custom_groups(clean):
    assert [tuple(r) for r in reports.custom_group_report(clean).collect()] == [
        ("Coffee", "B", -20.0, 3.0, 0, 1.0), ("Coffee", None, -5.0, 4.0, 1, 1.0), ("Tea", "A", 35.0, 1.0, 1, 0.0),
        ("Coffee", "A", 90.0, 2.0, 1, 0.0)]
    by_brand = reports.custom_group_report(clean, ["brand"], {"largest": ("amount", "max")}, ["brand"])
    assert [tuple(r) for r in by_brand.collect()] == [("A", 90.0), ("B", -20.0), (None, -5.0)]


def test_functions_of_pandas_values_beside_usual_reductions(clean):
    @F.pandas_udf("double")
    def spread(amounts: pd.Series) -> float:
        return amounts.max() - amounts.min()

    spec = {"spread": ("amount", spread), "total": ("amount", "sum"), "largest": ("amount", F.max), "units": ("units", spread)}
    found = reports.custom_group_report(clean, ["brand"], spec, ["brand"])
    assert found.columns == ["brand", *spec]
    assert [tuple(r) for r in found.collect()] == [("A", 85.0, 125.0, 90.0, 1.0), ("B", 0.0, -20.0, -20.0, 0.0), (None, 0.0, -5.0, -5.0, 0.0)]
    only = reports.custom_group_report(clean, ["business", "brand"], {"spread": ("amount", spread)}, ["business", "brand"])
    assert [r.spread for r in only.collect()] == [0.0, 0.0, 0.0, 25.0]


@pytest.mark.parametrize("how, expected", [
    ("inner", [(None, 1, 3)]), ("left", [("a", 2, None), (None, 1, 3)]), ("right", [("b", None, 4), (None, 1, 3)]),
    ("outer", [("a", 2, None), ("b", None, 4), (None, 1, 3)])])
def test_joined_groups_keep_their_keys(spark, how, expected):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "key string, x int")
    right = spark.createDataFrame([(None, 3), ("b", 4)], "key string, y int")
    assert sorted(map(tuple, null_safe_join(left, right, ["key"], how).collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("how, extra", [("inner", []), ("left", [("2", None), ("3", None), (None, None)]),
                                        ("right", [(None, "9"), (None, None)]),
                                        ("outer", [("2", None), ("3", None), (None, None), (None, "9"), (None, None)])])
def test_reconciliation(clean, margins, how, extra):
    found = reports.sales_margin_reconciliation(clean, margins.product, how).collect()
    assert sorted(((r[0], r[3]) for r in found), key=str) == sorted([("1", "1"), ("1", "1"), *extra], key=str)


def test_unmatched_keys(clean, margins):
    found = [tuple(r) for r in quality.unmatched_margin_keys(clean, margins).collect()]
    assert found == [
        ("brand", "A", "sales_only", 125.0), ("brand", "B", "sales_only", -20.0), ("brand", "Milk", "margin_only", None),
        ("brand", "Tea", "margin_only", None), ("business", "Coffee", "sales_only", 65.0), ("business", "Milk", "margin_only", None),
        ("product", "2", "sales_only", 90.0), ("product", "3", "sales_only", -5.0), ("product", "9", "margin_only", None)]


def test_months_without_sales_are_filled(clean):
    found = [(r.brand, r.month.month, r.amount, r.filled) for r in reports.brand_month_gap_fill(clean).collect()]
    assert found == [("A", 5, 120.0, False), ("A", 6, 5.0, False), ("B", 5, -20.0, False), ("B", 6, 0.0, True),
                     (None, 5, 0.0, True), (None, 6, -5.0, False)]
