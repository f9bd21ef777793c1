"""Workbooks written to .xlsx and scanned back give the same typed tables."""

import math

import pyarrow.parquet as pq
import pytest

from shelfscope.config import MARGIN_SHEETS, SALES_HEADERS
from shelfscope.sources.margins import load_margin_tables
from shelfscope.sources.sales import load_sales
from shelfscope.sources.tables import sales_sheet_rows, workbook_headers
from shelfscope.sources.workbooks import margin_tables, sales_tables, scan_workbooks
from tests.compare import compare_rows
from tests.xlsx_writer import write_xlsx

NAME_OF = dict(SALES_HEADERS)


def _cell(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    return value


def _period_cell(text):
    # Spreadsheet day numbers are numeric cells; dates as text stay text.
    if text is not None and text.isdigit():
        return int(text)
    return text


@pytest.fixture(scope="module")
def delivered(data_root, tmp_path_factory):
    folder = f"{data_root}/sf0.001"
    out = tmp_path_factory.mktemp("workbooks")
    rows = pq.read_table(f"{folder}/sellout_rows.parquet").to_pylist()
    headers = pq.read_table(f"{folder}/workbook_headers.parquet").to_pylist()
    by_file = {}
    for h in headers:
        by_file.setdefault(h["source_file"], []).append(h)
    data = {}
    for r in rows:
        data.setdefault(r["source_file"], []).append(r)
    for source_file, cells in by_file.items():
        cells.sort(key=lambda h: h["position"])
        sheet = [[h["header"] for h in cells]]
        for r in data.get(source_file, []):
            line = []
            for h in cells:
                name = NAME_OF.get(h["header"].strip())
                if name is None:
                    line.append("extra")
                elif name == "period":
                    line.append(_period_cell(r["period"]))
                else:
                    line.append(_cell(r[name]))
            sheet.append(line)
        write_xlsx(str(out / source_file), [(cells[0]["sheet"], sheet)])
    margin_sheets = []
    for sheet_name, table, _level, names in MARGIN_SHEETS:
        body = [[_cell(r[c]) for c in names]
                for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist()]
        margin_sheets.append((sheet_name, [["codigo", "nombre", "real", "ppto"]] + body))
    (out / "margenes").mkdir()
    write_xlsx(str(out / "margenes" / "Margen.xlsx"), margin_sheets)
    return folder, str(out)


def test_sales_workbooks_round_trip(spark, delivered):
    folder, out = delivered
    scanned = scan_workbooks(spark, out, first_sheet_only=True, pattern="sellout_*.xlsx")
    sheet_rows, headers = sales_tables(scanned)
    want_headers = workbook_headers(spark, folder).collect()
    assert not compare_rows(headers.collect(), want_headers, rel=0.0)
    got = load_sales(sheet_rows, headers).typed.drop("received_at").collect()
    want = load_sales(sales_sheet_rows(spark, folder),
                      workbook_headers(spark, folder)).typed.drop("received_at").collect()
    assert not compare_rows(got, want, rel=0.0)


def test_margin_workbook_round_trip(spark, delivered):
    folder, out = delivered
    scanned = scan_workbooks(spark, f"{out}/margenes")
    got = margin_tables(scanned)
    want = load_margin_tables(spark, folder)
    for g, w in zip(got, want):
        assert g.columns == w.columns
        assert not compare_rows(g.collect(), w.collect(), rel=0.0)


def test_margin_workbook_errors_name_the_sheet(spark, tmp_path):
    # Made-up sheets: one margin sheet is five columns wide, another is absent.
    write_xlsx(str(tmp_path / "Margen.xlsx"), [
        ("margen_sector", [["a", "b", "c", "d"], ["N1", "Cafe", 20.5, 21]]),
        ("margen_marca", [["a", "b", "c", "d", "e"], ["M1", "X", 20.5, 21, "z"]]),
    ])
    tables = margin_tables(scan_workbooks(spark, str(tmp_path)))
    assert tables.business.count() == 1
    with pytest.raises(Exception, match="margen_marca"):
        tables.brand.collect()
    with pytest.raises(Exception, match="margen_material"):
        tables.product.collect()
