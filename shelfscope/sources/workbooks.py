"""Reading a folder of `.xlsx` workbooks on the executors.

Spark has no spreadsheet source, and a workbook (a zip archive of XML parts)
cannot be split, so the scan reads whole files with the ``binaryFile`` source
and decodes each one inside ``mapInArrow``; parallelism comes from the number
of files. The decoder emits one record per sheet row: the workbook, its
arrival time (the file's modification time), the sheet's position and name,
the 1-based row number and the cell texts by column position. Cells are read
as stored: shared and inline strings, cached formula results, and numbers as
written (date cells keep their day number, which the period parser reads).

From the scanned rows, :func:`sales_tables` builds the two tables the rest of
the package starts from (sheet rows by header name, and the header rows), and
:func:`margin_tables` reads the three margin sheets by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfscope.config import MARGIN_SHEETS, MEASURES, SALES_HEADERS
from shelfscope.functions.dates import parse_period
from shelfscope.functions.text import strip_numeric_suffix
from shelfscope.sources.margins import MarginTables

#: Days from 1899-12-30, where spreadsheets count from, to 1904-01-01, where some do.
DAYS_TO_1904 = 1462

SHEET_ROW_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("received_at", TimestampNTZType()),
    StructField("sheet_index", IntegerType()),
    StructField("sheet", StringType()),
    StructField("row_number", IntegerType()),
    StructField("cells", ArrayType(StringType())),
    StructField("numeric", ArrayType(BooleanType())),
    StructField("date1904", BooleanType()),
    StructField("error", StringType()),
])


def _decoder(sheets: list[str] | None, first_sheet_only: bool):
    """Build the batch decoding function.

    The function is defined here, self-contained, so that it travels to the
    Python workers by value.
    """

    def decode(batches):
        import decimal
        import io
        import posixpath
        import re
        import zipfile
        import zlib
        from xml.etree import ElementTree

        import pyarrow as pa

        main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
        rel_ns = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
        pkg_rel = "{http://schemas.openxmlformats.org/package/2006/relationships}"
        cell_ref = re.compile(r"([A-Z]+)(\d+)")
        schema = pa.schema([
            ("source_file", pa.string()), ("received_at", pa.timestamp("us")),
            ("sheet_index", pa.int32()), ("sheet", pa.string()),
            ("row_number", pa.int32()), ("cells", pa.list_(pa.string())),
            ("numeric", pa.list_(pa.bool_())), ("date1904", pa.bool_()), ("error", pa.string()),
        ])
        fields = schema.names

        def column_index(letters):
            n = 0
            for ch in letters:
                n = n * 26 + ord(ch) - 64
            return n

        def text_of(node):
            # Plain text, or runs of formatted text; phonetic hints are neither.
            runs = [node, *node.findall(f"{main}r")]
            return "".join(t.text or "" for run in runs for t in run.findall(f"{main}t"))

        def number_text(v):
            # Whole numbers stored as 1062365.0 or 7.7E12 read as plain digits.
            if v.lstrip("-").isdigit():
                return v
            number = decimal.Decimal(v)
            return format(number.to_integral_value(), "f") if number == number.to_integral_value() else v

        def cell_value(c, shared):
            kind = c.get("t", "n")
            v = c.find(f"{main}v")
            if kind == "inlineStr":
                return "".join(text_of(part) for part in c.findall(f"{main}is"))
            if v is None or v.text is None:
                return None
            if kind == "s":
                return shared[int(v.text)]
            if kind == "e":
                return None
            if kind in ("str", "d"):
                return v.text
            if kind == "b":
                return "TRUE" if v.text == "1" else "FALSE"
            return number_text(v.text)

        def workbook_rows(content):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                names = set(zf.namelist())
                shared = []
                if "xl/sharedStrings.xml" in names:
                    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
                    shared = [text_of(si) for si in root.iter(f"{main}si")]
                rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
                targets = {r.get("Id"): r.get("Target")
                           for r in rels.iter(f"{pkg_rel}Relationship")}
                book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
                settings = book.find(f"{main}workbookPr")
                date1904 = settings is not None and settings.get("date1904") in ("1", "true")
                for index, sheet in enumerate(book.iter(f"{main}sheet")):
                    if first_sheet_only and index > 0:
                        break
                    title = sheet.get("name")
                    if sheets is not None and title not in sheets:
                        continue
                    target = targets[sheet.get(f"{rel_ns}id")]
                    part = (target.lstrip("/") if target.startswith("/")
                            else posixpath.normpath(posixpath.join("xl", target)))
                    number = 0
                    with zf.open(part) as stream:
                        for _, row in ElementTree.iterparse(stream):
                            if row.tag != f"{main}row":
                                continue
                            # Rows and cells without a reference follow the one before.
                            number = int(row.get("r", number + 1))
                            cells, col = {}, 0
                            for c in row.iter(f"{main}c"):
                                match = cell_ref.match(c.get("r", ""))
                                col = column_index(match.group(1)) if match else col + 1
                                cells[col] = cell_value(c, shared), c.get("t", "n") == "n"
                            places = [cells.get(i, (None, False)) for i in range(1, max(cells, default=0) + 1)]
                            yield (index, title, number, [value for value, _ in places],
                                   [is_number for _, is_number in places], date1904, None)
                            row.clear()

        def readable_rows(content):
            # A workbook that breaks off gives no rows but the reason.
            try:
                rows = list(workbook_rows(content))
            except (zipfile.BadZipFile, ElementTree.ParseError, KeyError, ValueError, IndexError,
                    zlib.error, EOFError, decimal.InvalidOperation) as exc:
                rows = [(None, None, None, None, None, None, f"unreadable workbook: {exc}")]
            return rows

        for batch in batches:
            out = {f: [] for f in fields}
            for source_file, arrived, content in zip(*(c.to_pylist() for c in batch.columns)):
                for values in readable_rows(content):
                    for f, value in zip(fields, (source_file, arrived, *values)):
                        out[f].append(value)
                    if len(out["source_file"]) >= 10000:
                        yield pa.RecordBatch.from_pydict(out, schema=schema)
                        out = {f: [] for f in fields}
            if out["source_file"]:
                yield pa.RecordBatch.from_pydict(out, schema=schema)

    return decode


def decode_workbooks(files: DataFrame, sheets: list[str] | None = None,
                     first_sheet_only: bool = False) -> DataFrame:
    """One record per sheet row of every workbook in a table of files.

    ``files`` has source_file, received_at and content (the bytes of the
    ``.xlsx`` file). ``sheets`` keeps only sheets with those names;
    ``first_sheet_only`` reads only each workbook's first sheet. Columns:
    source_file, received_at, sheet_index (0-based), sheet, row_number, cells,
    numeric (which cells hold numbers), date1904 (day numbers count from 1904)
    and error. A workbook that can't be read gives one record with only the
    error.
    """
    wanted = list(sheets) if sheets is not None else None
    return (files.select("source_file", F.col("received_at").cast("timestamp_ntz").alias("received_at"), "content")
            .mapInArrow(_decoder(wanted, first_sheet_only), SHEET_ROW_SCHEMA))


def scan_workbooks(spark: SparkSession, path: str, sheets: list[str] | None = None,
                   first_sheet_only: bool = False, pattern: str = "*.xlsx") -> DataFrame:
    """:func:`decode_workbooks` of every workbook under a folder.

    source_file is the path below the folder, so equal file names in two
    folders are two workbooks; received_at is the file's modification time.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toString() + "/"
    name = F.when(F.startswith("path", F.lit(root)), F.substring("path", len(root) + 1, 1 << 30)).otherwise(F.col("path"))
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path)
             .select(name.alias("source_file"), F.col("modificationTime").alias("received_at"), "content"))
    return decode_workbooks(files, sheets, first_sheet_only)


def header_rows(sheet_rows: DataFrame) -> DataFrame:
    """The header row (row 1) of each workbook: one row per column position."""
    return (sheet_rows.filter(F.col("row_number") == 1)
            .select("source_file", "sheet", F.posexplode("cells").alias("pos", "header"))
            .filter(F.col("header").isNotNull())
            .select("source_file", "sheet", (F.col("pos") + 1).cast("int").alias("position"),
                    "header"))


def _filled_width() -> Column:
    """Position of a row's last cell with a value; 0 in a blank row. Cells that are only formatted don't count."""
    places = F.transform("cells", lambda cell, at: F.when(F.trim(cell) != "", at + 1).otherwise(0))
    return F.coalesce(F.array_max(places), F.lit(0))


def _cell_for(header: str) -> Column:
    position = F.array_position(F.col("_headers"), F.lit(header))
    return F.when(position > 0, F.try_element_at(F.col("cells"), position.cast("int")))


def sales_tables(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sheet rows by header name, and header rows, from a sales workbook scan.

    Uses each workbook's first sheet. Headers are matched after trimming, case
    kept; a required header absent from a workbook gives a null column there
    (header validation then rejects its rows). Amounts and units stay text
    until typing, which fails naming the column when a value is not a number.
    Empty rows are skipped. The per-workbook header table is one row per
    workbook, joined back by workbook name.
    """
    rows = scanned.filter(F.col("sheet_index") == 0)
    headers = header_rows(rows)
    per_file = rows.filter(F.col("row_number") == 1).select(
        "source_file", F.transform("cells", lambda h: F.trim(h)).alias("_headers"))
    data = (rows.filter((F.col("row_number") > 1)
                        & F.exists("cells", lambda c: c.isNotNull()))
            .join(per_file, "source_file", "left"))
    sheet_rows = data.select(
        "source_file",
        *[_cell_for(header).alias(name) for header, name in SALES_HEADERS],
        "received_at",
    )
    return sheet_rows, headers


def _margin(position: int) -> Column:
    """The margin in a cell; text that is no number fails naming workbook and sheet."""
    text = F.trim(F.try_element_at("cells", F.lit(position)))
    number = text.try_cast("double")
    return F.when(text.isNotNull() & number.isNull(), F.raise_error(F.concat_ws(
        " ", F.lit("workbook"), "source_file", F.lit("sheet"), "sheet", F.lit("row"), "row_number",
        F.lit("has a margin that is no number:"), text))).otherwise(number).cast("double")


def margin_tables(scanned: DataFrame) -> MarginTables:
    """The three margin sheets read by position from a margin workbook scan.

    A sheet that is absent, or whose cells with values are not exactly four
    columns wide, fails the job with an error naming the sheet. The check is a
    one-row table unioned into each sheet's rows, so it runs even when the
    sheet yields no rows.
    """
    tables = []
    for sheet_name, _table, _level, names in MARGIN_SHEETS:
        code, name, actual, budget = names
        sheet = scanned.filter(F.col("sheet") == sheet_name)
        check = (sheet.agg(F.count(F.lit(1)).alias("n"), F.max(_filled_width()).alias("w"))
                 .select(F.when(F.col("n") == 0,
                                F.raise_error(F.lit(f"margin sheet {sheet_name} is missing")))
                         .when(F.col("w") != 4,
                               F.raise_error(F.lit(f"margin sheet {sheet_name} must have "
                                                   "4 columns")))
                         .cast("string").alias(code))
                 .filter(F.col(code).isNotNull())
                 .select(code, *[F.lit(None).cast(t).alias(c) for c, t in
                                 ((name, "string"), (actual, "double"), (budget, "double"))]))
        body = sheet.filter(F.col("row_number") > 1).select(
            F.try_element_at("cells", F.lit(1)).alias(code),
            F.try_element_at("cells", F.lit(2)).alias(name),
            _margin(3).alias(actual),
            _margin(4).alias(budget),
        )
        tables.append(body.unionByName(check))
    return MarginTables(*tables)


def typed_workbook_sales(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed sales rows and rejected rows of scanned sales workbooks.

    Uses each workbook's first sheet. Every row is named by ``path`` (its
    workbook) and ``row_number``. A workbook that can't be read or lacks a
    required header is rejected whole, with one row that says why; rows without
    a valid period, or with text for an amount or units, are rejected one by
    one. Empty rows are skipped. Both tables read ``scanned``: write it first if
    decoding is costly.
    """
    rows = scanned.filter((F.col("sheet_index") == 0) | F.col("error").isNotNull())
    heads = rows.filter((F.col("row_number") == 1) | F.col("error").isNotNull()).select(
        "source_file", "error", F.transform(F.coalesce("cells", F.array().cast("array<string>")), lambda h: F.trim(h)).alias("_headers"))
    missing = F.filter(F.array(*[F.lit(h) for h, _ in SALES_HEADERS]),
                       lambda h: ~F.coalesce(F.array_contains(F.array_compact("_headers"), h), F.lit(False)))
    reason = F.when(F.col("error").isNotNull(), F.col("error")).when(
        F.size(missing) > 0, F.concat(F.lit("missing header: "), F.array_join(missing, ", ")))
    heads = heads.withColumn("reason", reason)
    found = (rows.filter((F.col("row_number") > 1) & F.exists("cells", lambda c: c.isNotNull())).drop("error")
             .join(heads.filter(F.col("reason").isNull()).select("source_file", "_headers"), "source_file"))
    position = F.array_position("_headers", SALES_HEADERS[0][0]).cast("int")
    days = F.floor(_cell_for(SALES_HEADERS[0][0]).try_cast("double")) + F.when(F.col("date1904"), DAYS_TO_1904).otherwise(0)
    period = F.when(F.try_element_at("numeric", position), days.cast("string")).otherwise(_cell_for(SALES_HEADERS[0][0]))
    columns = [parse_period(period).alias("period")]
    fault = F.when(columns[0].isNull(), "bad period")
    for header, name in SALES_HEADERS[1:]:
        cell = _cell_for(header)
        if name in MEASURES:
            fault = fault.when((F.trim(cell) != "") & cell.try_cast("double").isNull(), F.concat(F.lit(f"{header} is no number: "), cell))
        columns.append((cell.try_cast("double") if name in MEASURES
                        else strip_numeric_suffix(cell) if name in ("ean", "product_id") else cell).alias(name))
    typed = found.select(F.col("source_file").alias("path"), F.col("row_number").cast("bigint").alias("row_number"),
                         *columns, "cells", fault.alias("reason"))
    rejected = heads.filter(F.col("reason").isNotNull()).select(
        F.col("source_file").alias("path"), F.lit(None).cast("bigint").alias("row_number"),
        F.lit(None).cast("array<string>").alias("cells"), "reason")
    bad_rows = typed.filter(F.col("reason").isNotNull()).select("path", "row_number", "cells", "reason")
    return typed.filter(F.col("reason").isNull()).drop("cells", "reason"), rejected.unionByName(bad_rows)


def typed_workbook_margins(scanned: DataFrame) -> DataFrame:
    """Rows of the three margin sheets of every scanned margin workbook.

    Sheets are found by name and read by position: code, name, actual and
    budget margin. Columns: path, level, row_number, code, name, margin_actual,
    margin_budget. A workbook that can't be read, lacks a sheet, has one that
    isn't four columns wide or a margin that is no number fails the job with
    an error that names it.
    """
    level = F.create_map(*[F.lit(x) for sheet, _, name, _ in MARGIN_SHEETS for x in (sheet, name)])
    names = F.array(*[F.lit(sheet) for sheet, *_ in MARGIN_SHEETS])
    sheets = (scanned.groupBy("source_file", "sheet").agg(F.max("error").alias("error"), F.max(_filled_width()).alias("width"))
              .groupBy("source_file").agg(F.max("error").alias("error"), F.collect_list(
                  F.when(F.col("sheet").isNotNull(), F.struct("sheet", "width"))).alias("found")))
    missing = F.array_except(names, F.transform("found", lambda s: s["sheet"]))
    wide = F.filter("found", lambda s: F.array_contains(names, s["sheet"]) & (s["width"] != 4))
    fault = (F.when(F.col("error").isNotNull(), F.col("error"))
             .when(F.size(missing) > 0, F.concat(F.lit("missing sheet "), F.array_join(missing, ", ")))
             .when(F.size(wide) > 0, F.concat(F.lit("not four columns wide: sheet "), F.array_join(F.transform(wide, lambda s: s["sheet"]), ", "))))
    checked = sheets.select("source_file", F.when(fault.isNotNull(), F.raise_error(F.concat_ws(
        " ", F.lit("margin workbook"), "source_file", fault))).otherwise(F.lit(True)).cast("boolean").alias("right"))
    rows = scanned.filter((F.col("row_number") > 1) & F.exists("cells", lambda c: c.isNotNull())
                          & F.array_contains(names, F.col("sheet")))
    # A full join, so that a workbook without rows is checked too.
    return (rows.join(checked, "source_file", "full").filter("right and row_number is not null")
            .select(F.col("source_file").alias("path"), level[F.col("sheet")].alias("level"),
                    F.col("row_number").cast("bigint").alias("row_number"),
                    F.try_element_at("cells", F.lit(1)).alias("code"), F.try_element_at("cells", F.lit(2)).alias("name"),
                    _margin(3).alias("margin_actual"), _margin(4).alias("margin_budget")))
