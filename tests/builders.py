"""Small typed-sales and margin tables built inside tests."""

import datetime as dt

from pyspark.sql import types as T

TYPED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("ean", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("plu", T.StringType()),
    T.StructField("business", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("units", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

MARGIN_BRAND_SCHEMA = "brand_id string, brand string, margin_actual double, margin_budget double"


def typed_sales(spark, rows):
    """rows: dicts with any of the typed columns; the rest default."""
    defaults = {
        "source_file": "sellout_test.xlsx", "period": None, "ean": None,
        "product_id": "P1", "product_name": "Product", "plu": None,
        "business": "Coffee", "category": "Cat", "subcategory": "Sub", "brand": "A",
        "amount": 0.0, "units": 1.0, "received_at": dt.datetime(2025, 6, 1),
    }
    data = []
    for r in rows:
        full = {**defaults, **r}
        data.append(tuple(full[f.name] for f in TYPED_SCHEMA.fields))
    return spark.createDataFrame(data, TYPED_SCHEMA)


def month(text):
    y, m = text.split("-")
    return dt.date(int(y), int(m), 1)


# Brand, business, then one value per month; None means no row.
GOLDEN_MONTHS = ["2024-05", "2024-11", "2024-12", "2025-01", "2025-02", "2025-03",
                 "2025-04", "2025-05"]
GOLDEN_GRID = [
    ("A", "Coffee", [80, 10, 20, 30, 40, 50, 60, 120]),
    ("B", "Coffee", [None, None, None, 100, None, 200, None, 300]),
    ("C", "Pasta", [None, None, None, None, None, 40, 50, None]),
    ("D", "Pasta", [None, None, None, None, None, None, 0, 25]),
    ("E", "Snacks", [None, None, None, None, None, None, -50, 50]),
    ("F", "Tea", [None, None, None, None, None, None, None, 125]),
]


def golden_rows(skip=()):
    rows = []
    for brand, business, values in GOLDEN_GRID:
        for m, v in zip(GOLDEN_MONTHS, values):
            if v is not None and (brand, m) not in skip:
                rows.append({"brand": brand, "business": business, "period": month(m),
                             "amount": float(v), "product_id": f"{brand}-1"})
    return rows
