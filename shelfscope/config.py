"""Fixed vocabulary of the sales and margin workbooks.

These values must match the workbooks exactly, so they are stated here once,
as text, in the order the workbooks use them.
"""

# Required headers of the sales sheet, in their documented order, and the
# column name each one is loaded as.
SALES_HEADERS = [
    ("Mes", "period"),
    ("EAN", "ean"),
    ("Codigo SAP", "product_id"),
    ("Nombre Producto", "product_name"),
    ("PLU", "plu"),
    ("Negocio", "business"),
    ("Categoria", "category"),
    ("Sub Categoria", "subcategory"),
    ("Marca", "brand"),
    ("Ventas COP", "amount"),
    ("Ventas UN", "units"),
]

REQUIRED_HEADERS = [header for header, _ in SALES_HEADERS]

# The eleven sheet columns of a sales row, by their loaded names.
SHEET_COLUMNS = [name for _, name in SALES_HEADERS]

TEXT_COLUMNS = [
    "ean",
    "product_id",
    "product_name",
    "plu",
    "business",
    "category",
    "subcategory",
    "brand",
]

MEASURES = ["amount", "units"]

# Column order of the typed sales table.
TYPED_SALES_COLUMNS = ["source_file"] + SHEET_COLUMNS + ["received_at"]

# Cleaning rules: businesses that are not merchandise, key columns whose nulls
# drop the row, and measures whose nulls become zero.
EXCLUDED_VALUES = {"business": ["Otros Oper Cciales"]}
DROP_NULL_COLUMNS = ["business"]
ZERO_FILL_COLUMNS = ["amount", "units"]

# Sheets of the gross-margin workbook, with the table each one feeds, the level
# it describes and the names of its four positional columns.
MARGIN_SHEETS = [
    ("margen_sector", "margin_business", "business",
     ["business_id", "business", "margin_actual", "margin_budget"]),
    ("margen_marca", "margin_brand", "brand",
     ["brand_id", "brand", "margin_actual", "margin_budget"]),
    ("margen_material", "margin_product", "product",
     ["product_id", "product_name", "margin_actual", "margin_budget"]),
]

# Brands offered by default in the product drill-down.
DEFAULT_DRILLDOWN_BRANDS = ["Nuestra Alacena"]

# Spreadsheet day numbers count days after this date.
SPREADSHEET_EPOCH = "1899-12-30"
