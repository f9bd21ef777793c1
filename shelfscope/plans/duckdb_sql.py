"""The reports stated as DuckDB SQL over the delivered tables.

Each constant is an independent statement of what a job returns, used by the
tests to check the Spark jobs. The SQL expects views named after the
delivered tables: ``sellout_rows``, ``workbook_headers``, ``margin_business``,
``margin_brand`` and ``margin_product``. Sums use exact decimals, rounding is
half-even on decimals, and divisions are guarded so that a zero divisor gives
NULL, matching the jobs.
"""

from __future__ import annotations

from shelfscope.config import EXCLUDED_VALUES, REQUIRED_HEADERS

_REQUIRED = ", ".join(f"'{h}'" for h in REQUIRED_HEADERS)
_EXCLUDED = ", ".join(f"'{v}'" for v in EXCLUDED_VALUES["business"])

# Typed sales: accepted workbooks, parsed periods, codes without '.0', NaN as NULL.
TYPED_SALES_CTE = rf"""
verdicts AS (
    SELECT source_file,
           count(DISTINCT CASE WHEN trim(header) IN ({_REQUIRED}) THEN trim(header) END)
               = {len(REQUIRED_HEADERS)} AS accepted
    FROM workbook_headers GROUP BY source_file
),
raw_rows AS (
    SELECT *, regexp_replace(period, '^\s+|\s+$', '', 'g') AS p FROM sellout_rows
),
annotated AS (
    SELECT r.*,
           CASE
             WHEN regexp_full_match(p, '\d{{4}}-\d{{2}}-\d{{2}}')
               THEN CAST(try_strptime(p, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(p, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
               THEN CAST(try_strptime(p, '%Y-%m-%d %H:%M:%S') AS DATE)
             WHEN regexp_full_match(p, '\d{{1,7}}') AND TRY_CAST(p AS INTEGER) <= 2958465
               THEN CAST(DATE '1899-12-30' + TRY_CAST(p AS INTEGER) AS DATE)
           END AS parsed_period,
           coalesce(v.accepted, false) AS accepted
    FROM raw_rows r LEFT JOIN verdicts v USING (source_file)
),
typed AS (
    SELECT source_file,
           parsed_period AS period,
           regexp_replace(ean, '(\d)\.0$', '\1') AS ean,
           regexp_replace(product_id, '(\d)\.0$', '\1') AS product_id,
           product_name, plu, business, category, subcategory, brand,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
           CASE WHEN isnan(units) THEN NULL ELSE units END AS units,
           received_at
    FROM annotated
    WHERE accepted AND parsed_period IS NOT NULL
)"""

CLEAN_SALES_CTE = TYPED_SALES_CTE + f""",
clean AS (
    SELECT source_file, period, ean, product_id, product_name, plu, business, category,
           subcategory, brand, coalesce(amount, 0) AS amount, coalesce(units, 0) AS units,
           received_at
    FROM typed
    WHERE business IS NOT NULL AND business NOT IN ({_EXCLUDED})
)"""

# The same cleaning after every blank text cell became '0' and blank measures 0.
CLEAN_SALES_AS_CODED_CTE = TYPED_SALES_CTE + f""",
filled AS (
    SELECT source_file, period,
           coalesce(ean, '0') AS ean, coalesce(product_id, '0') AS product_id,
           coalesce(product_name, '0') AS product_name, coalesce(plu, '0') AS plu,
           coalesce(business, '0') AS business, coalesce(category, '0') AS category,
           coalesce(subcategory, '0') AS subcategory, coalesce(brand, '0') AS brand,
           coalesce(amount, 0) AS amount, coalesce(units, 0) AS units, received_at
    FROM typed
),
clean AS (
    SELECT * FROM filled WHERE business IS NOT NULL AND business NOT IN ({_EXCLUDED})
)"""

_DEC = "DECIMAL(24, 6)"


def _ratio(points: str) -> str:
    """Margin points to a ratio rounded half-even to 3 decimals, exactly."""
    return f"CAST(round_even(CAST({points} AS DECIMAL(30, 10)), 1) AS DOUBLE) / 100"


def _points(points: str) -> str:
    return f"round_even({points} * 100, 0) / 100"


def _change(cur: str, base: str) -> str:
    return f"({cur} - {base}) / nullif({base}, 0)"


def _null_safe_on(left: str, right: str, keys: list[str]) -> str:
    return " AND ".join(f"{left}.{k} IS NOT DISTINCT FROM {right}.{k}" for k in keys)


_ANCHOR_CTES = f"""
totals AS (
    SELECT {{keys}}, period, CAST(date_trunc('month', period) AS DATE) AS month,
           sum(CAST(amount AS {_DEC})) AS a, sum(CAST(units AS {_DEC})) AS u
    FROM clean GROUP BY ALL
),
months AS (SELECT DISTINCT year(month) * 12 + month(month) - 1 AS idx FROM totals),
anchor AS (
    SELECT max(idx) AS t,
           (SELECT count(*) FROM months m2 WHERE m2.idx BETWEEN max(m.idx) - 4 AND max(m.idx) - 2) = 3
               AS qc,
           (SELECT count(*) FROM months m3 WHERE m3.idx BETWEEN max(m.idx) - 6 AND max(m.idx) - 1) = 6
               AS sc
    FROM months m
),
offsets AS (
    SELECT totals.*, anchor.t - (year(month) * 12 + month(month) - 1) AS k, anchor.qc, anchor.sc
    FROM totals, anchor
),
per_group AS (
    SELECT {{keys}},
           CAST(round_even(sum(a), 0) AS DOUBLE) AS total_amount,
           CAST(sum(u) AS DOUBLE) AS total_units,
           CAST(sum(a) AS DOUBLE) / count(*) AS avg_amount,
           CAST(sum(u) AS DOUBLE) / count(*) AS avg_units,
           CAST(sum(a) FILTER (WHERE k = 0) AS DOUBLE) AS latest,
           CAST(sum(a) FILTER (WHERE k = 1) AS DOUBLE) AS prev,
           CAST(sum(a) FILTER (WHERE k = 12) AS DOUBLE) AS yago,
           CASE WHEN bool_or(qc) THEN CAST(sum(a) FILTER (WHERE k BETWEEN 2 AND 4) AS DOUBLE)
                / nullif(count(DISTINCT k) FILTER (WHERE k BETWEEN 2 AND 4), 0) END AS qbase,
           CASE WHEN bool_or(sc) THEN CAST(sum(a) FILTER (WHERE k BETWEEN 1 AND 6) AS DOUBLE)
                / nullif(count(DISTINCT k) FILTER (WHERE k BETWEEN 1 AND 6), 0) END AS sbase
    FROM offsets GROUP BY {{keys}}
)"""


def variations_sql(keys: list[str]) -> str:
    k = ", ".join(keys)
    return ("WITH" + CLEAN_SALES_CTE + "," + _ANCHOR_CTES.format(keys=k) + f"""
SELECT {k}, latest AS latest_amount,
       {_change('latest', 'prev')} AS change_month,
       {_change('latest', 'qbase')} AS change_quarter,
       {_change('latest', 'sbase')} AS change_semester,
       {_change('latest', 'yago')} AS change_year
FROM per_group""")


def scorecard_sql(keys: list[str], margin_table: str | None = None,
                  margin_key: str | None = None, product_count: bool = True,
                  clean_cte: str = CLEAN_SALES_CTE) -> str:
    k = ", ".join(keys)
    cols = [f"p.{c}" for c in keys] + ["total_amount", "total_units", "avg_amount",
                                        "avg_units", "latest AS latest_amount"]
    joins = ""
    if margin_table:
        cols.append(f"{_ratio('m.margin_actual')} AS margin")
        joins += f"\nLEFT JOIN {margin_table} m ON p.{keys[0]} = m.{margin_key}"
    if product_count:
        cols.append("pc.product_count")
        joins += (f"\nLEFT JOIN (SELECT {k}, count(DISTINCT product_id) AS product_count "
                  f"FROM clean GROUP BY {k}) pc ON {_null_safe_on('p', 'pc', keys)}")
    cols += [
        "total_amount / nullif((SELECT g FROM grand), 0) AS sales_share",
        f"{_change('latest', 'yago')} AS change_year",
        f"{_change('latest', 'prev')} AS change_month",
        f"{_change('latest', 'qbase')} AS change_quarter",
        f"{_change('latest', 'sbase')} AS change_semester",
    ]
    return ("WITH" + clean_cte + "," + _ANCHOR_CTES.format(keys=k) + f""",
grand AS (SELECT CAST(round_even(coalesce(sum(CAST(amount AS {_DEC})), 0), 0) AS DOUBLE) AS g
          FROM clean)
SELECT {', '.join(cols)}
FROM per_group p{joins}""")


def statistics_sql(key: str, margin: bool, clean_cte: str = CLEAN_SALES_CTE) -> str:
    select_margin = f", {_points('m.margin_actual')} AS margin_points" if margin else ""
    join_margin = "\nLEFT JOIN margin_business m ON s.business = m.business" if margin else ""
    return ("WITH" + clean_cte + f""",
per_period AS (
    SELECT {key}, period, sum(CAST(amount AS {_DEC})) AS a FROM clean GROUP BY ALL
),
s AS (
    SELECT {key}, CAST(sum(a) AS DOUBLE) AS total, CAST(sum(a) AS DOUBLE) / count(*) AS mean,
           stddev_samp(CAST(a AS DOUBLE)) AS stddev, median(CAST(a AS DOUBLE)) AS median,
           min(CAST(a AS DOUBLE)) AS min, max(CAST(a AS DOUBLE)) AS max
    FROM per_period GROUP BY {key}
)
SELECT s.*{select_margin} FROM s{join_margin}""")


def share_sql(keys: list[str]) -> str:
    k = ", ".join(keys)
    return ("WITH" + CLEAN_SALES_CTE + f""",
grand AS (SELECT CAST(round_even(coalesce(sum(CAST(amount AS {_DEC})), 0), 0) AS DOUBLE) AS g
          FROM clean)
SELECT {k}, CAST(round_even(sum(CAST(amount AS {_DEC})), 0) AS DOUBLE) AS total_amount,
       CAST(round_even(sum(CAST(amount AS {_DEC})), 0) AS DOUBLE)
           / nullif((SELECT g FROM grand), 0) AS sales_share
FROM clean GROUP BY {k}""")


def _fences_cte(table: str) -> str:
    return f"""fences AS (
    SELECT quantile_cont(margin_actual, 0.25) AS q1, quantile_cont(margin_actual, 0.75) AS q3
    FROM {table} WHERE margin_actual IS NOT NULL AND NOT isnan(margin_actual)
),
kept AS (
    SELECT t.* FROM {table} t, fences
    WHERE t.margin_actual BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
)"""


def fences_sql(table: str) -> str:
    return f"""
SELECT count(margin_actual) FILTER (WHERE NOT isnan(margin_actual)) AS n,
       quantile_cont(margin_actual, 0.25) FILTER (WHERE NOT isnan(margin_actual)) AS q1,
       quantile_cont(margin_actual, 0.75) FILTER (WHERE NOT isnan(margin_actual)) AS q3,
       q3 - q1 AS iqr,
       q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence
FROM {table}"""


def _drilldown_sql(brand_filter: str) -> str:
    return ("WITH" + TYPED_SALES_CTE + f""",
groups AS (
    SELECT product_id, product_name, plu, business, category, brand,
           CAST(sum(CAST(coalesce(amount, 0) AS {_DEC})) AS DOUBLE) / count(*) AS avg_amount,
           CAST(sum(CAST(coalesce(units, 0) AS {_DEC})) AS DOUBLE) / count(*) AS avg_units
    FROM typed {brand_filter}
    GROUP BY ALL
)
SELECT g.*, {_ratio('mp.margin_actual')} AS product_margin,
       {_ratio('mb.margin_actual')} AS brand_margin
FROM groups g
LEFT JOIN margin_product mp ON g.product_id = mp.product_id
LEFT JOIN margin_brand mb ON g.brand = mb.brand""")


SALES_WORKBOOK_INGEST_SQL = "WITH" + TYPED_SALES_CTE + "\nSELECT * FROM typed"

SALES_CLEANING_SQL = "WITH" + CLEAN_SALES_CTE + "\nSELECT * FROM clean"

SALES_HEADER_VALIDATION_SQL = f"""
WITH cells AS (
    SELECT source_file, sheet, position, trim(header) AS header FROM workbook_headers
),
required AS (SELECT unnest([{_REQUIRED}]) AS header, generate_subscripts([{_REQUIRED}], 1) AS pos),
files AS (SELECT source_file, min(sheet) AS sheet FROM cells GROUP BY source_file),
missing AS (
    SELECT f.source_file, list(r.header ORDER BY r.pos) AS missing
    FROM files f CROSS JOIN required r
    WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE c.source_file = f.source_file
                      AND c.header = r.header)
    GROUP BY f.source_file
),
extra AS (
    SELECT source_file, list(header ORDER BY position) AS extra FROM cells
    WHERE header NOT IN ({_REQUIRED}) GROUP BY source_file
)
SELECT f.source_file, f.sheet,
       coalesce(m.missing, CAST([] AS VARCHAR[])) AS missing,
       coalesce(e.extra, CAST([] AS VARCHAR[])) AS extra,
       m.missing IS NULL AS accepted
FROM files f LEFT JOIN missing m USING (source_file) LEFT JOIN extra e USING (source_file)"""

MARGIN_WORKBOOK_INGEST_SQL = """
SELECT 'business' AS level, business_id AS code, business AS name,
       CASE WHEN isnan(margin_actual) THEN NULL ELSE margin_actual END AS margin_actual,
       CASE WHEN isnan(margin_budget) THEN NULL ELSE margin_budget END AS margin_budget
FROM margin_business
UNION ALL
SELECT 'brand', brand_id, brand,
       CASE WHEN isnan(margin_actual) THEN NULL ELSE margin_actual END,
       CASE WHEN isnan(margin_budget) THEN NULL ELSE margin_budget END
FROM margin_brand
UNION ALL
SELECT 'product', product_id, product_name,
       CASE WHEN isnan(margin_actual) THEN NULL ELSE margin_actual END,
       CASE WHEN isnan(margin_budget) THEN NULL ELSE margin_budget END
FROM margin_product"""

MARGIN_VS_BUDGET_SQL = f"""
SELECT *, margin_actual - margin_budget AS gap_points FROM ({MARGIN_WORKBOOK_INGEST_SQL})"""

BUSINESS_MONTHLY_TREND_SQL = "WITH" + CLEAN_SALES_CTE + f"""
SELECT CAST(date_trunc('month', period) AS DATE) AS month, business,
       CAST(sum(CAST(amount AS {_DEC})) AS DOUBLE) AS amount
FROM clean GROUP BY ALL"""

HIERARCHY_MONTHLY_TREND_SQL = "WITH" + CLEAN_SALES_CTE + f"""
SELECT CAST(date_trunc('month', period) AS DATE) AS month, business, category, subcategory,
       CAST(sum(CAST(amount AS {_DEC})) AS DOUBLE) AS amount,
       CAST(sum(CAST(units AS {_DEC})) AS DOUBLE) AS units
FROM clean GROUP BY ALL"""

BUSINESS_MARGINS_SQL = f"""
SELECT business, {_points('margin_actual')} AS margin_points FROM margin_business"""

BUSINESS_SUMMARY_SQL = statistics_sql("business", margin=True)
BUSINESS_SUMMARY_AS_CODED_SQL = statistics_sql("business", margin=True,
                                               clean_cte=CLEAN_SALES_AS_CODED_CTE)
BRAND_STATISTICS_SQL = statistics_sql("brand", margin=False)

BRAND_AVERAGE_SALES_SQL = "WITH" + CLEAN_SALES_CTE + f""",
per_period AS (
    SELECT brand, period, sum(CAST(amount AS {_DEC})) AS a, sum(CAST(units AS {_DEC})) AS u
    FROM clean GROUP BY ALL
)
SELECT brand, CAST(sum(a) AS DOUBLE) / count(*) AS avg_amount,
       CAST(sum(u) AS DOUBLE) / count(*) AS avg_units
FROM per_period GROUP BY brand"""

BRAND_TOTALS_SQL = "WITH" + CLEAN_SALES_CTE + f"""
SELECT brand, CAST(sum(CAST(amount AS {_DEC})) AS DOUBLE) AS total_amount,
       CAST(sum(CAST(units AS {_DEC})) AS DOUBLE) AS total_units,
       count(DISTINCT product_id) AS product_count
FROM clean GROUP BY brand"""

BRAND_MONTHLY_SALES_SQL = "WITH" + CLEAN_SALES_CTE + f"""
SELECT brand, CAST(date_trunc('month', period) AS DATE) AS month,
       CAST(sum(CAST(amount AS {_DEC})) AS DOUBLE) AS amount,
       CAST(sum(CAST(units AS {_DEC})) AS DOUBLE) AS units,
       count(*) AS row_count
FROM clean GROUP BY ALL"""

BRAND_MONTH_GAP_FILL_SQL = "WITH" + CLEAN_SALES_CTE + f""",
monthly AS (
    SELECT brand, CAST(date_trunc('month', period) AS DATE) AS month,
           CAST(sum(CAST(amount AS {_DEC})) AS DOUBLE) AS amount,
           CAST(sum(CAST(units AS {_DEC})) AS DOUBLE) AS units
    FROM clean GROUP BY ALL
),
span AS (SELECT min(month) AS lo, max(month) AS hi FROM monthly),
grid AS (
    SELECT b.brand, CAST(m.month AS DATE) AS month
    FROM (SELECT DISTINCT brand FROM monthly) b,
         span, unnest(generate_series(span.lo, span.hi, INTERVAL 1 MONTH)) AS m(month)
)
SELECT g.brand, g.month, coalesce(m.amount, 0) AS amount, coalesce(m.units, 0) AS units,
       m.month IS NULL AS filled
FROM grid g LEFT JOIN monthly m
  ON g.brand IS NOT DISTINCT FROM m.brand AND g.month = m.month"""

BRAND_CUMULATIVE_SALES_SQL = "WITH" + CLEAN_SALES_CTE + f""",
monthly AS (
    SELECT brand, CAST(date_trunc('month', period) AS DATE) AS month,
           sum(CAST(amount AS {_DEC})) AS a, sum(CAST(units AS {_DEC})) AS u
    FROM clean GROUP BY ALL
)
SELECT brand, month, CAST(a AS DOUBLE) AS amount,
       CAST(sum(a) OVER (PARTITION BY brand ORDER BY month
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           AS cumulative_amount,
       CAST(sum(u) OVER (PARTITION BY brand ORDER BY month
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           AS cumulative_units
FROM monthly"""

BRAND_LIST_SQL = "WITH" + TYPED_SALES_CTE + """
SELECT DISTINCT brand FROM typed WHERE brand IS NOT NULL"""

SALES_GRAND_TOTAL_SQL = "WITH" + CLEAN_SALES_CTE + f"""
SELECT CAST(round_even(coalesce(sum(CAST(amount AS {_DEC})), 0), 0) AS DOUBLE) AS grand_total
FROM clean"""

VARIATION_ANCHOR_SQL = "WITH" + CLEAN_SALES_CTE + """,
months AS (SELECT DISTINCT year(period) * 12 + month(period) - 1 AS idx FROM clean),
t AS (SELECT max(idx) AS t, count(*) AS n FROM months)
SELECT CASE WHEN t.t IS NOT NULL THEN make_date(CAST(t.t // 12 AS INTEGER), CAST(t.t % 12 + 1 AS INTEGER), 1) END
           AS latest_month,
       CASE WHEN t.t IS NOT NULL THEN make_date(CAST((t.t - 1) // 12 AS INTEGER), CAST((t.t - 1) % 12 + 1 AS INTEGER), 1) END
           AS previous_month,
       CASE WHEN t.t IS NOT NULL THEN make_date(CAST((t.t - 12) // 12 AS INTEGER), CAST((t.t - 12) % 12 + 1 AS INTEGER), 1) END
           AS year_ago_month,
       CASE WHEN t.t IS NOT NULL THEN
           (SELECT count(*) FROM months WHERE idx BETWEEN t.t - 4 AND t.t - 2) = 3 END AS quarter_covered,
       CASE WHEN t.t IS NOT NULL THEN
           (SELECT count(*) FROM months WHERE idx BETWEEN t.t - 6 AND t.t - 1) = 6 END AS semester_covered,
       t.n AS months
FROM t"""

BRAND_PERIOD_VARIATIONS_SQL = variations_sql(["brand"])
BUSINESS_PERIOD_VARIATIONS_SQL = variations_sql(["business"])
CATEGORY_PERIOD_VARIATIONS_SQL = variations_sql(["business", "category"])
PRODUCT_PERIOD_VARIATIONS_SQL = variations_sql(["product_id"])
BUSINESS_BRAND_PERIOD_VARIATIONS_SQL = variations_sql(["business", "brand"])

BRAND_SCORECARD_SQL = scorecard_sql(["brand"], "margin_brand", "brand")
BRAND_SCORECARD_AS_CODED_SQL = scorecard_sql(["brand"], "margin_brand", "brand",
                                             clean_cte=CLEAN_SALES_AS_CODED_CTE)
BUSINESS_SCORECARD_SQL = scorecard_sql(["business"], "margin_business", "business")
CATEGORY_SCORECARD_SQL = scorecard_sql(["business", "category"])
PRODUCT_SCORECARD_SQL = scorecard_sql(["product_id"], "margin_product", "product_id",
                                      product_count=False)

BUSINESS_SALES_SHARE_SQL = share_sql(["business"])
CATEGORY_SALES_SHARE_SQL = share_sql(["business", "category"])
PRODUCT_SALES_SHARE_SQL = share_sql(["product_id"])

TOP_BRANDS_PER_BUSINESS_SQL = "WITH" + CLEAN_SALES_CTE + f""",
totals AS (
    SELECT business, brand, CAST(sum(CAST(amount AS {_DEC})) AS DOUBLE) AS total_amount
    FROM clean WHERE brand IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT business, CAST(row_number() OVER (PARTITION BY business
                                             ORDER BY total_amount DESC, brand) AS INTEGER)
               AS brand_rank,
           brand, total_amount
    FROM totals
)
SELECT * FROM ranked WHERE brand_rank <= 10"""

BRAND_MARGIN_FENCES_SQL = fences_sql("margin_brand")
PRODUCT_MARGIN_FENCES_SQL = fences_sql("margin_product")

BRAND_MARGINS_TYPICAL_SQL = "WITH " + _fences_cte("margin_brand") + """
SELECT brand, margin_actual AS margin_points FROM kept"""

MARGIN_OUTLIER_BRANDS_SQL = "WITH " + _fences_cte("margin_brand") + """
SELECT brand FROM margin_brand EXCEPT SELECT brand FROM kept"""

PRODUCT_MARGINS_TYPICAL_SQL = "WITH " + _fences_cte("margin_product") + """
SELECT product_id, product_name, margin_actual AS margin_points FROM kept"""

PRODUCT_MARGIN_OUTLIERS_SQL = "WITH " + _fences_cte("margin_product") + """
SELECT product_id FROM margin_product EXCEPT SELECT product_id FROM kept"""

PRODUCT_DRILLDOWN_SQL = _drilldown_sql("WHERE brand IN ('Nuestra Alacena')")
PRODUCT_DRILLDOWN_ALL_SQL = _drilldown_sql("")

UNMATCHED_MARGIN_KEYS_SQL = "WITH" + CLEAN_SALES_CTE + "," + ",\n".join(
    f"""s_{level} AS (
    SELECT {sales_key} AS key_value, CAST(sum(CAST(amount AS {_DEC})) AS DOUBLE) AS amount
    FROM clean WHERE {sales_key} IS NOT NULL GROUP BY 1
),
m_{level} AS (SELECT DISTINCT {margin_key} AS key_value FROM {table} WHERE {margin_key} IS NOT NULL)"""
    for level, sales_key, table, margin_key in [
        ("business", "business", "margin_business", "business"),
        ("brand", "brand", "margin_brand", "brand"),
        ("product", "product_id", "margin_product", "product_id"),
    ]) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{level}' AS level, key_value, 'sales_only' AS side, amount FROM s_{level}
    WHERE key_value NOT IN (SELECT key_value FROM m_{level})
UNION ALL
SELECT '{level}', key_value, 'margin_only', CAST(NULL AS DOUBLE) FROM m_{level}
    WHERE key_value NOT IN (SELECT key_value FROM s_{level})"""
    for level in ("business", "brand", "product"))

MARGIN_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{level}' AS level, {key} AS key_value, count(*) AS row_count,
       min(CASE WHEN isnan(margin_actual) THEN NULL ELSE margin_actual END) AS min_margin,
       max(CASE WHEN isnan(margin_actual) THEN NULL ELSE margin_actual END) AS max_margin
FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2"""
    for level, table, key in [("business", "margin_business", "business"),
                              ("brand", "margin_brand", "brand"),
                              ("product", "margin_product", "product_id")])

_ATTRIBUTES = ["product_name", "ean", "plu", "business", "category", "subcategory", "brand"]
_SHEET = ("period, ean, product_id, product_name, plu, business, category, subcategory, "
          "brand, amount, units")

DUPLICATE_SALES_ROWS_SQL = "WITH" + TYPED_SALES_CTE + f"""
SELECT {_SHEET}, count(*) AS copies, count(DISTINCT source_file) AS workbooks
FROM typed GROUP BY ALL HAVING count(*) >= 2"""

LATE_ROWS_REPORT_SQL = "WITH" + TYPED_SALES_CTE + f""",
monthly AS (
    SELECT source_file, CAST(date_trunc('month', period) AS DATE) AS month, count(*) AS row_count,
           CAST(coalesce(sum(CAST(amount AS {_DEC})), 0) AS DOUBLE) AS amount
    FROM typed GROUP BY ALL
),
wb AS (SELECT source_file, max(month) AS workbook_month FROM monthly GROUP BY source_file)
SELECT m.source_file, wb.workbook_month, m.month, m.row_count, m.amount
FROM monthly m JOIN wb USING (source_file) WHERE m.month < wb.workbook_month"""

PRODUCT_NAME_CONFLICTS_SQL = "WITH" + TYPED_SALES_CTE + """,
names AS (
    SELECT product_id, product_name, count(*) AS n FROM typed
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, product_name) AS rn,
           count(*) OVER (PARTITION BY product_id) AS name_count,
           sum(n) OVER (PARTITION BY product_id) AS row_count
    FROM names
)
SELECT product_id, name_count, CAST(row_count AS BIGINT) AS row_count, product_name AS top_name
FROM ranked WHERE rn = 1 AND name_count >= 2"""

NAME_VARIANTS_SQL = "WITH" + TYPED_SALES_CTE + r""",
spellings AS (
    SELECT 'business' AS level, business AS spelling, count(*) AS row_count FROM typed
    WHERE business IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'brand', brand, count(*) FROM typed WHERE brand IS NOT NULL GROUP BY ALL
),
canon AS (
    SELECT *, lower(trim(regexp_replace(nfc_normalize(spelling), '\s+', ' ', 'g')))
               AS canonical
    FROM spellings
)
SELECT level, canonical, spelling, row_count FROM canon
WHERE (level, canonical) IN (SELECT level, canonical FROM canon GROUP BY ALL HAVING count(*) >= 2)"""

_NAME_COLUMNS = ("product_name", "business", "category", "subcategory", "brand")

SALES_NAME_HARMONIZATION_SQL = "WITH" + TYPED_SALES_CTE + r""",
spellings AS (
    SELECT name AS level, value AS spelling, count(*) AS row_count
    FROM (UNPIVOT (SELECT product_name, business, category, subcategory, brand FROM typed)
          ON product_name, business, category, subcategory, brand)
    GROUP BY ALL
),
usual AS (
    SELECT level, spelling, first_value(spelling) OVER (
        PARTITION BY level, lower(trim(regexp_replace(nfc_normalize(spelling), '\s+', ' ', 'g')))
        ORDER BY row_count DESC, spelling) AS replacement
    FROM spellings
)
SELECT typed.* REPLACE (""" + ", ".join(f"{c}_names.replacement AS {c}" for c in _NAME_COLUMNS) + """)
FROM typed""" + "".join(f"""
LEFT JOIN usual AS {c}_names ON {c}_names.level = '{c}' AND {c}_names.spelling = typed.{c}""" for c in _NAME_COLUMNS)

SALES_QUALITY_REPORT_SQL = "WITH" + TYPED_SALES_CTE + f""",
distinct_rows AS (
    SELECT source_file, {_SHEET}, count(*) AS copies FROM sellout_rows GROUP BY ALL
),
per_file AS (
    SELECT source_file, min(received_at) AS received_at, count(*) AS row_count,
           count(*) FILTER (WHERE parsed_period IS NULL) AS bad_period_rows,
           count(*) FILTER (WHERE parsed_period IS NOT NULL) AS good_rows,
           count(*) FILTER (WHERE business IS NULL) AS null_business_rows,
           count(*) FILTER (WHERE business IN ({_EXCLUDED})) AS excluded_business_rows,
           count(*) FILTER (WHERE brand IS NULL) AS null_brand_rows,
           count(*) FILTER (WHERE product_id IS NULL) AS null_product_rows,
           count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS null_amount_rows,
           count(*) FILTER (WHERE units IS NULL OR isnan(units)) AS null_units_rows,
           count(*) FILTER (WHERE amount < 0) AS negative_amount_rows,
           bool_or(accepted) AS accepted
    FROM annotated GROUP BY source_file
)
SELECT p.source_file, p.received_at, coalesce(p.accepted, false) AS accepted, p.row_count,
       CASE WHEN p.accepted THEN p.good_rows ELSE 0 END AS loaded_rows,
       p.bad_period_rows, p.null_business_rows, p.excluded_business_rows, p.null_brand_rows,
       p.null_product_rows, p.null_amount_rows, p.null_units_rows, p.negative_amount_rows,
       p.row_count - (SELECT count(*) FROM distinct_rows d WHERE d.source_file = p.source_file)
           AS repeated_rows
FROM per_file p"""


PRODUCT_MASTER_SQL = "WITH" + TYPED_SALES_CTE + ", picks AS (" + "\nUNION ALL\n".join(
    f"""SELECT product_id, '{name}' AS attribute, first({name} ORDER BY n DESC, {name}) AS pick
        FROM (SELECT product_id, {name}, count(*) AS n FROM typed WHERE {name} IS NOT NULL GROUP BY ALL)
        GROUP BY product_id""" for name in _ATTRIBUTES) + """)
SELECT t.product_id, """ + ", ".join(f"(any_value(pick) FILTER (WHERE attribute = '{name}')) AS {name}" for name in _ATTRIBUTES) + """,
       any_value(t.lo) AS first_month, any_value(t.hi) AS last_month
FROM (SELECT product_id, CAST(date_trunc('month', min(period)) AS DATE) AS lo,
             CAST(date_trunc('month', max(period)) AS DATE) AS hi
      FROM typed WHERE product_id IS NOT NULL GROUP BY product_id) t
LEFT JOIN picks USING (product_id) GROUP BY t.product_id"""

PRODUCT_ABC_CLASSES_SQL = "WITH" + CLEAN_SALES_CTE + f""",
totals AS (SELECT product_id, sum(CAST(amount AS {_DEC})) AS a FROM clean GROUP BY product_id),
ranked AS (
    SELECT *, row_number() OVER w AS r, sum(a) OVER w AS upto, (SELECT sum(a) FROM totals) AS g
    FROM totals WINDOW w AS (ORDER BY a DESC, product_id ASC NULLS LAST ROWS UNBOUNDED PRECEDING)
)
SELECT product_id, r AS sales_rank, CAST(a AS DOUBLE) AS total_amount, CAST(upto AS DOUBLE) AS cumulative_amount,
       CASE WHEN g > 0 THEN CAST(upto AS DOUBLE) / CAST(g AS DOUBLE) END AS cumulative_share,
       CASE WHEN g <= 0 THEN NULL WHEN CAST(upto - a AS DOUBLE) / CAST(g AS DOUBLE) < 0.8 THEN 'A'
            WHEN CAST(upto - a AS DOUBLE) / CAST(g AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

PRODUCT_MARGIN_SCREENING_BY_BUSINESS_SQL = "WITH" + TYPED_SALES_CTE + """,
homes AS (
    SELECT product_id, first(business ORDER BY n DESC, business) AS business
    FROM (SELECT product_id, business, count(*) AS n FROM typed WHERE business IS NOT NULL GROUP BY ALL)
    WHERE product_id IS NOT NULL GROUP BY product_id
),
placed AS (SELECT m.*, h.business FROM margin_product m LEFT JOIN homes h USING (product_id)),
fences AS (
    SELECT business, quantile_cont(margin_actual, 0.25) AS q1, quantile_cont(margin_actual, 0.75) AS q3
    FROM placed WHERE business IS NOT NULL GROUP BY business
)
SELECT p.business, product_id, product_name, margin_actual AS margin_points,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       CASE WHEN p.business IS NOT NULL THEN coalesce(
           margin_actual BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1), false) END AS typical
FROM placed p LEFT JOIN fences f ON p.business = f.business"""

GROSS_PROFIT_VS_BUDGET_SQL = "WITH" + CLEAN_SALES_CTE + "," + _fences_cte("margin_product") + """,
margins AS (
    SELECT product_id, any_value(margin_actual) AS actual, any_value(margin_budget) AS budget
    FROM (SELECT DISTINCT product_id, margin_actual, margin_budget FROM kept
          WHERE margin_budget IS NOT NULL AND product_id IS NOT NULL)
    GROUP BY product_id HAVING count(*) = 1
)
SELECT business, sum(amount) AS amount, coalesce(sum(amount) FILTER (WHERE actual IS NOT NULL), 0) AS covered_amount,
       coalesce(sum(amount * actual / 100), 0) AS profit_actual, coalesce(sum(amount * budget / 100), 0) AS profit_budget,
       coalesce(sum(amount * (actual - budget) / 100), 0) AS profit_gap
FROM clean LEFT JOIN margins USING (product_id) GROUP BY business"""

SALES_CHANGE_DRIVERS_SQL = "WITH" + CLEAN_SALES_CTE + """,
latest AS (SELECT date_trunc('month', max(period)) AS t FROM clean),
sides AS (
    SELECT business, product_id, coalesce(sum(amount) FILTER (WHERE date_trunc('month', period) = t), 0) AS a1,
           coalesce(sum(units) FILTER (WHERE date_trunc('month', period) = t), 0) AS u1,
           coalesce(sum(amount) FILTER (WHERE date_trunc('month', period) < t), 0) AS a0,
           coalesce(sum(units) FILTER (WHERE date_trunc('month', period) < t), 0) AS u0
    FROM clean, latest WHERE date_trunc('month', period) IN (t, t - INTERVAL 12 MONTH) GROUP BY business, product_id
)
SELECT business, sum(a0) AS base_amount, sum(a1) AS latest_amount,
       coalesce(sum((a1 / u1 - a0 / u0) * u1) FILTER (WHERE u0 > 0 AND u1 > 0), 0) AS price_effect,
       coalesce(sum((u1 - u0) * a0 / u0) FILTER (WHERE u0 > 0 AND u1 > 0), 0) AS volume_effect,
       coalesce(sum(a1 - a0) FILTER (WHERE NOT (u0 > 0 AND u1 > 0)), 0) AS assortment_effect
FROM sides GROUP BY business"""

SALES_REDELIVERY_MERGE_SQL = "WITH" + TYPED_SALES_CTE + f""",
numbered AS (
    SELECT DISTINCT regexp_replace(source_file, '_v2\\.xlsx$', '.xlsx') AS delivery, {_SHEET},
           row_number() OVER (PARTITION BY source_file, {_SHEET}) AS copy
    FROM typed
)
SELECT delivery, {_SHEET} FROM numbered"""


HIERARCHY_SUBTOTALS_SQL = "WITH" + CLEAN_SALES_CTE + f""",
sums AS (
    SELECT CAST(date_trunc('month', period) AS DATE) AS month, business, category, subcategory,
           grouping(business, category, subcategory) AS left_out,
           sum(CAST(amount AS {_DEC})) AS a, sum(CAST(units AS {_DEC})) AS u, count(DISTINCT product_id) AS products
    FROM clean
    GROUP BY GROUPING SETS ((month), (month, business), (month, business, category), (month, business, category, subcategory))
)
SELECT s.month, CASE s.left_out WHEN 7 THEN 'total' WHEN 3 THEN 'business' WHEN 1 THEN 'category' ELSE 'subcategory' END AS level,
       s.business, s.category, s.subcategory, CAST(s.a AS DOUBLE), CAST(s.u AS DOUBLE), s.products,
       CAST(s.a AS DOUBLE) / nullif(CAST(p.a AS DOUBLE), 0)
FROM sums s LEFT JOIN sums p
  ON p.month = s.month AND p.left_out = CASE s.left_out WHEN 3 THEN 7 WHEN 1 THEN 3 WHEN 0 THEN 1 END
 AND (s.left_out = 3 OR p.business IS NOT DISTINCT FROM s.business)
 AND (s.left_out <> 0 OR p.category IS NOT DISTINCT FROM s.category)"""

SALES_PRICE_TREND_SQL = "WITH" + CLEAN_SALES_CTE + f"""
SELECT product_id, CAST(date_trunc('month', period) AS DATE) AS month,
       CAST(sum(CAST(amount AS {_DEC})) AS DOUBLE) AS total, CAST(sum(CAST(units AS {_DEC})) AS DOUBLE) AS sold, total / sold
FROM clean WHERE amount > 0 AND units > 0 GROUP BY ALL"""

BRAND_SEASONAL_BREAKS_SQL = "WITH" + CLEAN_SALES_CTE + f""",
sold AS (
    SELECT brand, CAST(date_trunc('month', period) AS DATE) AS month, sum(CAST(amount AS {_DEC})) AS v FROM clean GROUP BY ALL
),
calendar AS (SELECT unnest(generate_series(min(month), max(month) - INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS month FROM sold),
grid AS (
    SELECT b.brand, c.month, coalesce(CAST(s.v AS DOUBLE), 0) AS v
    FROM (SELECT DISTINCT brand FROM sold) b CROSS JOIN calendar c
    LEFT JOIN sold s ON s.brand IS NOT DISTINCT FROM b.brand AND s.month = c.month
),
levels AS (
    SELECT *, avg(v) OVER w AS level, count(*) OVER w AS months FROM grid
    WINDOW w AS (PARTITION BY brand ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
),
ratios AS (SELECT *, v / level AS ratio FROM levels WHERE months = 12 AND level > 0),
usual AS (
    SELECT r.brand, r.month, r.v, r.level, r.ratio, median(o.ratio) AS expected
    FROM ratios r JOIN ratios o
      ON o.brand IS NOT DISTINCT FROM r.brand AND month(o.month) = month(r.month) AND o.month <> r.month
    GROUP BY ALL
),
spreads AS (SELECT brand, median(abs(ratio - expected)) AS spread FROM usual GROUP BY brand)
SELECT u.brand, u.month, u.v, u.expected * u.level, CASE WHEN s.spread > 0 THEN abs(u.ratio - u.expected) > 5 * s.spread END
FROM usual u JOIN spreads s ON s.brand IS NOT DISTINCT FROM u.brand"""

REDELIVERY_RESTATEMENTS_SQL = "WITH" + TYPED_SALES_CTE + f""",
marked AS (
    SELECT regexp_replace(source_file, '_v2\\.xlsx$', '.xlsx') AS delivery, source_file LIKE '%\\_v2.xlsx' ESCAPE '\\' AS again, {_SHEET}
    FROM typed
),
both_ways AS (SELECT delivery FROM marked GROUP BY delivery HAVING count(DISTINCT again) = 2),
copies AS (
    SELECT delivery, {_SHEET}, count(*) FILTER (NOT again) AS old, count(*) FILTER (again) AS new
    FROM marked JOIN both_ways USING (delivery) GROUP BY ALL
)
SELECT delivery, period, product_id,
       CASE WHEN sum(old) = 0 THEN 'added' WHEN sum(new) = 0 THEN 'removed' ELSE 'changed' END AS kind, sum(old), sum(new),
       coalesce(sum(amount * old), 0), coalesce(sum(amount * new), 0), coalesce(sum(units * old), 0), coalesce(sum(units * new), 0)
FROM copies GROUP BY delivery, period, product_id HAVING bool_or(old <> new)"""

SALES_STREAM_PRICE_ALERTS_SQL = "WITH" + CLEAN_SALES_CTE + """,
sold AS (
    SELECT received_at, source_file, product_id, sum(amount) AS a, sum(units) AS u
    FROM clean WHERE product_id IS NOT NULL AND amount > 0 AND units > 0 GROUP BY ALL
),
priced AS (
    SELECT received_at, source_file, product_id, a / u AS price, sum(a) OVER w / sum(u) OVER w AS usual_price
    FROM sold
    WINDOW w AS (PARTITION BY product_id ORDER BY received_at
                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT *, price / usual_price - 1 AS change FROM priced WHERE abs(change) > 0.2"""

PRODUCT_ATTRIBUTE_HISTORY_SQL = "WITH" + TYPED_SALES_CTE + r""",
carried AS (
    UNPIVOT (SELECT product_id, CAST(date_trunc('month', period) AS DATE) AS month, product_name, business, category, subcategory, brand
             FROM typed WHERE product_id IS NOT NULL)
    ON product_name, business, category, subcategory, brand INTO NAME attribute VALUE spelling
),
counted AS (
    SELECT product_id, attribute, month,
           lower(regexp_replace(regexp_replace(nfc_normalize(spelling), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS value,
           count(*) AS n
    FROM carried GROUP BY ALL
),
monthly AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (PARTITION BY product_id, attribute, month ORDER BY n DESC, value) = 1
),
marked AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY product_id, attribute ORDER BY month) AS starts FROM monthly
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY product_id, attribute ORDER BY month) AS interval_no FROM marked)
SELECT product_id, attribute, value, min(month), max(month) FROM numbered GROUP BY product_id, attribute, value, interval_no"""


def _thousands(x: str) -> str:
    return f"replace(format('{{:,.0f}}', {x}), ',', '.')"


def _percent(x: str) -> str:
    return f"format('{{:.1f}}%', {x} * 100)"


def _scaled(x: str, divisor: str, suffix: str) -> str:
    return f"format('{{:.1f}}{suffix}', {x} / {divisor})"


BRAND_SCORECARD_DISPLAY_SQL = f"""
SELECT brand, {_thousands('total_amount')} AS total_amount,
       {_thousands('total_units')} AS total_units, {_thousands('avg_amount')} AS avg_amount,
       {_thousands('avg_units')} AS avg_units, {_thousands('latest_amount')} AS latest_amount,
       {_percent('margin')} AS margin, product_count, {_percent('sales_share')} AS sales_share,
       {_percent('change_year')} AS change_year, {_percent('change_month')} AS change_month,
       {_percent('change_quarter')} AS change_quarter,
       {_percent('change_semester')} AS change_semester
FROM ({BRAND_SCORECARD_SQL})"""

BUSINESS_SUMMARY_DISPLAY_SQL = f"""
SELECT business, {_scaled('total', '1e9', ' M mill')} AS total,
       {_scaled('mean', '1e6', ' mill')} AS mean, {_scaled('stddev', '1e6', ' mill')} AS stddev,
       {_scaled('median', '1e6', ' mill')} AS median, {_scaled('min', '1e9', ' M mill')} AS min,
       {_scaled('max', '1e9', ' M mill')} AS max, margin_points
FROM ({BUSINESS_SUMMARY_SQL})"""

PRODUCT_DRILLDOWN_DISPLAY_SQL = f"""
SELECT product_id, product_name, plu, business, category, brand,
       {_thousands('avg_amount')} AS avg_amount, {_thousands('avg_units')} AS avg_units,
       {_percent('product_margin')} AS product_margin, {_percent('brand_margin')} AS brand_margin
FROM ({PRODUCT_DRILLDOWN_SQL})"""


def duckdb_queries() -> dict[str, str]:
    """SQL per job name; stream jobs end in the same rows as their batch job."""
    out = {
        "sales_workbook_ingest": SALES_WORKBOOK_INGEST_SQL,
        "sales_header_validation": SALES_HEADER_VALIDATION_SQL,
        "margin_workbook_ingest": MARGIN_WORKBOOK_INGEST_SQL,
        "sales_cleaning": SALES_CLEANING_SQL,
        "business_monthly_trend": BUSINESS_MONTHLY_TREND_SQL,
        "business_margins": BUSINESS_MARGINS_SQL,
        "business_summary": BUSINESS_SUMMARY_SQL,
        "brand_average_sales": BRAND_AVERAGE_SALES_SQL,
        "brand_margin_fences": BRAND_MARGIN_FENCES_SQL,
        "product_margin_fences": PRODUCT_MARGIN_FENCES_SQL,
        "product_margins_typical": PRODUCT_MARGINS_TYPICAL_SQL,
        "product_margin_outliers": PRODUCT_MARGIN_OUTLIERS_SQL,
        "brand_totals": BRAND_TOTALS_SQL,
        "brand_monthly_sales": BRAND_MONTHLY_SALES_SQL,
        "brand_month_gap_fill": BRAND_MONTH_GAP_FILL_SQL,
        "brand_cumulative_sales": BRAND_CUMULATIVE_SALES_SQL,
        "product_drilldown_all": PRODUCT_DRILLDOWN_ALL_SQL,
        "brand_statistics": BRAND_STATISTICS_SQL,
        "product_scorecard": PRODUCT_SCORECARD_SQL,
        "business_scorecard": BUSINESS_SCORECARD_SQL,
        "category_scorecard": CATEGORY_SCORECARD_SQL,
        "unmatched_margin_keys": UNMATCHED_MARGIN_KEYS_SQL,
        "margin_duplicate_keys": MARGIN_DUPLICATE_KEYS_SQL,
        "margin_vs_budget": MARGIN_VS_BUDGET_SQL,
        "sales_quality_report": SALES_QUALITY_REPORT_SQL,
        "late_rows_report": LATE_ROWS_REPORT_SQL,
        "duplicate_sales_rows": DUPLICATE_SALES_ROWS_SQL,
        "product_name_conflicts": PRODUCT_NAME_CONFLICTS_SQL,
        "brand_period_variations": BRAND_PERIOD_VARIATIONS_SQL,
        "brand_scorecard": BRAND_SCORECARD_SQL,
        "brand_margins_typical": BRAND_MARGINS_TYPICAL_SQL,
        "margin_outlier_brands": MARGIN_OUTLIER_BRANDS_SQL,
        "product_drilldown": PRODUCT_DRILLDOWN_SQL,
        "brand_scorecard_as_coded": BRAND_SCORECARD_AS_CODED_SQL,
        "brand_scorecard_display": BRAND_SCORECARD_DISPLAY_SQL,
        "business_summary_display": BUSINESS_SUMMARY_DISPLAY_SQL,
        "product_drilldown_display": PRODUCT_DRILLDOWN_DISPLAY_SQL,
        "brand_list": BRAND_LIST_SQL,
        "sales_grand_total": SALES_GRAND_TOTAL_SQL,
        "name_variants": NAME_VARIANTS_SQL,
        "sales_name_harmonization": SALES_NAME_HARMONIZATION_SQL,
        "business_summary_as_coded": BUSINESS_SUMMARY_AS_CODED_SQL,
        "variation_anchor": VARIATION_ANCHOR_SQL,
        "business_period_variations": BUSINESS_PERIOD_VARIATIONS_SQL,
        "category_period_variations": CATEGORY_PERIOD_VARIATIONS_SQL,
        "product_period_variations": PRODUCT_PERIOD_VARIATIONS_SQL,
        "business_brand_period_variations": BUSINESS_BRAND_PERIOD_VARIATIONS_SQL,
        "business_sales_share": BUSINESS_SALES_SHARE_SQL,
        "category_sales_share": CATEGORY_SALES_SHARE_SQL,
        "product_sales_share": PRODUCT_SALES_SHARE_SQL,
        "hierarchy_monthly_trend": HIERARCHY_MONTHLY_TREND_SQL,
        "top_brands_per_business": TOP_BRANDS_PER_BUSINESS_SQL,
        "product_master": PRODUCT_MASTER_SQL,
        "product_abc_classes": PRODUCT_ABC_CLASSES_SQL,
        "product_margin_screening_by_business": PRODUCT_MARGIN_SCREENING_BY_BUSINESS_SQL,
        "gross_profit_vs_budget": GROSS_PROFIT_VS_BUDGET_SQL,
        "sales_change_drivers": SALES_CHANGE_DRIVERS_SQL,
        "sales_redelivery_merge": SALES_REDELIVERY_MERGE_SQL,
        "hierarchy_subtotals": HIERARCHY_SUBTOTALS_SQL,
        "sales_price_trend": SALES_PRICE_TREND_SQL,
        "brand_seasonal_breaks": BRAND_SEASONAL_BREAKS_SQL,
        "redelivery_restatements": REDELIVERY_RESTATEMENTS_SQL,
        "product_attribute_history": PRODUCT_ATTRIBUTE_HISTORY_SQL,
    }
    out["sales_incremental_ingest"] = SALES_WORKBOOK_INGEST_SQL
    out["sales_stream_ingest"] = SALES_WORKBOOK_INGEST_SQL
    out["sales_stream_monthly_totals"] = BUSINESS_MONTHLY_TREND_SQL
    out["sales_stream_brand_scorecard"] = BRAND_SCORECARD_SQL
    out["sales_stream_file_quality"] = SALES_QUALITY_REPORT_SQL
    out["sales_stream_late_rows"] = LATE_ROWS_REPORT_SQL
    out["sales_stream_price_alerts"] = SALES_STREAM_PRICE_ALERTS_SQL
    out["analysis_refresh"] = BRAND_SCORECARD_SQL
    return out
