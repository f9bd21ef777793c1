"""Delivery quality and margin consistency reports."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.config import EXCLUDED_VALUES, SHEET_COLUMNS
from shelfscope.functions.dates import month_start, parse_period
from shelfscope.functions.numbers import exact_sum
from shelfscope.functions.text import canonical_name
from shelfscope.sources.headers import validate_headers
from shelfscope.sources.margins import MarginTables

_EXCLUDED_BUSINESS = EXCLUDED_VALUES["business"]

#: Columns that tell one raw sheet row from another.
ROW_DIGEST = ["digest", "second_digest"]

#: Bits that mark which digests of rows repeat; with ten million of them, one other row in 14 is marked too.
DIGEST_BITS = 1 << 27


def _asc(*columns):
    return [F.asc_nulls_last(c) for c in columns]


def _defects() -> dict[str, Column]:
    """What the report counts among a workbook's rows, as conditions on a raw sheet row."""
    def missing(c):
        return F.col(c).isNull() | F.isnan(F.col(c))

    return {
        "bad_period_rows": parse_period(F.col("period")).isNull(),
        "null_business_rows": F.col("business").isNull(),
        "excluded_business_rows": F.col("business").isin(_EXCLUDED_BUSINESS),
        "null_brand_rows": F.col("brand").isNull(),
        "null_product_rows": F.col("product_id").isNull(),
        "null_amount_rows": missing("amount"),
        "null_units_rows": missing("units"),
        "negative_amount_rows": F.col("amount") < 0,
    }


def _flags(conditions: list[Column]) -> Column:
    """The conditions as bits of one number."""
    return reduce(operator.add, [F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)])


def distinct_sheet_rows(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct raw sheet rows per workbook with their number of ``copies``.

    A row is told from others by a digest of 128 bits, nulls (and NaN) being
    equal, and keeps its ``defects`` as bits; its texts are left behind, so
    that little is shuffled and kept. Counts merge by summing, so partial
    results of several batches combine into the result of their union.

    Hardly any row repeats, so a task that combines what it reads keeps nearly
    all of it in memory. With ``partitions``, digests are first dealt out to
    so many tasks, which Spark doesn't merge into fewer.
    """
    # Hashing skips nulls, so the columns that are null are hashed too.
    nulls = _flags([F.col(c).isNull() for c in SHEET_COLUMNS])
    digest = [F.xxhash64(F.lit(seed), nulls, *SHEET_COLUMNS).alias(name) for seed, name in enumerate(ROW_DIGEST)]
    digests = rows.select("source_file", *digest, _flags(list(_defects().values())).alias("defects"), "received_at")
    if partitions:
        digests = digests.repartition(partitions, "source_file", *ROW_DIGEST)
    return (digests.groupBy("source_file", *ROW_DIGEST, "defects")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("received_at")))


def sales_quality_report(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Per delivered workbook: rows, loaded rows, rejections and defects.

    Rows are first reduced to distinct sheet rows per workbook with their
    multiplicity (one shuffle, of digests); every count is then a sum over
    those distinct rows, and repeated_rows is rows minus distinct rows.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return quality_from_distinct_rows(distinct_sheet_rows(rows, partitions), headers)


def quality_from_distinct_rows(distinct_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """The quality report from :func:`distinct_sheet_rows` output."""
    defects = list(_defects())
    per_file = distinct_rows.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.sum("copies").cast("long").alias("row_count"),
        *[F.sum(F.when(F.getbit("defects", F.lit(i)) == 1, F.col("copies")).otherwise(0)).cast("long").alias(name)
          for i, name in enumerate(defects)],
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )
    verdicts = validate_headers(headers).select("source_file", "accepted")
    out = per_file.join(verdicts, "source_file", "left").withColumn(
        "accepted", F.coalesce(F.col("accepted"), F.lit(False)))
    return out.select(
        "source_file", "received_at", "accepted", "row_count",
        F.when(F.col("accepted"), F.col("row_count") - F.col("bad_period_rows")).otherwise(F.lit(0))
        .cast("long").alias("loaded_rows"),
        *defects, "repeated_rows",
    ).orderBy("source_file")


def late_rows_report(typed: DataFrame) -> DataFrame:
    """Rows whose month is earlier than their workbook's latest month.

    Sales are reduced to (workbook, month) first; the workbook month is then
    a window maximum over that small table.
    """
    return late_rows_from_monthly(workbook_months(typed))


def workbook_months(typed: DataFrame) -> DataFrame:
    """Rows and exact amount per (workbook, month); merges by summing."""
    return typed.groupBy("source_file", month_start(F.col("period")).alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.coalesce(exact_sum(F.col("amount")), F.lit(0)).alias("amount_exact"),
    )


def late_rows_from_monthly(monthly: DataFrame) -> DataFrame:
    """The late-rows report from :func:`workbook_months` output."""
    monthly = monthly.withColumn("amount", F.col("amount_exact").cast("double"))
    w = Window.partitionBy("source_file")
    return (monthly.withColumn("workbook_month", F.max("month").over(w))
            .filter(F.col("month") < F.col("workbook_month"))
            .select("source_file", "workbook_month", "month", "row_count", "amount")
            .orderBy("source_file", "month"))


def _with_repeated_digest(rows: DataFrame) -> DataFrame:
    """The rows whose digest occurs more than once, and a few others.

    Only digests are shuffled. Those that repeat set one bit each among
    ``DIGEST_BITS``, 16 MB that go to every task however many rows there are;
    a row stays if its bit is set.
    """
    marked = rows.withColumn("_digest", F.xxhash64(*SHEET_COLUMNS))
    bit = F.col("_digest").bitwiseAND(F.lit(DIGEST_BITS - 1))
    bucket, position = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    repeated = marked.groupBy("_digest").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    bitmaps = (repeated.select(bucket.alias("_bucket"), position.alias("position")).repartition("_bucket")
               .groupBy("_bucket").agg(F.bitmap_construct_agg("position").alias("_bitmap")))
    byte = F.conv(F.hex(F.substring("_bitmap", F.shiftright(position, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (marked.join(F.broadcast(bitmaps), bucket == F.col("_bucket"))
            .filter(F.getbit(byte, position.bitwiseAND(F.lit(7)).cast("int")) == 1).select(*rows.columns))


def duplicate_sales_rows(typed: DataFrame) -> DataFrame:
    """Sheet rows occurring more than once, with copies and workbooks.

    Grouping treats nulls as equal. Hardly any rows but those that repeat are
    shuffled whole. They are counted per (row, workbook), combined map-side, so
    a group of copies that holds a large share of all rows arrives as one
    partial count per task; the second aggregation sums the copies and counts
    the workbooks.
    """
    per_workbook = (_with_repeated_digest(typed)
                    .groupBy(*SHEET_COLUMNS, "source_file").agg(F.count(F.lit(1)).alias("n")))
    return (per_workbook.groupBy(*SHEET_COLUMNS)
            .agg(F.sum("n").cast("long").alias("copies"),
                 F.count(F.lit(1)).cast("long").alias("workbooks"))
            .filter(F.col("copies") >= 2))


def product_name_conflicts(typed: DataFrame) -> DataFrame:
    """Product codes with two or more names, and the name on most rows.

    Ties go to the smallest name in code-point order.
    """
    names = (typed.filter(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
             .groupBy("product_id", "product_name")
             .agg(F.count(F.lit(1)).alias("rows")))
    per_product = names.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("name_count"),
        F.sum("rows").cast("long").alias("row_count"),
        F.min_by("product_name", F.struct((-F.col("rows")).alias("r"),
                                          F.col("product_name").alias("n"))).alias("top_name"),
    )
    return per_product.filter(F.col("name_count") >= 2).orderBy("product_id")


def name_variants(typed: DataFrame) -> DataFrame:
    """Business and brand spellings that share a canonical form.

    Spellings are counted first (one row per distinct spelling), and only
    those distinct spellings are canonicalised in Python.
    """
    spellings = None
    for level in ("business", "brand"):
        part = (typed.filter(F.col(level).isNotNull())
                .groupBy(F.col(level).alias("spelling"))
                .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                .withColumn("level", F.lit(level)))
        spellings = part if spellings is None else spellings.unionByName(part)
    spellings = spellings.withColumn("canonical", canonical_name(F.col("spelling")))
    w = Window.partitionBy("level", "canonical")
    return (spellings.withColumn("_n", F.count(F.lit(1)).over(w))
            .filter(F.col("_n") >= 2)
            .select("level", "canonical", "spelling", "row_count")
            .orderBy("level", "canonical", "spelling"))


def unmatched_margin_keys(clean: DataFrame, margins: MarginTables) -> DataFrame:
    """Keys present in clean sales or a margin table but not both.

    Each sales row counts for its business, brand and product at once, so the
    sales are read and summed in one pass.
    """
    levels = [
        ("business", "business", margins.business, "business"),
        ("brand", "brand", margins.brand, "brand"),
        ("product", "product_id", margins.product, "product_id"),
    ]
    keys = F.array(*[F.struct(F.lit(level).alias("level"), F.col(key).alias("key_value"))
                     for level, key, _, _ in levels])
    sold = (clean.select("amount", F.inline(keys)).filter(F.col("key_value").isNotNull())
            .groupBy("level", "key_value")
            .agg(F.coalesce(exact_sum(F.col("amount")), F.lit(0)).cast("double").alias("amount"))
            .withColumn("sold", F.lit(True)))
    listed = None
    for level, _, table, key in levels:
        part = table.select(F.lit(level).alias("level"), F.col(key).alias("key_value"))
        listed = part if listed is None else listed.unionByName(part)
    listed = (listed.filter(F.col("key_value").isNotNull()).distinct()
              .withColumn("listed", F.lit(True)))
    return (sold.join(listed, ["level", "key_value"], "full")
            .filter(F.col("sold").isNull() | F.col("listed").isNull())
            .select("level", "key_value",
                    F.when(F.col("sold"), "sales_only").otherwise("margin_only").alias("side"),
                    "amount")
            .orderBy("level", "key_value"))


def _levels(margins: MarginTables):
    return [
        ("business", margins.business, "business_id", "business"),
        ("brand", margins.brand, "brand_id", "brand"),
        ("product", margins.product, "product_id", "product_name"),
    ]


def margin_duplicate_keys(margins: MarginTables) -> DataFrame:
    """Margin keys on two or more rows, with their margin range."""
    keyed = [
        ("business", margins.business, "business"),
        ("brand", margins.brand, "brand"),
        ("product", margins.product, "product_id"),
    ]
    out = None
    for level, table, key in keyed:
        part = (table.filter(F.col(key).isNotNull())
                .groupBy(F.col(key).alias("key_value"))
                .agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                     F.min("margin_actual").alias("min_margin"),
                     F.max("margin_actual").alias("max_margin"))
                .filter(F.col("row_count") >= 2)
                .select(F.lit(level).alias("level"), "key_value", "row_count",
                        "min_margin", "max_margin"))
        out = part if out is None else out.unionByName(part)
    return out.orderBy("level", "key_value")


def margin_vs_budget(margins: MarginTables) -> DataFrame:
    """Actual against budget margin for every margin row, in points."""
    out = None
    for level, table, code, name in _levels(margins):
        part = table.select(
            F.lit(level).alias("level"), F.col(code).alias("code"), F.col(name).alias("name"),
            "margin_actual", "margin_budget",
            (F.col("margin_actual") - F.col("margin_budget")).alias("gap_points"))
        out = part if out is None else out.unionByName(part)
    return out


__all__ = [
    "sales_quality_report", "late_rows_report", "duplicate_sales_rows",
    "product_name_conflicts", "name_variants", "unmatched_margin_keys",
    "margin_duplicate_keys", "margin_vs_budget",
]
