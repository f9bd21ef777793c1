"""Product reports: the product table, sales classes, and what margins, prices and range do to sales.

Each report is a function of typed or clean sales and, where it says so, the
product margin sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.config import TEXT_COLUMNS
from shelfscope.functions.dates import month_index, month_start
from shelfscope.functions.numbers import MEASURE_DECIMAL, exact_sum
from shelfscope.operators.outliers import iqr_filter, quartile_fences
from shelfscope.operators.ranking import ranked_running_total

#: Decimal for sums of estimated pesos, such as sales times a margin.
ESTIMATE_DECIMAL = "decimal(38,10)"

PRODUCT_ATTRIBUTES = ["product_name", "ean", "plu", "business", "category", "subcategory", "brand"]


def _estimate_sum(c: Column) -> Column:
    """Sum of an estimate in pesos that does not depend on the order of rows; 0 without values."""
    return F.coalesce(F.sum(c.cast(ESTIMATE_DECIMAL)), F.lit(0))


def product_master(typed: DataFrame, attributes: list[str] = PRODUCT_ATTRIBUTES) -> DataFrame:
    """One record per product code: its most common attributes and the months it sold in.

    Every attribute is chosen on its own; ties go to the smallest value. Rows
    are first reduced to the distinct spellings of a whole record, so only
    those are taken apart by attribute.
    """
    records = (typed.filter(F.col("product_id").isNotNull()).groupBy("product_id", *attributes)
               .agg(F.count(F.lit(1)).alias("rows"), F.min("period").alias("first"), F.max("period").alias("last")))
    values = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value")) for name in attributes])
    counted = (records.select("product_id", "rows", "first", "last", F.inline(values))
               .groupBy("product_id", "attribute", "value")
               .agg(F.sum("rows").alias("rows"), F.min("first").alias("first"), F.max("last").alias("last")))
    preference = F.struct(-F.col("rows"), F.col("value"))

    def most_common(name: str) -> Column:
        present = (F.col("attribute") == name) & F.col("value").isNotNull()
        return F.min_by("value", F.when(present, preference)).alias(name)

    return counted.groupBy("product_id").agg(
        *[most_common(name) for name in attributes],
        month_start(F.min("first")).alias("first_month"), month_start(F.max("last")).alias("last_month"))


def product_abc_classes(clean: DataFrame, limits: tuple[float, float] = (0.8, 0.95)) -> DataFrame:
    """All products by sales with running totals, and class A, B or C by the share reached before them."""
    totals = clean.groupBy("product_id").agg(F.coalesce(exact_sum(F.col("amount")), F.lit(0)).alias("total"))
    ranked = ranked_running_total(totals, [F.desc("total"), F.asc_nulls_last("product_id")], "total")
    whole = F.when(F.col("whole") > 0, F.col("whole").cast("double"))
    before = (F.col("running") - F.col("total")).cast("double") / whole
    return ranked.select(
        "product_id", F.col("rank").alias("sales_rank"), F.col("total").cast("double").alias("total_amount"),
        F.col("running").cast("double").alias("cumulative_amount"),
        (F.col("running").cast("double") / whole).alias("cumulative_share"),
        F.when(before < limits[0], "A").when(before < limits[1], "B").when(before.isNotNull(), "C").alias("abc_class"))


def product_margin_screening_by_business(typed: DataFrame, margin_product: DataFrame) -> DataFrame:
    """Every product margin against the interquartile fences of its business line.

    A product belongs to the business on most of its sales rows. Margins of
    products that never sold have no fences.
    """
    homes = (product_master(typed.filter(F.col("business").isNotNull()), ["business"])
             .select(F.col("product_id").alias("sold_id"), "business"))
    margins = (margin_product.join(homes, F.col("product_id") == F.col("sold_id"), "left")
               .select("business", "product_id", "product_name", F.col("margin_actual").alias("margin_points")))
    fences = (quartile_fences(margins, "margin_points", keys=["business"])
              .select(F.col("business").alias("of_business"), "lower_fence", "upper_fence"))
    inside = F.coalesce(F.col("margin_points").between(F.col("lower_fence"), F.col("upper_fence")), F.lit(False))
    return (margins.join(fences, F.col("business") == F.col("of_business"), "left")
            .select("business", "product_id", "product_name", "margin_points", "lower_fence", "upper_fence",
                    F.when(F.col("business").isNotNull(), inside).alias("typical")))


def gross_profit_vs_budget(clean: DataFrame, margin_product: DataFrame) -> DataFrame:
    """Each business line's gross profit at actual and at budgeted product margins.

    Outlying margins, and products whose margin rows disagree, are left out;
    ``covered_amount`` says how much of the sales the estimate covers.
    """
    pair = F.struct("margin_actual", "margin_budget")
    margins = (iqr_filter(margin_product, "margin_actual")
               .filter(F.col("margin_budget").isNotNull() & F.col("product_id").isNotNull())
               .groupBy(F.col("product_id").alias("listed_id")).agg(F.min(pair).alias("margins"), F.max(pair).alias("other"))
               .filter(F.col("margins") == F.col("other")).select("listed_id", "margins.*"))
    sold = clean.groupBy("business", "product_id").agg(exact_sum(F.col("amount")).alias("sold"))
    amount = F.col("sold").cast("double")
    covered = F.when(F.col("listed_id").isNotNull(), F.col("sold"))
    sums = (sold.join(margins, F.col("product_id") == F.col("listed_id"), "left").groupBy("business").agg(
        F.coalesce(F.sum("sold"), F.lit(0)).alias("amount"), F.coalesce(F.sum(covered), F.lit(0)).alias("covered_amount"),
        _estimate_sum(amount * F.col("margin_actual") / 100).alias("profit_actual"),
        _estimate_sum(amount * F.col("margin_budget") / 100).alias("profit_budget"))
        .withColumn("profit_gap", F.col("profit_actual") - F.col("profit_budget")))
    return sums.select("business", *[F.col(c).cast("double").alias(c) for c in sums.columns[1:]])


def sales_change_drivers(clean: DataFrame, months_back: int = 12) -> DataFrame:
    """How price, volume and range changed each business line's sales since the same month a year earlier.

    The latest month of all sales is compared. For products sold in both
    months, the change splits into price and volume; sales of all others are
    the effect of the range. The three effects add up to the change.
    """
    latest = clean.agg(month_index(F.max("period")).alias("latest")).scalar()
    age = clean.withColumn("age", latest - month_index(F.col("period"))).filter(F.col("age").isin(0, months_back))

    def total(measure: str, months: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("age") == months, F.col(measure).cast(MEASURE_DECIMAL))), F.lit(0))

    products = age.groupBy("business", "product_id").agg(
        total("amount", months_back).alias("a0"), total("units", months_back).alias("u0"),
        total("amount", 0).alias("a1"), total("units", 0).alias("u1"))
    continuing = (F.col("u0") > 0) & (F.col("u1") > 0)
    # Sales at the earlier price and the latest volume, between the two months.
    at_old_price = F.when(continuing, F.col("a0").cast("double") * F.col("u1").cast("double") / F.col("u0").cast("double")
                          ).cast(ESTIMATE_DECIMAL)
    sums = products.groupBy("business").agg(
        F.sum("a0").alias("base_amount"), F.sum("a1").alias("latest_amount"),
        _estimate_sum(F.col("a1") - at_old_price).alias("price_effect"),
        _estimate_sum(at_old_price - F.col("a0")).alias("volume_effect"),
        _estimate_sum(F.when(~continuing, F.col("a1") - F.col("a0"))).alias("assortment_effect"))
    return sums.select("business", *[F.col(c).cast("double").alias(c) for c in sums.columns[1:]])


def is_redelivery(workbook: Column) -> Column:
    """Whether a workbook, ``<name>_v2.xlsx``, delivers ``<name>.xlsx`` again."""
    return workbook.endswith("_v2.xlsx")


def delivery_of(workbook: Column) -> Column:
    """The name that a workbook shares with its re-delivery."""
    return F.when(is_redelivery(workbook), F.regexp_replace(workbook, r"_v2\.xlsx\z", ".xlsx")).otherwise(workbook)


def merge_redeliveries(typed: DataFrame) -> DataFrame:
    """Sales rows with those that a workbook and its re-delivery share counted once.

    ``<name>_v2.xlsx`` delivers ``<name>.xlsx`` again. A row appears as often
    as in the one of the two that has it most often, so repeats inside a
    workbook stay. Only rows of workbooks with a re-delivery are shuffled for
    that. A row's copies are made in runs of 4096, which bounds the memory for
    one with very many.
    """
    again = is_redelivery(F.col("source_file"))
    row = ["period", *TEXT_COLUMNS, "amount", "units"]
    delivery = delivery_of(F.col("source_file")).alias("delivery")
    twice = typed.where(again).select(delivery_of(F.col("source_file")).alias("twice")).distinct().hint("broadcast")
    delivered_twice = delivery_of(F.col("source_file")) == F.col("twice")
    copies = (typed.join(twice, delivered_twice, "left_semi").groupBy(delivery, *row)
              .agg(F.greatest(F.count_if(again), F.count_if(~again)).alias("copies")))
    runs = copies.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / 4096))))
    left = F.least(F.lit(4096), F.col("copies") - F.col("run") * 4096).cast("int")
    merged = runs.withColumn("copy", F.explode(F.array_repeat(F.lit(0), left))).select("delivery", *row)
    return typed.join(twice, delivered_twice, "left_anti").select(delivery, *row).unionByName(merged)
