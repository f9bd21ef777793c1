"""What changed between deliveries and over the years: restated sales, product attributes, margins in force."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.config import TEXT_COLUMNS
from shelfscope.functions.dates import month_start
from shelfscope.functions.numbers import exact_sum
from shelfscope.operators.joins import as_of_join
from shelfscope.plans.names import canonical_spellings
from shelfscope.plans.products import ESTIMATE_DECIMAL, delivery_of, is_redelivery

SHEET_ROW = ["period", *TEXT_COLUMNS, "amount", "units"]
NAMED_ATTRIBUTES = ["product_name", "business", "category", "subcategory", "brand"]


def _restated_periods(sales: DataFrame) -> DataFrame:
    """Deliveries and periods in which the first and the second workbook don't hold the same rows.

    Each side is summed up as one number per delivery and period, which doesn't
    depend on the order of rows. Only periods whose numbers differ need a closer look.
    """
    row = F.xxhash64(*SHEET_ROW).cast("decimal(20,0)")

    def digest(side: Column) -> Column:
        return F.struct(F.count_if(side), F.coalesce(F.sum(F.when(side, row)), F.lit(0)))

    both = Window.partitionBy("delivery")
    return (sales.groupBy("delivery", "period").agg(
        digest(F.col("again")).alias("new"), digest(~F.col("again")).alias("old"),
        F.max("again").alias("last"), F.min("again").alias("first"))
        .withColumn("complete", F.max("last").over(both) & ~F.min("first").over(both))
        .where(F.col("complete") & (F.col("new") != F.col("old"))).select("delivery", "period"))


def redelivery_restatements(typed: DataFrame) -> DataFrame:
    """Products and months that a re-delivered workbook added, removed or changed.

    Workbooks are first compared by period; only the rows of periods that differ are
    compared one by one, repeats counted. Workbooks without a re-delivery don't
    appear, nor do re-deliveries without a first one.
    """
    sales = typed.select(delivery_of(F.col("source_file")).alias("delivery"), is_redelivery(F.col("source_file")).alias("again"), *SHEET_ROW)
    restated = sales.join(_restated_periods(sales), ["delivery", "period"])
    old, new = F.count_if(~F.col("again")), F.count_if(F.col("again"))
    rows = restated.groupBy("delivery", *SHEET_ROW).agg(old.alias("old"), new.alias("new"))

    def total(measure: str, side: str) -> Column:
        return F.coalesce(F.sum(F.col(measure).cast("decimal(24,6)") * F.col(side)), F.lit(0)).cast("double")

    products = rows.groupBy("delivery", "period", "product_id").agg(
        F.sum("old").alias("first_rows"), F.sum("new").alias("new_rows"), F.bool_or(F.col("old") != F.col("new")).alias("differs"),
        *[total(m, side).alias(f"{name}_{m}") for m in ("amount", "units") for side, name in (("old", "first"), ("new", "new"))])
    kind = F.when(F.col("first_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return products.where("differs").select("delivery", "period", "product_id", kind.alias("kind"), "first_rows", "new_rows",
                                            "first_amount", "new_amount", "first_units", "new_units")


def product_attribute_history(typed: DataFrame, attributes: list[str] = NAMED_ATTRIBUTES) -> DataFrame:
    """From which month to which each product carried a name, business, category, subcategory and brand.

    A month's value is the one on most of the product's rows, ties going to the
    smallest; spellings that differ only in case, spacing or the form of accents
    are one value. Months without a value are skipped.
    """
    sold = (typed.where("product_id is not null").groupBy("product_id", month_start(F.col("period")).alias("month"), *attributes)
            .agg(F.count(F.lit(1)).alias("rows")))
    values = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(name).alias("spelling")) for name in attributes])
    # One row for each spelling of a product meets the canonical forms. Before and after that,
    # rows are dealt by product once, which serves all steps on products.
    spellings = (sold.repartition("product_id").select("product_id", "month", "rows", F.inline(values)).where("spelling is not null")
                 .groupBy("product_id", "attribute", "spelling", "month").agg(F.sum("rows").alias("rows"))
                 .groupBy("product_id", "attribute", "spelling").agg(F.collect_list(F.struct("month", "rows")).alias("months")))
    monthly = (spellings.join(canonical_spellings(typed, attributes), "spelling", "left")
               .select("product_id", "attribute", F.coalesce("name", "spelling").alias("value"), "months")
               .repartition("product_id").select("product_id", "attribute", "value", F.inline("months"))
               .groupBy("product_id", "attribute", "month", "value").agg(F.sum("rows").alias("rows"))
               .groupBy("product_id", "attribute", "month").agg(F.min_by("value", F.struct(-F.col("rows"), "value")).alias("value")))
    series = Window.partitionBy("product_id", "attribute").orderBy("month")
    starts = F.when(F.lag("value").over(series) == F.col("value"), 0).otherwise(1)
    return (monthly.withColumn("starts", starts).withColumn("interval", F.sum("starts").over(series))
            .groupBy("product_id", "attribute", "value", "interval")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month")).drop("interval"))


def gross_profit_at_margin_in_force(clean: DataFrame, revisions: DataFrame) -> DataFrame:
    """Monthly gross profit of each business line at the product margins in force in that month.

    ``revisions`` has ``product_id``, ``since`` (a month) and ``margin`` (points);
    of several from the same month the largest margin counts. ``covered_amount`` is
    the part of the sales with a margin in force.
    """
    month = month_start(F.col("period")).alias("month")
    sold = clean.groupBy(month, "business", "product_id").agg(F.coalesce(exact_sum(F.col("amount")), F.lit(0)).alias("sold"))
    valued = as_of_join(sold, revisions, "product_id", "month", "since", ["margin"])
    profit = (F.col("sold").cast("double") * F.col("margin") / 100).cast(ESTIMATE_DECIMAL)
    return valued.groupBy("month", "business").agg(
        F.sum("sold").cast("double").alias("amount"),
        F.coalesce(F.sum(F.when(F.col("margin").isNotNull(), F.col("sold"))), F.lit(0)).cast("double").alias("covered_amount"),
        F.coalesce(F.sum(profit), F.lit(0)).cast("double").alias("profit"))
