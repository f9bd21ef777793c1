"""Small stored summaries of each brand's months, which answer questions over any span of months.

A summary holds sketches of the products sold and of their sales. Sketches of
several months merge into that of the whole span, so neither distinct products nor
medians need the sales again. A new month adds its own summaries and touches
no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.dates import month_start
from shelfscope.functions.numbers import exact_sum

#: Distinct counts are within 1.6 % for two spans in three (2 to the power of this many registers).
COUNT_PRECISION = 12
#: Ranks of quantiles are off by well under 1 %.
QUANTILE_SIZE = 1000
SUMMARY_SCHEMA = "brand string, products binary, n bigint, sales binary, month date"


def monthly_summaries(clean: DataFrame) -> DataFrame:
    """One row per brand and month: sketches of its products and of their sales, and how many products sold."""
    products = clean.groupBy("brand", month_start(F.col("period")).alias("month"), "product_id").agg(
        F.coalesce(exact_sum(F.col("amount")), F.lit(0)).cast("double").alias("amount"))
    return products.groupBy("brand", "month").agg(
        F.hll_sketch_agg("product_id", COUNT_PRECISION).alias("products"), F.count(F.lit(1)).alias("n"),
        F.kll_sketch_agg_double("amount", QUANTILE_SIZE).alias("sales")).select("brand", "products", "n", "sales", "month")


def write_summaries(clean: DataFrame, path: str) -> None:
    """Add the summaries of the months in ``clean``, or replace them; other months stay as they are.

    ``clean`` must hold all sales of its months.
    """
    (monthly_summaries(clean).hint("rebalance", F.col("month")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def _merged() -> list[Column]:
    products = F.hll_sketch_estimate(F.hll_union_agg("products"))
    return [products.alias("approx_product_count"), F.sum("n").alias("n"),
            F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("sales"), F.lit(0.5)).alias("approx_median")]


def brand_range(summaries: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Each brand's approximate number of products and median product sales in a span of months.

    The median is over one value for each product and month.
    """
    span = F.col("month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date"))
    return summaries.where(span).groupBy("brand").agg(*_merged())


def brand_rolling_range(summaries: DataFrame, months: int = 12) -> DataFrame:
    """:func:`brand_range` for the span of ``months`` that ends with each month."""
    latest = summaries.agg(F.max("month")).scalar()
    ends = F.sequence("month", F.least(F.add_months("month", months - 1), latest), F.expr("interval 1 month"))
    return (summaries.withColumn("end", F.explode(ends)).groupBy(F.col("end").alias("month"), "brand").agg(*_merged()))
