"""Price alerts while workbooks arrive.

What each product sold in a workbook is kept as one row for each batch that
brought some of it. A batch judges anew only the products that it holds, in
folders of its own, so a run that was stopped goes on without losing or
repeating anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.window import Window

from shelfscope.functions.numbers import exact_sum
from shelfscope.operators.cleaning import clean_by_rules
from shelfscope.sources.sales import annotate_sales, typed_sales
from shelfscope.streaming.state import batch_path, read_committed, read_upto, sheet_row_stream


def _judged_prices(sold: DataFrame, batch_id: int) -> DataFrame:
    """Price of each product in each workbook, and its usual price in all earlier ones.

    Returns the products of one batch, from its first workbook on: what arrived
    late is part of the usual price of later workbooks.
    """
    fresh = F.when(F.col("batch") == batch_id, F.col("received_at"))
    places = (sold.repartition("product_id").groupBy("product_id", "received_at", "source_file")
              .agg(F.sum("amount").alias("amount"), F.sum("units").alias("units"), F.min(fresh).alias("fresh")))
    product = Window.partitionBy("product_id")
    arrival = product.orderBy("received_at")
    # Workbooks that arrived at the same time have the same number, and none is earlier than another.
    earlier = product.orderBy("arrival").rangeBetween(Window.unboundedPreceding, -1)
    return (places.withColumn("first", F.min("fresh").over(product)).where("first is not null")
            .withColumn("arrival", F.dense_rank().over(arrival))
            .withColumns({f"earlier_{m}": F.sum(m).over(earlier).cast("double") for m in ("amount", "units")})
            .where("received_at >= first")
            .select("product_id", "received_at", "source_file", F.try_divide(F.col("amount").cast("double"), F.col("units").cast("double")).alias("price"),
                    F.try_divide("earlier_amount", "earlier_units").alias("usual_price")))


def start_price_alerts(spark: SparkSession, landing: str, headers_path: str, root: str,
                       max_files_per_trigger: int | None = 1000) -> StreamingQuery:
    """Work off all sheet rows that arrived since the last run."""

    def process(batch: DataFrame, batch_id: int) -> None:
        clean = clean_by_rules(typed_sales(annotate_sales(batch, batch.sparkSession.read.parquet(headers_path))))
        sold = (clean.where("product_id is not null and amount > 0 and units > 0").groupBy("product_id", "received_at", "source_file")
                .agg(exact_sum(F.col("amount")).alias("amount"), exact_sum(F.col("units")).alias("units")))
        sold.write.mode("overwrite").parquet(batch_path(f"{root}/state", batch_id))
        so_far = read_upto(batch.sparkSession, f"{root}/state", batch_id, StructType([*sold.schema, StructField("batch", IntegerType())]))
        _judged_prices(so_far, batch_id).write.mode("overwrite").parquet(batch_path(f"{root}/result", batch_id))

    return (sheet_row_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())


def read_price_alerts(spark: SparkSession, root: str, tolerance: float = 0.2) -> DataFrame:
    """Products that a workbook delivered at a price further than ``tolerance`` from their usual one.

    A workbook judged again in a later batch counts as it was judged last.
    """
    prices = read_committed(spark, f"{root}/result", f"{root}/checkpoint")
    latest = (prices.groupBy("received_at", "source_file", "product_id")
              .agg(F.max_by(F.struct("price", "usual_price"), "batch").alias("last")).select("received_at", "source_file", "product_id", "last.*"))
    return latest.withColumn("change", F.col("price") / F.col("usual_price") - 1).where(F.abs("change") > tolerance)
