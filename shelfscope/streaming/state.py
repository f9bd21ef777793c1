"""Batch-keyed state and result folders for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns of a sales sheet row as the workbooks are decoded.
SHEET_ROW_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("period", StringType()),
    StructField("product_id", StringType()),
    StructField("product_name", StringType()),
    StructField("ean", StringType()),
    StructField("plu", StringType()),
    StructField("business", StringType()),
    StructField("category", StringType()),
    StructField("subcategory", StringType()),
    StructField("brand", StringType()),
    StructField("amount", DoubleType()),
    StructField("units", DoubleType()),
    StructField("received_at", TimestampNTZType()),
])


def sheet_row_stream(spark: SparkSession, landing: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of sales sheet rows from Parquet files landing in a folder.

    Files are taken oldest first, so rows arrive in landing order.
    """
    reader = spark.readStream.schema(SHEET_ROW_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def list_batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the ``batch=<id>`` folders under ``folder``."""
    fs, path = _filesystem(spark, folder)
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch=") and name[6:].isdigit():
            ids.append(int(name[6:]))
    return sorted(ids)


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """Highest batch id in the checkpoint's commit log, or None."""
    fs, path = _filesystem(spark, f"{checkpoint.rstrip('/')}/commits")
    if not fs.exists(path):
        return None
    ids = [int(s.getPath().getName()) for s in fs.listStatus(path)
           if s.getPath().getName().isdigit()]
    return max(ids) if ids else None


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch={batch_id}"


def merge_state(spark: SparkSession, folder: str, batch_id: int, partial: DataFrame,
                merge) -> DataFrame:
    """Write the state after ``batch_id``: the previous state merged with this
    batch's partial aggregate, and return it read back.

    The previous state is the latest batch folder before ``batch_id``; a
    replayed batch rewrites its own folder with the same content.
    """
    earlier = [b for b in list_batches(spark, folder) if b < batch_id]
    if earlier:
        previous = spark.read.parquet(batch_path(folder, earlier[-1]))
        merged = merge(previous.unionByName(partial))
    else:
        merged = merge(partial)
    merged.write.mode("overwrite").parquet(batch_path(folder, batch_id))
    return spark.read.parquet(batch_path(folder, batch_id))


def read_upto(spark: SparkSession, folder: str, batch_id: int, schema: StructType) -> DataFrame:
    """Partial aggregates of batches up to and including ``batch_id``."""
    batches = [b for b in list_batches(spark, folder) if b <= batch_id]
    return (spark.read.schema(schema).option("basePath", folder)
            .parquet(*[batch_path(folder, b) for b in batches]).select(*schema.names))


def read_committed(spark: SparkSession, folder: str, checkpoint: str,
                   schema: StructType | None = None) -> DataFrame:
    """All ``batch=<id>`` folders up to the last committed batch, with a
    ``batch`` column.

    Batches written by partition can hold no file at all, if all their rows
    were rejected; give their ``schema`` (``batch`` included), so that they
    read as empty.
    """
    last = last_committed_batch(spark, checkpoint)
    batches = [b for b in list_batches(spark, folder) if last is not None and b <= last]
    if not batches:
        if schema is None:
            raise ValueError(f"no committed batch under {folder}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return (reader.option("basePath", folder)
            .parquet(*[batch_path(folder, b) for b in batches]))


def read_latest_snapshot(spark: SparkSession, folder: str, checkpoint: str) -> DataFrame:
    """The result published by the last committed batch."""
    last = last_committed_batch(spark, checkpoint)
    batches = [b for b in list_batches(spark, folder) if last is not None and b <= last]
    if not batches:
        raise ValueError(f"no committed result under {folder}")
    return spark.read.parquet(batch_path(folder, batches[-1]))
