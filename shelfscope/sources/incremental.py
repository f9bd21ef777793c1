"""Incremental ingest: append newly delivered workbooks exactly once.

The typed table lives in a folder with three parts:

* ``data/run=<id>/month=<m>/``: typed rows written by one run
* ``quarantine/run=<id>/``: rows that run rejected
* ``commits/``: one row per (source_file, run) appended after a run's data
  and quarantine are completely written

A run ingests every workbook of the input that has no commit row yet, then
appends its commit rows. Readers take only rows whose workbook and run have a
commit row, so a run that stops midway leaves no uncommitted workbook visible, and the next run ingests those
workbooks again under a new run id. A committed workbook is never ingested
again, even if its rows are delivered again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from shelfscope.config import TYPED_SALES_COLUMNS
from shelfscope.sources.sales import QUARANTINE_SCHEMA, TYPED_SALES_SCHEMA, load_sales, write_by_month

COMMIT_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("run_id", StringType()),
    StructField("committed_at", TimestampNTZType()),
])


def _commits(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{table}/commits")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def new_run_id() -> str:
    """Sortable, unique run id: UTC time then a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def ingest_new_workbooks(spark: SparkSession, rows: DataFrame, headers: DataFrame,
                         table: str, run_id: str | None = None) -> str:
    """Ingest the workbooks of ``rows`` not committed by earlier runs.

    Returns the run id. The commit rows are written last; until then the
    run's data is invisible to :func:`read_ingested`.

    The names of the new workbooks are looked up first, so that reading skips
    what lies outside them. The list of committed workbooks, one name each,
    goes to every task; the sales rows are not shuffled to be compared with it.
    """
    table = table.rstrip("/")
    run_id = run_id or new_run_id()
    committed = F.broadcast(_commits(spark, table).select("source_file").distinct())
    workbooks = rows.select("source_file").distinct().join(committed, "source_file", "left_anti").persist()
    first, last = workbooks.agg(F.min("source_file"), F.max("source_file")).first()
    name = F.col("source_file")
    pending = (rows.where(name.isNull() | name.between(F.lit(first), F.lit(last)))
               .join(committed, "source_file", "left_anti"))
    load = load_sales(pending, headers)
    write_by_month(load.typed, f"{table}/data/run={run_id}")
    load.quarantine.write.mode("overwrite").parquet(f"{table}/quarantine/run={run_id}")
    (workbooks.hint("rebalance").withColumn("run_id", F.lit(run_id))
     .withColumn("committed_at", F.localtimestamp())
     .write.mode("append").parquet(f"{table}/commits"))
    workbooks.unpersist()
    return run_id


def _committed_part(spark: SparkSession, table: str, part: str, schema: str) -> DataFrame:
    """Rows of workbooks that the run which wrote them has committed.

    Folders of runs that never committed are not even listed. The run list is
    one id per run.
    """
    table = table.rstrip("/")
    commits = _commits(spark, table).select("source_file", "run_id").distinct()
    runs = sorted(r[0] for r in commits.select("run_id").distinct().collect())
    if not runs:
        return spark.createDataFrame([], schema)
    rows = (spark.read.schema(f"{schema}, run string").option("basePath", f"{table}/{part}")
            .parquet(*[f"{table}/{part}/run={r}" for r in runs]))
    return (rows.join(commits.withColumnRenamed("run_id", "run"), ["source_file", "run"], "left_semi")
            .select(*[c for c in rows.columns if c != "run"]))


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """Typed rows of all committed workbooks; none yet gives an empty table."""
    return _committed_part(spark, table, "data", TYPED_SALES_SCHEMA).select(*TYPED_SALES_COLUMNS)


def read_ingested_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Rejected rows of all committed workbooks, with their reason."""
    return _committed_part(spark, table, "quarantine", QUARANTINE_SCHEMA)
