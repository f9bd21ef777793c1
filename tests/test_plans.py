"""Plan shape: no row-at-a-time Python, no job while building, results that
do not depend on partitioning, and pruned scans."""

import pytest

from shelfscope.plans import jobs
from shelfscope.plans.duckdb_sql import duckdb_queries
from tests.compare import compare_rows

# name_variants canonicalises distinct spellings with an Arrow-batched UDF;
# brand_month_pivot reads its month list first to name the columns.
PYTHON_ALLOWED = {"name_variants"}
BUILD_RUNS_JOB = {"brand_month_pivot"}
REPORTS = sorted(n for n in duckdb_queries() if hasattr(jobs, f"run_{n}"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, data_root, name):
    df = getattr(jobs, f"run_{name}")(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    if name not in PYTHON_ALLOWED:
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", ["brand_scorecard", "product_drilldown", "business_summary",
                                  "sales_quality_report"])
def test_building_a_report_runs_no_job(spark, data_root, name):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build-" + name, "build")
    getattr(jobs, f"run_{name}")(spark, f"{data_root}/sf0.001")
    spark.sparkContext.setJobGroup("other", "other")
    # Reading a Parquet table infers its schema with a small job; nothing
    # else may run before the caller asks for rows.
    for job_id in tracker.getJobIdsForGroup("build-" + name):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            stage = tracker.getStageInfo(stage_id)
            assert stage is None or stage.name.startswith("parquet at"), stage.name


def test_quality_report_deals_rows_out_before_combining_them(spark, data_root):
    plan = _plan(jobs.run_sales_quality_report(spark, f"{data_root}/sf0.001")).splitlines()
    dealt = next(i for i, line in enumerate(plan) if "REPARTITION_BY_NUM" in line)
    combined = [i for i, line in enumerate(plan) if "HashAggregate" in line and "digest" in line]
    assert combined and max(combined) < dealt


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.run_business_monthly_trend(spark, f"{data_root}/sf0.001")
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan parquet" in line and "sellout_rows" in line]
    assert scans and all("product_name" not in s and "ean" not in s for s in scans)


@pytest.mark.parametrize("name", ["brand_scorecard", "business_summary", "duplicate_sales_rows"])
def test_results_do_not_depend_on_partitioning(spark, data_root, name):
    fn = getattr(jobs, f"run_{name}")
    folder = f"{data_root}/sf0.001"
    before = fn(spark, folder).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        after = fn(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # Sums are exact decimals and statistics are taken over sorted period
    # totals, so results are identical bit for bit.
    assert not compare_rows(before, after, rel=0.0)
