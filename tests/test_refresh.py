"""The per-delivery refresh publishes a complete set of outputs at once."""

from shelfscope.plans import jobs, refresh
from tests.compare import compare_rows

OUTPUTS = ["typed_sales", "quarantine", "clean_sales", "business_monthly_trend",
           "business_margins", "business_summary", "brand_average_sales", "brand_scorecard",
           "brand_margins_typical", "margin_outlier_brands", "product_drilldown"]


def test_refresh_writes_every_output_and_reruns_identically(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    output = str(tmp_path / "analysis")
    first = refresh.refresh(spark, folder, output)
    for name in OUTPUTS:
        refresh.read_output(spark, output, name, first).count()
    # Typed sales are brought together by month; clean sales follow them without another shuffle.
    folders = {p.parent.name for p in (tmp_path / "analysis/runs" / first).glob("*/month=*")}
    assert folders == {"typed_sales"}
    card = refresh.read_output(spark, output, "brand_scorecard").collect()
    assert not compare_rows(card, jobs.run_brand_scorecard(spark, folder).collect(), rel=0.0)
    drill = refresh.read_output(spark, output, "product_drilldown").collect()
    assert not compare_rows(drill, jobs.run_product_drilldown(spark, folder).collect(), rel=0.0)

    second = refresh.refresh(spark, folder, output)
    assert refresh.latest_run(spark, output) == second
    for name in ("brand_scorecard", "business_summary"):
        a = refresh.read_output(spark, output, name, first).collect()
        b = refresh.read_output(spark, output, name, second).collect()
        assert not compare_rows(a, b, rel=0.0)


def test_unpublished_run_stays_invisible(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    output = str(tmp_path / "analysis")
    published = refresh.refresh(spark, folder, output)
    # What a refresh that stopped midway leaves: some tables, no publish row.
    spark.createDataFrame([("partial", 1.0)], "brand string, total_amount double") \
        .write.parquet(f"{output}/runs/99999999T999999999999-stopped/brand_scorecard")
    assert refresh.latest_run(spark, output) == published
    names = {r.brand for r in refresh.read_output(spark, output, "brand_scorecard").collect()}
    assert "partial" not in names
