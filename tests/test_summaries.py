"""Answers from stored summaries, against the sales themselves."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import jobs, summaries
from tests.builders import month, typed_sales


def exact_spans(clean, months=12):
    """For each month and brand: products and sorted product sales of the months up to it."""
    sums = clean.groupBy("brand", F.trunc("period", "month").alias("month"), "product_id").agg(
        F.sum(F.col("amount").cast("decimal(24,6)")).cast("double").alias("amount")).collect()
    index = lambda day: day.year * 12 + day.month
    latest, spans = max(index(r.month) for r in sums), {}
    for r in sums:
        for end in range(index(r.month), min(index(r.month) + months - 1, latest) + 1):
            products, values = spans.setdefault((end, r.brand), (set(), []))
            products.add(r.product_id)
            values.append(r.amount)
    return {(dt.date((end - 1) // 12, (end - 1) % 12 + 1, 1), brand): (len(products - {None}), sorted(values))
            for (end, brand), (products, values) in spans.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rolling_years(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    expected = exact_spans(jobs.load_clean_sales(spark, path))
    found = jobs.run_brand_rolling_range_approx(spark, path).collect()
    assert {(r.month, r.brand): r.n for r in found} == {key: len(values) for key, (_, values) in expected.items()}
    off = []
    for r in found:
        products, values = expected[r.month, r.brand]
        off.append(abs(r.approx_product_count - products) / max(products, 1))
        low, high = max(math.floor(0.48 * r.n), 1), min(math.ceil(0.52 * r.n), r.n)
        assert values[low - 1] <= r.approx_median <= values[high - 1]
    assert max(off) <= 0.15 and sorted(off)[int(len(off) * 0.95)] <= 0.05


def test_a_new_month_leaves_the_others_alone(spark, scratch):
    def sales(when, products):
        return typed_sales(spark, [{"period": month(when), "product_id": str(p), "amount": float(p)} for p in range(products)])
    path = f"{scratch}/summaries"
    summaries.write_summaries(sales("2025-01", 3000), path)
    files = set(spark.read.parquet(path).inputFiles())
    summaries.write_summaries(sales("2025-02", 5000), path)
    assert files < set(spark.read.parquet(path).inputFiles())
    summaries.write_summaries(sales("2025-02", 4000), path)  # a later delivery restates the month
    stored = summaries.read_summaries(spark, path)
    found = {r.n: r for name in ("2025-01", "2025-02") for r in summaries.brand_range(stored, "2025-01-01", f"{name}-01").collect()}
    assert set(found) == {3000, 7000}
    assert found[7000].approx_product_count == pytest.approx(4000, rel=0.05)
    assert found[3000].approx_median == pytest.approx(1500, rel=0.04)
    assert summaries.brand_range(stored, "2024-01-01", "2024-12-01").collect() == []
