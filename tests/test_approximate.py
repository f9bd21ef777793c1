"""Approximate and free-form reports against brute-force exact versions."""

import math

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_approx_product_count_within_bounds(spark, folder):
    approx = {r.brand: r.approx_product_count
              for r in jobs.run_brand_product_count_approx(spark, folder).collect()}
    exact = {r.brand: r.product_count for r in jobs.run_brand_totals(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[b] - exact[b]) / max(exact[b], 1) for b in exact]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(approx[b] == 0 for b in exact if exact[b] == 0)


def _rank_bounds(values, p):
    xs = sorted(values)
    n = len(xs)
    lo = min(max(math.floor((p - 0.01) * n), 1), n)
    hi = min(max(math.ceil((p + 0.01) * n), 1), n)
    return xs[lo - 1], xs[hi - 1]


def test_approx_quartiles_within_rank_bounds(spark, folder):
    clean = jobs.load_clean_sales(spark, folder)
    sums = (clean.groupBy("business", "product_id", F.trunc("period", "month"))
            .agg(F.sum(F.col("amount").cast("decimal(24,6)")).cast("double").alias("s"))
            .collect())
    per_business = {}
    for r in sums:
        per_business.setdefault(r.business, []).append(r.s)
    rows = jobs.run_product_amount_quartiles_approx(spark, folder).collect()
    assert {r.business for r in rows} == per_business.keys()
    for r in rows:
        values = per_business[r.business]
        assert r.n == len(values)
        for p, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo, hi = _rank_bounds(values, p)
            assert lo <= got <= hi


def test_approx_summary_matches_exact_except_median(spark, folder):
    exact = jobs.run_business_summary(spark, folder).collect()
    approx = jobs.run_business_summary_approx(spark, folder).collect()
    assert [r.business for r in exact] == [r.business for r in approx]
    clean = jobs.load_clean_sales(spark, folder)
    totals = {}
    for r in (clean.groupBy("business", "period")
              .agg(F.sum(F.col("amount").cast("decimal(24,6)")).cast("double").alias("s"))
              .collect()):
        totals.setdefault(r.business, []).append(r.s)
    for e, a in zip(exact, approx):
        assert (e.total, e.mean, e.min, e.max, e.margin_points) == \
               (a.total, a.mean, a.min, a.max, a.margin_points)
        lo, hi = _rank_bounds(totals[a.business], 0.5)
        assert lo <= a.median <= hi
        if len(totals[a.business]) == 1:
            assert a.median == totals[a.business][0]


def test_month_pivot_holds_the_monthly_sums(spark, folder):
    wide = jobs.run_brand_month_pivot(spark, folder)
    months = wide.columns[1:]
    assert months == sorted(months)
    monthly = {(r.brand, r.month.isoformat()): r.amount
               for r in jobs.run_brand_monthly_sales(spark, folder).collect()}
    cells = 0
    for row in wide.collect():
        for m in months:
            value = row[m]
            if value is None:
                assert (row.brand, m) not in monthly
            else:
                cells += 1
                assert value == pytest.approx(monthly[(row.brand, m)], rel=1e-12)
    assert cells == len(monthly)
