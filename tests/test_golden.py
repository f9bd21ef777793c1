"""Hand-computed cases for variations, scorecards, statistics, outliers,
cleaning, joins and display formats."""

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.formatting import format_percent, format_scaled, format_thousands
from shelfscope.functions.numbers import points_to_ratio, round_half_even
from shelfscope.plans import reports
from tests.builders import MARGIN_BRAND_SCHEMA, golden_rows, month, typed_sales

APPROX = dict(rel=1e-6, abs=1e-9)


def by_key(rows, key):
    return {r[key]: r for r in rows}


def test_brand_scorecard_golden(spark):
    clean = reports.clean_sales(typed_sales(spark, golden_rows()))
    margins = spark.createDataFrame([], MARGIN_BRAND_SCHEMA)
    rows = by_key(reports.brand_scorecard(clean, margins).collect(), "brand")
    expected = {
        "A": (410, 51.25, 0.328, 120, 1.0, 2.0, 2.428571, 0.5),
        "B": (600, 200, 0.48, 300, None, 1.0, 1.0, None),
        "C": (90, 45, 0.072, None, None, None, None, None),
        "D": (25, 12.5, 0.02, 25, None, None, None, None),
        "E": (0, 0, 0, 50, -2.0, None, -2.0, None),
        "F": (125, 125, 0.1, 125, None, None, None, None),
    }
    for brand, values in expected.items():
        r = rows[brand]
        got = (r.total_amount, r.avg_amount, r.sales_share, r.latest_amount, r.change_month,
               r.change_quarter, r.change_semester, r.change_year)
        for g, w in zip(got, values):
            assert (g is None) == (w is None), (brand, got, values)
            if w is not None:
                assert g == pytest.approx(w, **APPROX), (brand, got, values)
    order = [r.brand for r in reports.brand_scorecard(clean, margins).collect()]
    assert order == ["B", "A", "F", "C", "D", "E"]


def test_coverage_check_nulls_windowed_changes_for_every_group(spark):
    clean = reports.clean_sales(typed_sales(spark, golden_rows(skip={("A", "2025-02")})))
    rows = by_key(reports.group_variations(clean, ["brand"]).collect(), "brand")
    assert all(r.change_quarter is None and r.change_semester is None for r in rows.values())
    assert rows["A"].change_month == pytest.approx(1.0)
    assert rows["A"].change_year == pytest.approx(0.5)


def test_variation_anchor_golden(spark):
    clean = reports.clean_sales(typed_sales(spark, golden_rows()))
    r = reports.variation_anchor(clean).collect()[0]
    assert r.latest_month == month("2025-05")
    assert r.previous_month == month("2025-04")
    assert r.year_ago_month == month("2024-05")
    assert r.quarter_covered and r.semester_covered
    assert r.months == 8


def test_variation_anchor_without_rows(spark):
    empty = reports.clean_sales(typed_sales(spark, []))
    r = reports.variation_anchor(empty).collect()[0]
    assert r.latest_month is None and r.quarter_covered is None and r.months == 0


def test_business_summary_golden(spark):
    clean = reports.clean_sales(typed_sales(spark, golden_rows()))
    margins = spark.createDataFrame([("N1", "Coffee", 25.345, 25.0)],
                                    "business_id string, business string, "
                                    "margin_actual double, margin_budget double")
    rows = reports.business_summary(clean, margins).collect()
    assert [r.business for r in rows] == ["Coffee", "Tea", "Pasta", "Snacks"]
    expected = {
        "Coffee": (1010, 126.25, 141.616938, 70, 10, 420),
        "Tea": (125, 125, None, 125, 125, 125),
        "Pasta": (115, 38.333333, 12.583057, 40, 25, 50),
        "Snacks": (0, 0, 70.710678, 0, -50, 50),
    }
    for r in rows:
        got = (r.total, r.mean, r.stddev, r.median, r.min, r.max)
        for g, w in zip(got, expected[r.business]):
            assert (g is None) == (w is None)
            if w is not None:
                assert g == pytest.approx(w, rel=1e-6, abs=1e-6)
    assert by_key(rows, "business")["Coffee"].margin_points == 25.34
    assert by_key(rows, "business")["Tea"].margin_points is None


def test_gap_fill_golden(spark):
    clean = reports.clean_sales(typed_sales(spark, golden_rows()))
    rows = reports.brand_month_gap_fill(clean).collect()
    assert len(rows) == 6 * 13
    assert sum(r.filled for r in rows) == 60
    assert sum(r.amount for r in rows) == pytest.approx(1250)


def test_fences_and_filter_golden(spark):
    values = [-40, 20, 22, 24, 26, 28, 43, 95, None]
    margins = spark.createDataFrame(
        [(f"M{i}", f"B{i}", None if v is None else float(v), 25.0) for i, v in enumerate(values)],
        MARGIN_BRAND_SCHEMA)
    f = reports.brand_margin_fences(margins).collect()[0]
    assert (f.n, f.q1, f.q3, f.lower_fence, f.upper_fence) == (8, 21.5, 31.75, 6.125, 47.125)
    kept = {r.brand for r in reports.brand_margins_typical(margins).collect()}
    outliers = {r.brand for r in reports.margin_outlier_brands(margins).collect()}
    assert outliers == {"B0", "B7", "B8"}
    assert kept | outliers == {f"B{i}" for i in range(9)} and not kept & outliers


def test_fence_bounds_are_inclusive(spark):
    margins = spark.createDataFrame(
        [(f"M{i}", f"B{i}", float(v), 25.0) for i, v in enumerate([-20, 10, 20, 30, 60])],
        MARGIN_BRAND_SCHEMA)
    f = reports.brand_margin_fences(margins).collect()[0]
    assert (f.q1, f.q3, f.lower_fence, f.upper_fence) == (10, 30, -20, 60)
    assert reports.brand_margins_typical(margins).count() == 5
    assert reports.margin_outlier_brands(margins).count() == 0


def test_fences_without_values(spark):
    margins = spark.createDataFrame([("M1", "B1", None, 25.0)], MARGIN_BRAND_SCHEMA)
    f = reports.brand_margin_fences(margins).collect()[0]
    assert f.n == 0 and f.q1 is None and f.upper_fence is None


def test_exact_quantiles_match_sorting_on_many_values(spark):
    # Enough values for the sketch to approximate; the result must still be exact.
    import random

    rng = random.Random(7)
    values = [round(rng.gauss(25, 10), 2) for _ in range(30011)] + [25.0] * 5000
    df = spark.createDataFrame([(v,) for v in values], "margin_actual double")
    from shelfscope.operators.outliers import exact_quantiles

    got = exact_quantiles(df, "margin_actual", [0.25, 0.5, 0.75, 0.0, 1.0]).collect()[0]
    xs = sorted(values)
    for k, p in enumerate([0.25, 0.5, 0.75, 0.0, 1.0]):
        h = (len(xs) - 1) * p
        i = int(h)
        j = min(i + 1, len(xs) - 1)
        want = xs[i] + (h - i) * (xs[j] - xs[i])
        assert got[f"q{k}"] == pytest.approx(want, abs=1e-9)


def test_cleaning_rules_and_as_coded(spark):
    rows = [
        {"business": "Coffee", "amount": 10.0},
        {"business": "Coffee", "amount": None},
        {"business": "Otros Oper Cciales", "amount": 5.0},
        {"business": None, "amount": 7.0},
        {"business": "Otros Oper Cciales ", "amount": 1.0},
    ]
    typed = typed_sales(spark, rows)
    clean = sorted((r.business, r.amount) for r in reports.clean_sales(typed).collect())
    assert clean == [("Coffee", 0.0), ("Coffee", 10.0), ("Otros Oper Cciales ", 1.0)]
    coded = sorted((r.business, r.amount) for r in reports.clean_sales_as_coded(typed).collect())
    assert ("0", 7.0) in coded and len(coded) == 4
    again = reports.clean_sales(reports.clean_sales(typed))
    assert again.count() == 3


def test_margin_joins_multiply_and_never_fall_back(spark):
    typed = typed_sales(spark, [
        {"brand": "A", "product_id": "P1", "period": month("2025-01"), "amount": 10.0},
        {"brand": "A", "product_id": "P1", "period": month("2025-01"), "amount": 20.0},
        {"brand": "A", "product_id": "P1", "period": month("2025-02"), "amount": 60.0},
        {"brand": "B", "product_id": "P2", "period": month("2025-02"), "amount": 10.0},
        {"brand": "C", "product_id": "P3", "period": month("2025-02"), "amount": 10.0},
    ])
    clean = reports.clean_sales(typed)
    margin_brand = spark.createDataFrame(
        [("1", "A", 20.0, 25.0), ("2", "B", 30.0, 25.0), ("3", "B", 31.0, 25.0)],
        MARGIN_BRAND_SCHEMA)
    margin_product = spark.createDataFrame(
        [("P1", "x", 10.0, 12.0)],
        "product_id string, product_name string, margin_actual double, margin_budget double")
    card = reports.brand_scorecard(clean, margin_brand).collect()
    assert sorted((r.brand, r.margin) for r in card) == [("A", 0.2), ("B", 0.3), ("B", 0.31),
                                                         ("C", None)]
    assert [r.sales_share for r in card if r.brand == "B"] == [pytest.approx(10 / 110)] * 2
    drill = reports.product_drilldown(typed, margin_product, margin_brand, ["A", "B"]).collect()
    a = [r for r in drill if r.brand == "A"][0]
    assert a.avg_amount == pytest.approx(30.0)
    b = [r for r in drill if r.brand == "B"]
    assert len(b) == 2 and all(r.product_margin is None and r.brand_margin for r in b)
    avg = by_key(reports.brand_average_sales(clean).collect(), "brand")
    assert avg["A"].avg_amount == pytest.approx(45.0)
    with pytest.raises(ValueError):
        reports.product_drilldown(typed, margin_product, margin_brand, [])


def test_rounding_and_formats(spark):
    df = spark.createDataFrame([(2.5, 3.5, 1.015, 25.34, 2.5e9, 1234567.5, -1234.4)],
                               "a double, b double, c double, m double, big double, "
                               "t double, neg double")
    r = df.select(
        round_half_even(F.col("a")).alias("a"), round_half_even(F.col("b")).alias("b"),
        round_half_even(F.col("c"), 2).alias("c"),
        points_to_ratio(F.col("m")).alias("ratio"),
        format_percent(points_to_ratio(F.col("m"))).alias("pct"),
        format_scaled(F.col("big"), 1e9, " M mill").alias("s9"),
        format_scaled(F.col("big"), 1e8, " mill").alias("s8"),
        format_scaled(F.col("big"), 1e6, " mill").alias("s6"),
        format_thousands(F.col("t")).alias("t"),
        format_thousands(F.col("neg")).alias("neg"),
        format_percent(F.lit(None).cast("double")).alias("null_pct"),
    ).collect()[0]
    assert (r.a, r.b, r.c) == (2.0, 4.0, 1.01)
    assert r.ratio == 0.253 and r.pct == "25.3%"
    assert (r.s9, r.s8, r.s6) == ("2.5 M mill", "25.0 mill", "2500.0 mill")
    assert r.t == "1.234.568" and r.neg == "-1.234"
    assert r.null_pct is None


def test_display_formats_round_ties_to_even(spark):
    df = spark.createDataFrame([(2.5, 3.5, 0.0025, 0.0035, 2.5e8, 1e6 * 2.25)],
                               "a double, b double, p double, q double, big double, m double")
    r = df.select(
        format_thousands(F.col("a")).alias("a"), format_thousands(F.col("b")).alias("b"),
        format_percent(F.col("p")).alias("p"), format_percent(F.col("q")).alias("q"),
        format_scaled(F.col("big"), 1e9, " M mill").alias("big"),
        format_scaled(F.col("m"), 1e6, " mill").alias("m"),
    ).collect()[0]
    assert (r.a, r.b) == ("2", "4")
    assert (r.p, r.q) == ("0.2%", "0.4%")
    assert (r.big, r.m) == ("0.2 M mill", "2.2 mill")
