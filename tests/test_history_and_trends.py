"""Hand-computed cases of the reports on history, subtotals, prices and seasons."""

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from shelfscope.operators.joins import as_of_join
from shelfscope.plans import history, trends
from tests.builders import month, typed_sales


def test_values_in_force(spark):
    sales = spark.createDataFrame([("a", 1), ("a", 3), ("a", 9), ("b", 9), (None, 9)], "code string, day int")
    revisions = spark.createDataFrame([("a", 3, 1.0, "old"), ("a", 3, 2.0, "new"), ("a", 5, None, "none"), ("b", None, 1.0, "never"),
                                       (None, 1, 9.0, "no code")], "code string, since int, margin double, note string")
    found = as_of_join(sales, revisions, "code", "day", "since", ["margin", "note"])
    assert {tuple(r) for r in found.collect()} == {
        ("a", 1, None, None), ("a", 3, 2.0, "new"), ("a", 9, None, "none"), ("b", 9, None, None), (None, 9, None, None)}


def test_restated_products(spark):
    def sale(file, product, amount, copies=1, when="2025-01"):
        return [{"source_file": file, "product_id": product, "amount": amount, "period": month(when)}] * copies
    typed = typed_sales(spark, [
        *sale("a.xlsx", "same", 5.0, 2), *sale("a_v2.xlsx", "same", 5.0, 2), *sale("a.xlsx", "gone", 1.0), *sale("a_v2.xlsx", "new", 2.0),
        *sale("a.xlsx", None, 3.0, 2), *sale("a_v2.xlsx", None, 3.0), *sale("a.xlsx", "split", 4.0), *sale("a_v2.xlsx", "split", 1.0, 4),
        *sale("a_v2.xlsx", "same", None, when="2025-02"), *sale("b.xlsx", "x", 1.0), *sale("c_v2.xlsx", "x", 1.0)]).repartition(5)
    found = {(r.product_id, r.period.month): tuple(r)[3:8] for r in history.redelivery_restatements(typed).collect()}
    assert found == {("gone", 1): ("removed", 1, 0, 1.0, 0.0), ("new", 1): ("added", 0, 1, 0.0, 2.0), (None, 1): ("changed", 2, 1, 6.0, 3.0),
                     ("split", 1): ("changed", 1, 4, 4.0, 4.0), ("same", 2): ("added", 0, 1, 0.0, 0.0)}


def test_a_returning_brand_starts_a_new_interval(spark):
    brands = ["Tea Co", "TEA  co", None, "Other", "Other", "Tea Co"]
    typed = typed_sales(spark, [{"brand": b, "period": month(f"2025-0{i + 1}")} for i, b in enumerate(brands)] +
                        [{"brand": "Tea Co", "period": month("2025-04")}, {"product_id": None}])
    found = history.product_attribute_history(typed, ["brand"]).orderBy("first_month").collect()
    assert [(r.value, r.first_month.month, r.last_month.month) for r in found] == [("tea co", 1, 2), ("other", 4, 5), ("tea co", 6, 6)]


def test_subtotals_tell_missing_names_from_totals(spark):
    clean = typed_sales(spark, [{"period": month("2025-01"), "business": b, "category": c, "amount": a, "product_id": p} for b, c, a, p in [
        ("Tea", None, 30.0, "1"), ("Tea", "Hot", 10.0, "1"), ("Milk", "Hot", 60.0, "2"), ("Milk", "Hot", 0.0, None)]])
    found = {(r.level, r.business, r.category): (r.amount, r.product_count, r.share_of_parent)
             for r in trends.hierarchy_subtotals(clean).where("level != 'subcategory'").collect()}
    assert found == {("total", None, None): (100.0, 2, None), ("business", "Tea", None): (40.0, 1, 0.4),
                     ("business", "Milk", None): (60.0, 1, 0.6), ("category", "Tea", None): (30.0, 1, 0.75),
                     ("category", "Tea", "Hot"): (10.0, 1, 0.25), ("category", "Milk", "Hot"): (60.0, 1, 1.0)}


def least_cost_cut(prices, penalty):
    """Sizes of the parts of the best of all ways to cut a series."""
    logs = [math.log(p) for p in prices]

    def cost(cuts):
        parts = [logs[a:b] for a, b in itertools.pairwise([0, *cuts, len(logs)])]
        return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + penalty * len(parts)
    ways = [cuts for n in range(len(logs)) for cuts in itertools.combinations(range(1, len(logs)), n)]
    best = min(ways, key=lambda cuts: (round(cost(cuts), 10), len(cuts)))
    return [b - a for a, b in itertools.pairwise([0, *best, len(logs)])]


def test_price_levels_are_the_best_of_all_cuts(spark):
    rng = random.Random(3)
    series = [[100.0 * (1 + 0.3 * (i > 4)) * rng.uniform(0.9, 1.1) for i in range(rng.randrange(1, 11))] for _ in range(60)]
    series += [[5.0] * 9, [5.0]]
    frame = spark.createDataFrame([(s,) for s in series] + [([],), (None,)], "prices array<double>")
    rows = frame.select("prices", trends.price_levels(F.col("prices")).alias("levels")).collect()
    assert [r.levels for r in rows if not r.prices] == [[], []]
    assert sum(len(r.levels) > 1 for r in rows) > 10
    for row in rows[:-2]:
        assert [level.last - level.first + 1 for level in row.levels] == least_cost_cut(row.prices, 0.02)


def test_price_levels_by_product(spark):
    prices = [100, 102, 99, 101, 130, 129, 131, 130]
    clean = typed_sales(spark, [{"period": month(f"2025-{i + 1:02}"), "amount": p * 3.0, "units": 3.0} for i, p in enumerate(prices)] + [
        {"period": month("2025-09"), "amount": -5.0}, {"product_id": None, "period": month("2025-01"), "amount": 5.0}])
    first, second = trends.product_price_levels(clean).orderBy("first_month").collect()
    assert (first.first_month, first.last_month, first.change) == (month("2025-01"), month("2025-04"), None)
    assert (second.first_month, second.last_month) == (month("2025-05"), month("2025-08"))
    assert second.price / first.price - 1 == pytest.approx(second.change) and second.change == pytest.approx(0.2935, abs=1e-3)


def test_a_month_against_its_usual_season(spark):
    rows = []
    for n in range(49):
        when = dt.date(2020 + n // 12, n % 12 + 1, 1)
        usual = 100.0 + 10 * (n % 3) + n % 5 + 50 * (when.month == 12)
        rows.append({"period": when, "amount": 900.0 if when == dt.date(2023, 6, 1) else usual})
    found = trends.brand_seasonal_breaks(typed_sales(spark, rows)).orderBy("month").collect()
    assert (found[0].month, found[-1].month, len(found)) == (month("2021-01"), month("2023-12"), 36)
    assert [r.month for r in found if r.unusual and r.amount > 2 * r.expected_amount] == [month("2023-06")]
    steady = typed_sales(spark, [r | {"amount": 10.0} for r in rows])
    assert {r.unusual for r in trends.brand_seasonal_breaks(steady).collect()} == {None}
