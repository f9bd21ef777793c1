"""Hand-computed cases of the product reports."""

import pytest

from shelfscope.operators.outliers import quartile_fences
from shelfscope.plans import products, quality
from tests.builders import month, typed_sales

MARGINS = "product_id string, product_name string, margin_actual double, margin_budget double"


def rows_of(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)


def test_product_record_takes_each_attribute_on_its_own(spark):
    rows = [{"product_name": "Tea", "brand": None, "plu": "7"}, {"product_name": "Tea", "brand": "B", "plu": None},
            {"product_name": "tea", "brand": "A", "plu": None}, {"product_id": None}, {"product_id": "P2", "brand": None}]
    typed = typed_sales(spark, [{"period": month(f"2025-0{i + 1}")} | r for i, r in enumerate(rows)])
    found = rows_of(products.product_master(typed), "product_id", "product_name", "plu", "brand", "ean", "first_month", "last_month")
    assert found == [("P1", "Tea", "7", "A", None, month("2025-01"), month("2025-03")),
                     ("P2", "Product", None, None, None, month("2025-05"), month("2025-05"))]


def test_classes_follow_the_share_before_each_product(spark):
    amounts = {"a": 50.0, "b": 30.0, "c": 15.0, None: 5.0, "d": 5.0, "e": -5.0}
    sales = typed_sales(spark, [{"product_id": k, "amount": v} for k, v in amounts.items()]).repartition(4)
    found = products.product_abc_classes(sales).orderBy("sales_rank").collect()
    assert [(r.product_id, r.sales_rank, r.cumulative_amount, r.abc_class) for r in found] == [
        ("a", 1, 50, "A"), ("b", 2, 80, "A"), ("c", 3, 95, "B"), ("d", 4, 100, "C"), (None, 5, 105, "C"), ("e", 6, 100, "C")]
    empty = products.product_abc_classes(typed_sales(spark, [{"amount": 0.0}])).first()
    assert (empty.cumulative_share, empty.abc_class) == (None, None)
    assert products.product_abc_classes(sales.where("false")).collect() == []


def test_running_totals_over_many_ties(spark):
    sales = spark.range(5000).selectExpr("cast(id as string) product_id", "cast(id div 4000 as double) amount")
    found = products.product_abc_classes(sales).orderBy("sales_rank").collect()
    assert [r.sales_rank for r in found] == list(range(1, 5001))
    assert [r.cumulative_amount for r in found] == [float(min(n, 1000)) for n in range(1, 5001)]


def test_fences_of_one_business_ignore_the_others(spark):
    table = spark.createDataFrame([("x", float(v)) for v in range(1, 6)] + [("y", 100.0), ("z", None), (None, 1.0)],
                                  "business string, points double")
    found = {r.business: (r.n, r.q1, r.q3) for r in quartile_fences(table, "points", keys=["business"]).collect()}
    assert found == {"x": (5, 2.0, 4.0), "y": (1, 100.0, 100.0)}


def test_screening_keeps_margin_rows_without_sales(spark):
    typed = typed_sales(spark, [{"product_id": p, "business": b} for p, b in
                                [("1", "Tea"), ("1", "Tea"), ("1", "Pasta"), ("2", "Tea"), ("3", None)]])
    margins = spark.createDataFrame([("1", "a", 10.0, 1.0), ("2", "b", None, 1.0), ("3", "c", 5.0, 1.0), (None, "d", 5.0, 1.0)], MARGINS)
    found = products.product_margin_screening_by_business(typed, margins)
    assert rows_of(found, "product_id", "business", "upper_fence", "typical") == [
        ("1", "Tea", 10.0, True), ("2", "Tea", 10.0, False), ("3", None, None, None), (None, None, None, None)]


def test_profit_counts_each_sale_once(spark):
    clean = typed_sales(spark, [{"product_id": p, "amount": 100.0} for p in ("1", "2", "3", None)])
    margins = spark.createDataFrame([("1", "a", 20.0, 25.0), ("1", "a", 20.0, 25.0), ("2", "b", 18.0, 25.0), ("2", "b", 22.0, 25.0),
                                     (None, "c", 16.0, 25.0)], MARGINS)
    found = products.gross_profit_vs_budget(clean, margins).collect()
    assert [tuple(r) for r in found] == [("Coffee", 400.0, 100.0, 20.0, 25.0, -5.0)]


def test_effects_add_up_to_the_change(spark):
    def sale(product, when, amount, units):
        return {"product_id": product, "period": month(when), "amount": amount, "units": units}
    clean = typed_sales(spark, [
        sale("kept", "2024-05", 100.0, 10.0), sale("kept", "2025-05", 240.0, 20.0), sale("gone", "2024-05", 30.0, 3.0),
        sale("new", "2025-05", 50.0, 0.0), sale("kept", "2025-04", 999.0, 9.0)])
    found = products.sales_change_drivers(clean).first()
    assert tuple(found) == ("Coffee", 130.0, 290.0, 40.0, 100.0, 20.0)


def test_rows_of_a_redelivery_count_once(spark):
    files = ["a.xlsx"] * 2 + ["a_v2.xlsx"] + ["b_v2.xlsx"] * 5000 + ["a_v2.xlsx.xlsx"]
    typed = typed_sales(spark, [{"source_file": f} for f in files] + [{"source_file": "a_v2.xlsx", "brand": None}])
    found = products.merge_redeliveries(typed).groupBy("delivery", "brand").count()
    assert rows_of(found, "delivery", "brand", "count") == [
        ("a.xlsx", "A", 2), ("a.xlsx", None, 1), ("a_v2.xlsx.xlsx", "A", 1), ("b.xlsx", "A", 5000)]


@pytest.mark.parametrize("zero", [0.0, -0.0])
def test_repeated_rows_across_workbooks(spark, zero):
    typed = typed_sales(spark, [{"source_file": "a", "amount": 0.0}, {"source_file": "b", "amount": zero},
                                {"source_file": "b", "amount": 0.0}, {"ean": "1", "plu": None}, {"ean": None, "plu": "1"}])
    assert rows_of(quality.duplicate_sales_rows(typed), "amount", "copies", "workbooks") == [(0.0, 3, 2)]


def test_only_workbooks_delivered_twice_are_merged_row_by_row(spark):
    typed = typed_sales(spark, [{"source_file": f, "brand": b} for f, b in [
        ("a.xlsx", "x"), ("a.xlsx", "x"), ("a_v2.xlsx", "x"), ("b.xlsx", "x"), ("b.xlsx", "x"), ("c_v2.xlsx", "y")]])
    merged = products.merge_redeliveries(typed)
    assert sorted((r.delivery, r.brand) for r in merged.collect()) == [("a.xlsx", "x")] * 2 + [("b.xlsx", "x")] * 2 + [("c.xlsx", "y")]
    plan = merged._jdf.queryExecution().executedPlan().toString()
    # The rows of all other workbooks are left out before the shuffle, without being shuffled for that.
    assert "LeftAnti, BuildRight" in plan and "LeftSemi, BuildRight" in plan and "SortMergeJoin" not in plan


def test_rows_that_do_not_repeat_are_not_shuffled_whole(spark, monkeypatch):
    rows = [{"source_file": "a.xlsx", "amount": float(i)} for i in range(2000)]
    typed = typed_sales(spark, rows + [{"source_file": "b.xlsx", "amount": 7.0}] * 2)
    found = quality.duplicate_sales_rows(typed)
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert rows_of(found, "amount", "copies", "workbooks") == [(7.0, 3, 2)]
    # Rows that share a bit with repeated ones drop out in the end.
    monkeypatch.setattr(quality, "DIGEST_BITS", 4)
    assert rows_of(quality.duplicate_sales_rows(typed), "amount", "copies", "workbooks") == [(7.0, 3, 2)]
