"""Price alerts are the same whatever the batches, stops and restarts."""

import datetime as dt
from decimal import Decimal

from shelfscope.config import REQUIRED_HEADERS
from shelfscope.streaming.alerts import _judged_prices, read_price_alerts, start_price_alerts
from shelfscope.streaming.state import SHEET_ROW_SCHEMA


def test_alerts_follow_the_usual_price(spark, scratch):
    def rows(file, day, *sold):
        return [(file, "2025-01-01", product, "Tea", None, None, "Tea", None, None, None, float(amount), float(units), dt.datetime(2025, 1, day))
                for product, amount, units in sold]
    waves = [rows("a.xlsx", 1, ("1", 10, 1), ("2", 10, 1), (None, 1, 1)),
             rows("b.xlsx", 2, ("1", 15, 1)),                             # too dear, until the rest of the workbook arrives
             rows("b.xlsx", 2, ("1", 9, 1), ("2", 30, 2), ("2", -5, 1)) + rows("c.xlsx", 2, ("2", 7, 1)),
             rows("d.xlsx", 5, ("1", 34, 4), ("1", 0, 9), ("3", 1, 1), ("2", 47, 4))]
    headers = [(f"{f}.xlsx", "Ventas", i, h) for f in "abcd" for i, h in enumerate(REQUIRED_HEADERS)]
    spark.createDataFrame(headers, "source_file string, sheet string, position int, header string").write.parquet(f"{scratch}/headers")
    for number, wave in enumerate(waves):
        spark.createDataFrame(wave, SHEET_ROW_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/{number}")
        if number != 2:
            start_price_alerts(spark, f"{scratch}/landing/*", f"{scratch}/headers", f"{scratch}/job", 1).awaitTermination()
        found = {(r.source_file, r.product_id): (r.price, r.usual_price) for r in read_price_alerts(spark, f"{scratch}/job").collect()}
        if number == 1:
            assert found == {("b.xlsx", "1"): (15.0, 10.0)}
    assert found == {("b.xlsx", "2"): (15.0, 10.0), ("c.xlsx", "2"): (7.0, 10.0), ("d.xlsx", "1"): (8.5, 34 / 3)}


def test_prices_need_no_python_for_each_product(spark):
    """Prices are judged by Spark's own operators, so the time doesn't grow with calls for each product."""
    sold = spark.createDataFrame([("1", dt.datetime(2025, 1, day), f"{day}.xlsx", Decimal(10 * day), Decimal(1), day // 3) for day in (1, 2, 3)],
                                 "product_id string, received_at timestamp_ntz, source_file string, amount decimal(24,6), units decimal(24,6), batch int")
    prices = _judged_prices(sold, 1)
    assert [(r.source_file, r.price, r.usual_price) for r in prices.collect()] == [("3.xlsx", 30.0, 15.0)]
    assert "Python" not in prices._jdf.queryExecution().executedPlan().toString()
