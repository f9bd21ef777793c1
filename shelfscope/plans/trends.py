"""How sales and prices move: subtotals by month, price levels and breaks of the usual season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.functions.dates import month_start
from shelfscope.functions.numbers import exact_sum
from shelfscope.operators.aggregates import period_totals
from shelfscope.operators.periods import fill_missing_months

LEVELS = ["total", "business", "category", "subcategory"]


def hierarchy_subtotals(clean: DataFrame) -> DataFrame:
    """Monthly sales and number of products at every level of the hierarchy, and their share of the level above.

    Sales are first added up by product, so the grouping sets multiply that
    small table and never the sales rows. A group's parts add up to the group, so
    its share needs only the rows beside it.
    """
    names = LEVELS[1:]
    month = month_start(F.col("period")).alias("month")
    products = clean.groupBy(month, *names, "product_id").agg(
        F.coalesce(exact_sum(F.col("amount")), F.lit(0)).alias("amount"),
        F.coalesce(exact_sum(F.col("units")), F.lit(0)).alias("units"))
    sets = [["month", *names[:i]] for i in range(len(LEVELS))]
    # The grouping id has one bit for each name that a level leaves out.
    level = F.element_at(F.array(*[F.lit(name) for name in LEVELS]), (len(LEVELS) - F.bit_count(F.grouping_id())).cast("int"))
    groups = products.groupingSets(sets, "month", *names).agg(
        level.alias("level"), F.sum("amount").alias("exact"), F.sum("units").cast("double").alias("units"),
        F.count_distinct("product_id").alias("product_count"))
    above = [F.when(F.col("level").isin(LEVELS[i + 1:]), F.col(name)) for i, name in enumerate(names, 1)]
    parent = F.sum("exact").over(Window.partitionBy("month", "level", *above)).cast("double")
    amount = F.col("exact").cast("double")
    return groups.select("month", "level", *names, amount.alias("amount"), "units", "product_count",
                         F.when(F.col("level") != LEVELS[0], F.try_divide(amount, parent)).alias("share_of_parent"))


def sales_price_trend(clean: DataFrame) -> DataFrame:
    """Average price of each product by month, weighted by units.

    Rows without a positive amount and positive units, such as returns, say
    nothing about the price and are left out.
    """
    sold = clean.where("amount > 0 and units > 0").groupBy("product_id", month_start(F.col("period")).alias("month")).agg(
        exact_sum(F.col("amount")).cast("double").alias("amount"), exact_sum(F.col("units")).cast("double").alias("units"))
    return sold.withColumn("avg_price", F.try_divide("amount", "units"))


def price_levels(prices: Column, penalty: float = 0.02) -> Column:
    """The levels of a price series: array of ``first`` and ``last`` (places from 0) and ``mean_log``.

    ``prices`` is an array of positive prices in order of time. It is cut so
    that the squared distances of the logarithms from the mean of their level,
    plus ``penalty`` for each level, are the smallest possible; a tie goes to
    fewer levels.
    """

    @F.udf("array<struct<first:int,last:int,mean_log:double>>", useArrow=True)
    def cut(series: list[float] | None) -> list[dict]:
        import numpy as np

        logs = np.log(np.array(series if series is not None else [], float))
        if not len(logs):
            return []
        centre = logs.mean()
        sums = np.concatenate([[0.0], np.cumsum(logs - centre)])
        squares = np.concatenate([[0.0], np.cumsum((logs - centre) ** 2)])
        # For each length: the least cost, its number of levels and where the last one begins.
        costs, levels, begins = [0.0], [0], [0]
        for end in range(1, len(sums)):
            size = end - np.arange(end)
            cost = np.array(costs) + penalty + squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / size
            tied = np.flatnonzero(cost <= cost.min() + 1e-12)
            begin = int(min(tied, key=levels.__getitem__))
            costs.append(float(cost[begin]))
            levels.append(levels[begin] + 1)
            begins.append(begin)
        found, end = [], len(logs)
        while end:
            begin = begins[end]
            found.append({"first": begin, "last": end - 1, "mean_log": float(logs[begin:end].mean())})
            end = begin
        return found[::-1]

    return cut(prices)


def product_price_levels(clean: DataFrame, penalty: float = 0.02) -> DataFrame:
    """Months between which each product's price kept its level, and the change from the level before.

    A product's prices, one for each month, are gathered in one row; the
    calendar bounds their number.
    """
    series = (sales_price_trend(clean).where("product_id is not null").groupBy("product_id")
              .agg(F.array_sort(F.collect_list(F.struct("month", "avg_price"))).alias("series")))
    levels = (series.withColumn("levels", price_levels(F.col("series.avg_price"), penalty))
              .select("product_id", F.col("series.month").alias("months"), "levels", F.posexplode("levels").alias("place", "level")))
    before = F.try_element_at("levels", F.when(F.col("place") > 0, F.col("place")))["mean_log"]
    return levels.select("product_id", F.get("months", F.col("level.first")).alias("first_month"),
                         F.get("months", F.col("level.last")).alias("last_month"), F.exp("level.mean_log").alias("price"),
                         F.expm1(F.col("level.mean_log") - before).alias("change"))


def _middle(values: Column) -> Column:
    """Median of an array without nulls; null if it is empty."""
    ordered, size = F.array_sort(values), F.size(values)
    low, high = F.floor((size - 1) / 2).cast("int"), F.floor(size / 2).cast("int")
    return F.when(size > 0, (F.get(ordered, low) + F.get(ordered, high)) / 2)


def brand_seasonal_breaks(clean: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Months in which a brand's sales depart from its usual season.

    Sales are set against the mean of the twelve months before; the usual ratio
    of a calendar month is the median of its other years. ``unusual`` says whether
    a month is further from it than ``tolerance`` times the brand's median
    distance. The latest month may be incomplete and is left out.
    """
    monthly = period_totals(clean, ["brand"], by_month=True)
    latest = monthly.agg(F.max("month")).scalar()
    grid = fill_missing_months(monthly.select("brand", "month", F.col("amount_exact").cast("double").alias("amount")),
                               "brand", measures=("amount",)).where(F.col("month") < latest)
    year_before = Window.partitionBy("brand").orderBy("month").rowsBetween(-12, -1)
    ratios = (grid.withColumn("level", F.when(F.count("amount").over(year_before) == 12, F.avg("amount").over(year_before)))
              .where("level > 0").withColumn("ratio", F.col("amount") / F.col("level")))
    years = F.collect_list(F.struct("month", "ratio")).over(Window.partitionBy("brand", F.month("month")))
    usual = ratios.withColumn("years", years).withColumn("expected", _middle(F.transform(
        F.filter("years", lambda y: y["month"] != F.col("month")), lambda y: y["ratio"]))).where("expected is not null")
    distance = F.abs(F.col("ratio") - F.col("expected"))
    spread = F.median(distance).over(Window.partitionBy("brand"))
    return (usual.withColumn("spread", spread)
            .select("brand", "month", "amount", (F.col("expected") * F.col("level")).alias("expected_amount"),
                    F.when(F.col("spread") > 0, distance > tolerance * F.col("spread")).alias("unusual")))
