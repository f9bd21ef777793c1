"""Names matched by similarity, against a comparison of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.text import canonical_name
from shelfscope.plans import jobs


def all_pairs(names, others, tolerance):
    distance = F.levenshtein("name", "other")
    length = F.greatest(F.char_length("name"), F.char_length("other"))
    return {tuple(r) for r in names.crossJoin(others.withColumnRenamed("name", "other"))
            .where((length > 0) & (distance <= F.floor(length * tolerance))).select("name", "other", distance, length).collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_on_delivered_tables(spark, data_root, folder):
    """Against all names of a level compared with all others."""
    path = f"{data_root}/{folder}"
    clean, margins = jobs.load_clean_sales(spark, path), jobs.load_margins(spark, path)
    expected = set()
    for level, key, name, table in (("brand", "brand", "brand", margins.brand), ("product", "product_id", "product_name", margins.product)):
        codes = [r[0] for r in table.select(key).distinct().collect() if r[0] is not None]
        sold = clean.where(F.col(key).isNull() | ~F.col(key).isin(codes)).select(F.col(name).alias("sold")).distinct()
        pairs = (sold.withColumn("a", canonical_name(F.col("sold"))).where("a != ''").crossJoin(
            table.select(F.col(name).alias("listed")).distinct().withColumn("b", canonical_name(F.col("listed"))).where("b != ''"))
            .select("sold", "listed", F.levenshtein("a", "b").alias("d"), F.greatest(F.length("a"), F.length("b")).alias("l"))
            .where("5 * d <= l").collect())
        best = {}
        for p in pairs:
            best[p.sold] = max(best.get(p.sold, 0), 1 - p.d / p.l)
        expected |= {(level, p.sold, p.listed, 1 - p.d / p.l) for p in pairs if 1 - p.d / p.l == best[p.sold]}
    found = [tuple(r) for r in jobs.run_margin_name_matches(spark, path).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 20
