import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscope.llm import periodicity


def by_all_periods(words):
    """Every maximal stretch of at least four periods, by comparing words at all distances."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        begin = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - begin >= 4 * period:
                    found.setdefault((begin, i + period), period)
                begin = i + 1
    return sorted((*place, period) for place, period in found.items())


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 1 << 30), st.integers(1, 150), st.sampled_from([1, 2, 3, 9, 40]))
def test_runs_match_a_search_of_all_periods(seed, size, letters):
    rng = random.Random(seed)
    words = [rng.randrange(letters) for _ in range(size)]
    for _ in range(rng.randrange(4)):
        at, period = rng.randrange(size), rng.randrange(1, 25)
        for i in range(at + period, min(size, at + rng.randrange(1, 120))):
            words[i] = words[i - period]
    assert [tuple(r) for r in periodicity.repeating_stretches(np.array(words)).tolist()] == by_all_periods(words)


def test_long_periods_and_nested_runs():
    rng = np.random.default_rng(1)
    pattern = rng.integers(0, 1000, 30_000)
    words = np.concatenate([rng.integers(1000, 2000, 5000), np.tile(pattern, 5), np.tile([3001, *[3000] * 9], 4000)])
    found = periodicity.repeating_stretches(words)
    longest = {tuple(r) for r in found.tolist() if r[2] > 1}
    assert longest == {(5000, 155_000, 30_000), (155_000, 195_000, 10)}
    assert (found[:, 2] == 1).sum() >= 4000


def test_texts_keep_one_period_of_each_run(spark):
    texts = ["a b c", None, "", " \n ", "x " * 6, "x " * 5, "start " + "le  chat\tnoir " * 5 + "end", "ha ha ha ha ha ha ho ho ho ho ho ho",
             "word " * 300_000 + "é ü", "\u00a0 " * 6,
             "LE le Le le LE le"]
    frame = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "n int, text string, runs string").repartition(3)
    found = {r.n: ([tuple(run) for run in r.found.runs], r.found.text)
             for r in frame.select("n", periodicity.periodic_runs(F.col("text")).alias("found")).collect()}
    assert found == {
        0: ([], "a b c"), 1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([(0, 6, 1)], "x"), 5: ([], "x x x x x"),
        6: ([(1, 15, 3)], "start le chat noir end"), 7: ([(0, 6, 1), (6, 6, 1)], "ha ho"), 8: ([(0, 300_000, 1)], "word é ü"),
        9: ([(0, 6, 1)], "\u00a0"), 10: ([], "LE le Le le LE le")}


def test_texts_searched_together_stay_apart(prose):
    texts = [b"tick", *[b"tick tick tick"] * 5, prose(1, 300).encode(), b" ".join([prose(1, 300).encode()] * 4)]
    found = list(periodicity._searched([t.split() for t in texts]))
    assert [runs for runs, _ in found[:7]] == [[]] * 7
    assert found[7][0][0]["period"] == 300


def test_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert empty.select(periodicity.periodic_runs(F.col("text")).alias("found")).collect() == []
