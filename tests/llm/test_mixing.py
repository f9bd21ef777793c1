"""The source mix: targets by repeated sharing, quotas, repeats and order."""

import pytest
from pyspark.sql import functions as F

from shelfscope.llm.mixing import mix_sources


def shared(sizes, weights, share, most):
    """Give out the words by weight, again and again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in order)
        target = {s: min(target[s], most * sizes[s]) for s in order}
        open_ = {s for s in order if target[s] < most * sizes[s]}
    return target


def test_targets_and_words_taken(odd_documents, texts_of):
    pieces, totals = mix_sources(odd_documents, block_words=32)
    rows = totals.collect()
    texts = texts_of(odd_documents)
    assert {r.doc_id: r.size for r in rows} == {k: len((t or "").encode().split()) for k, t in texts.items()}
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        assert r.taken <= 2 * r.size
    target = shared(sizes, (5, 2, 1), 1.5, 2)
    for source in sizes:
        assert {r.source_size for r in rows if r.source == source} == {sizes[source]}
        assert [r.target for r in rows if r.source == source][0] == pytest.approx(target[source])
        assert sum(r.taken for r in rows if r.source == source) == pytest.approx(target[source], abs=1)
    assert sorted(mix_sources(odd_documents.orderBy(F.desc("doc_id")), block_words=32)[1].collect()) == sorted(rows)


def test_every_stretch_of_the_mix_is_near_the_weights(spark):
    documents = spark.range(3000).selectExpr(
        "id as doc_id", "if(id % 3 = 0, 'a', if(id % 3 = 1, 'b', 'c')) as source", "repeat('word ', 40) as text")
    pieces, totals = mix_sources(documents, weights=(3, 2, 1), share=1.0, block_words=50)
    slots = pieces.groupBy("slot", "source").agg(F.sum("words").alias("words")).toPandas()
    assert slots.words.max() == 50 and slots.slot.is_unique
    for start in range(0, 2000, 250):
        part = slots[(slots.slot >= start) & (slots.slot < start + 250)]
        assert part[part.source == "a"].words.sum() / part.words.sum() == pytest.approx(0.5, abs=0.03)


def test_sources_of_one_short_document_reach_their_targets(spark):
    documents = spark.range(40).selectExpr(
        "id as doc_id", "if(id < 20, 'large', concat('small ', id)) as source", "repeat('word ', if(id < 20, 900, 30)) as text")
    for row in mix_sources(documents)[1].groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect():
        assert row.taken == pytest.approx(row.target, abs=1), row.source


def test_no_documents(no_documents):
    assert [t.collect() for t in mix_sources(no_documents)] == [[], []]
