"""Benchmark passages against a search for every window."""

import re

import numpy as np

from shelfscope.llm import decontamination
from shelfscope.llm.fm_index import FmIndex


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    found, hit, names = words(text), set(), set()
    for name, item in items:
        windows = {tuple(words(item)[i:i + 10]) for i in range(max(1, len(words(item)) - 9))} - {()}
        for window in windows:
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names.add(str(name))
    return len(found), len(hit), sorted(names)


def items_of(texts, spark):
    items = [(1, texts[4]), (2, "quiet " + texts[7][:200]), (3, "one"), (4, None), (5, "..."), (10, texts[7][100:400].upper())]
    return items, spark.createDataFrame(items, "item_id bigint, text string")


def test_hits_are_those_of_a_plain_search(spark, odd_documents, texts_of, monkeypatch):
    texts = texts_of(odd_documents)
    items, benchmark = items_of(texts, spark)
    for block in (16 << 20, 300):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        found = decontamination.find_contamination(odd_documents, benchmark)
        assert found.columns == [*odd_documents.columns, "contamination"]
        assert {r.doc_id: (r.contamination.n_words, r.contamination.n_hit, r.contamination.item_ids)
                for r in found.collect()} == {k: expected(t, items) for k, t in texts.items()}


def test_removed_passages_are_gone_and_clean_texts_unchanged(spark, odd_documents, texts_of):
    texts = texts_of(odd_documents)
    items, benchmark = items_of(texts, spark)
    cleaned = texts_of(decontamination.remove_contamination(odd_documents, benchmark))
    for key, text in texts.items():
        total, hit, _ = expected(text, items)
        assert len(words(cleaned[key])) == total - hit
        if not hit:
            assert cleaned[key] == text


def test_without_a_benchmark_or_documents(spark, odd_documents, no_documents):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert all(r.contamination.n_hit == 0 for r in decontamination.find_contamination(odd_documents, nothing).collect())
    assert decontamination.find_contamination(no_documents, nothing).collect() == []


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    symbols = np.where(rng.random(3000) < 0.02, 0, rng.integers(1, 5, 3000))
    symbols[-1] = 0
    phrases = rng.integers(1, 5, (40, 4))
    positions, owner = (a.tolist() for a in (lambda i: i.locate(*i.search(phrases, np.full(40, 4))))(FmIndex(symbols, 4)))
    found = sorted(zip(owner, positions))
    assert found == sorted((p, i) for p in range(40) for i in range(2997) if (symbols[i:i + 4] == phrases[p]).all())
