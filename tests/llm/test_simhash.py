"""Near duplicates against an all-pairs comparison."""

import re

import numpy as np
import pytest
import xxhash

from shelfscope.llm import simhash
from shelfscope.llm.components import connected_components


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, radius):
    """The smallest key reachable over values at most ``radius`` bits apart, for each key."""
    root = {k: k for k in values}
    for _ in values:
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= radius:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_documents_are_grouped_as_by_comparing_all_pairs(odd_documents, texts_of):
    expected = {k: fingerprint(t) for k, t in texts_of(odd_documents).items()}
    groups = components(expected, 3)
    found = simhash.near_duplicates(odd_documents).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == expected
    assert {r.doc_id: r.component_id for r in found} == groups


@pytest.mark.parametrize("largest_group", [4, 16384])
def test_links_connect_what_is_within_the_radius(spark, largest_group):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2 ** 63, 6)
    values = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 62, (40, 2))}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    links = simhash.fingerprint_links(frame, 3, largest_group)
    assert all((a ^ b).bit_count() <= 64 for a, b in links.collect())
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: roots.get(v, v) for v in values} == components({v: v for v in values}, 3)


def test_long_chains_have_one_root(spark):
    chain = spark.range(300).selectExpr("id + 1 as node", "id as other").union(spark.sql("select 1000L, 1001L"))
    roots = {r.node: r.root for r in connected_components(chain).collect()}
    assert roots == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}


def test_every_shingle_of_a_long_text_counts():
    text = "tick tock " * 40_000 + "tick"  # two shingles in turn, one of them once more than the other
    assert simhash.text_fingerprint(text.encode(), 3) % (1 << 64) == fingerprint(text)


def test_no_documents(no_documents):
    assert simhash.near_duplicates(no_documents).collect() == []
