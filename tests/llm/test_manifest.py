import hashlib

import pytest
from pyspark.sql import functions as F

from shelfscope.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def up(nodes):
    """All levels of the tree over ``nodes``, lowest first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


@pytest.fixture(scope="module")
def rows(spark):
    sizes = {"many": 600, "few": 16, None: 17, "": 1, "Zoë": 2}
    values = [(i, source, None if i % 7 == 0 else f"text {i} é", "kept", 1.5) for source, size in sizes.items() for i in range(size)]
    values += [(None, "few", "no id", "kept", 1.5), (3, "few", "text 3 é", "kept", 1.5), (3, "few", "another", "kept", 1.5)]
    return spark.createDataFrame(values, "doc_id bigint, source string, text string, root string, digest double").repartition(7)


@pytest.mark.parametrize("block_digits", [1, 2, 3])
def test_every_level_matches_a_plain_tree(rows, monkeypatch, block_digits):
    monkeypatch.setattr(manifest, "BLOCK_DIGITS", block_digits)
    columns = ["doc_id", "source", "text"]
    found = manifest.dataset_manifest(rows, columns, keep=["root"]).select(
        "*", manifest.proof_root(F.col("leaf"), F.col("proof")).alias("folded"))
    assert found.columns[:6] == ["doc_id", "leaf", "subroot", "root", "proof", "root"]
    found = [tuple(r) for r in found.collect()]
    leaf = lambda r: sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.text)])
    sources = {}
    for row in rows.collect():
        sources.setdefault(row.source, []).append(((row.doc_id is not None, row.doc_id or 0), leaf(row), row.doc_id))
    subroots = {source: up([digest for _, digest, _ in sorted(group)])[-1][0] for source, group in sources.items()}
    top = up([subroots[s] for s in sorted(sources, key=lambda s: (s is not None, (s or "").encode()))])[-1][0]
    expected = sorted((str(doc_id), digest, subroots[source]) for source, group in sources.items() for _, digest, doc_id in group)
    assert sorted((str(r[0]), r[1], r[2]) for r in found) == expected
    assert {r[3] for r in found} == {r[6] for r in found} == {top} and {r[5] for r in found} == {"kept"}


def test_a_changed_row_or_proof_leads_to_another_root(rows):
    found = manifest.dataset_manifest(rows, ["doc_id", "text"]).where("doc_id = 5").limit(1)
    changed = found.select("root", manifest.proof_root(manifest.row_digest(F.lit(5), F.lit("text 5 e")), F.col("proof")).alias("row"),
                           manifest.proof_root(F.col("leaf"), F.reverse("proof")).alias("proof")).first()
    assert changed.root not in (changed.row, changed.proof)


def test_one_row_and_an_empty_table(rows):
    one = manifest.dataset_manifest(rows.where("source = ''"), ["text"]).first()
    assert (one.leaf, one.proof) == (one.root, []) and one.leaf == one.subroot == sha("-")
    assert manifest.dataset_manifest(rows.where("doc_id < 0"), ["text"]).collect() == []
