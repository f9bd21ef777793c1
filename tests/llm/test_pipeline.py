"""The stages from raw documents to the mix."""

import corpus_pipeline
from shelfscope.llm.mixing import mix_sources


def test_stages_keep_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = documents
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, stage(spark, kept, folder).cache()
        assert kept.columns[:len(documents.columns)] == documents.columns
        assert 0.7 * before.count() <= kept.count() <= before.count(), name
    assert {"size", "target", "taken"} <= set(kept.columns)


def test_the_mix_can_be_read_from_the_result(spark):
    documents = spark.range(60).selectExpr(
        "id as doc_id", "if(id % 3 = 0, 'a', 'b') as source", "repeat('word ', int(50 + id * 7)) as text")
    rows = corpus_pipeline.mix(spark, documents, "").collect()
    found = sorted((p.slot, p.slot_word, r.doc_id, r.source, p.first_word, p.words) for r in rows for p in r.pieces)
    assert found == sorted(map(tuple, mix_sources(documents)[0].collect()))
    assert len({piece[:2] for piece in found}) == len(found)
    assert len(rows) == 60 and all(r.taken == sum(p.words for p in r.pieces) for r in rows)
