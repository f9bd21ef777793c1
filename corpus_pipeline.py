"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents kept so far and the folder of
tables, and returns the documents it keeps. ``run`` writes the result of every
stage to the shared folder and reads it again for the next one, so that a lost
executor never sets the job back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.checkpoints import stored
from shelfscope.llm.decontamination import remove_contamination
from shelfscope.llm.jobs import learned_lexicon
from shelfscope.llm.line_templates import drop_recurring_lines
from shelfscope.llm.mixing import mix_sources
from shelfscope.llm.simhash import near_duplicates
from shelfscope.llm.toxicity import toxicity_score

#: Score from which a document is rejected.
TOXIC = 0.5


def _measured(documents: DataFrame) -> DataFrame:
    """The documents with the length of their present texts in ``n_chars``."""
    return documents.withColumn("n_chars", F.char_length("text").cast("bigint"))


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit; null and empty texts stay."""
    return docs.where(toxicity_score(F.col("text"), learned_lexicon(spark, sf_dir)) < TOXIC)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that occurred before in another document or line."""
    return _measured(drop_recurring_lines(docs)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id. Rows with a null id stay."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that they share with benchmark items."""
    return _measured(remove_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their number of words and the pieces that the mix takes of them.

    ``pieces`` lists ``slot``, ``slot_word``, ``first_word`` and ``words``: in
    order of the first two, the pieces of all documents are the mix. It is
    empty where none is taken.
    """
    _, totals = mix_sources(docs)
    taken = totals.select(F.col("doc_id").alias("__id"), F.col("source").alias("__source"),
                          "size", "source_size", "target", "taken", "pieces")
    return (docs.drop("size", "source_size", "target", "taken", "pieces")
            .join(taken, F.col("doc_id").eqNullSafe(F.col("__id")) & F.col("source").eqNullSafe(F.col("__source")))
            .drop("__id", "__source"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a folder of tables after all stages."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        documents = stored(stage(spark, documents, sf_dir))
    return documents
