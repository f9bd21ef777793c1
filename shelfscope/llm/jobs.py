"""One job for each question, over a folder of Parquet tables.

Each function takes a session and a folder that holds the tables
(``documents``, ``pages``, ``benchmark``, ``labels``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import (
    decontamination, line_templates, manifest, mixing, page_text, passages, periodicity, repeats, secrets, simhash, toxicity)

#: Labelled rows that the toxicity lexicon is learned from.
LABELLED_ROWS = 20_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(doc_id) -> F.Column:
    """A fifth of the documents, by a checksum of the id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def learned_lexicon(spark: SparkSession, folder: str, rows: int = LABELLED_ROWS) -> toxicity.Lexicon:
    """A toxicity lexicon from at most ``rows`` labelled documents outside the held-out fifth."""
    sample = (_table(spark, folder, "labels").where("toxic in (0, 1)").where(_fold(F.col("doc_id")) != 0)
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.learn_lexicon(documents.join(F.broadcast(sample), "doc_id"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it belongs to the held-out fifth."""
    lexicon = learned_lexicon(spark, folder)
    return (_table(spark, folder, "documents")
            .select("doc_id", (_fold(F.col("doc_id")) == 0).alias("held_out"),
                    toxicity.toxicity_score(F.col("text"), lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark items."""
    found = decontamination.find_contamination(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    hits = F.col("contamination")
    return found.select(
        "doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
        F.size(hits["item_ids"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hits["item_ids"], ","), 256).alias("items_sha256"),
        (hits["n_hit"] > 0).alias("contaminated"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    _, totals = mixing.mix_sources(_table(spark, folder, "documents"))
    return totals.select("doc_id", "size", "source_size", "target", "taken")


def find_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose template occurred before in another document or line, with where it stays."""
    return line_templates.recurring_lines(_table(spark, folder, "documents"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, tokens and keys in every document: their numbers by kind and their places."""
    found = F.col("found")
    place = lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("bigint")
    patterned = F.filter(found, lambda s: s["kind"] != "novel")
    return (_table(spark, folder, "documents")
            .select("doc_id", secrets.find_secrets(F.col("text")).alias("found"))
            .select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                    count("hex").alias("n_hex"),
                    F.sha2(F.array_join(F.transform(patterned, place), ","), 256).alias("base_sha256"),
                    F.array_join(F.transform(found, place), ",").alias("spans"),
                    count("novel").alias("n_novel")))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of every document that occurred in an earlier one, with their offsets."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return (_table(spark, folder, "pages")
            .select("page_id", "url", page_text.extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurred before in strings of 100 bytes, and a digest of the rest."""
    spans = F.col("spans")
    removed = F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, s: total + (s["end"] - s["begin"]))
    return repeats.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size(spans).cast("bigint").alias("n_spans"), "kept_sha256")


def describe_periodic_runs(documents: DataFrame) -> DataFrame:
    """Runs of periodically repeated words in every document: number, the one with most repeats, and digests."""
    run = "struct<start:bigint,length:bigint,period:bigint>"
    most = F.aggregate("found.runs", F.lit(None).cast(run), lambda best, r: F.when(
        best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best))
    lines = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (documents.select("doc_id", periodicity.periodic_runs(F.col("text")).alias("found"))
            .select("doc_id", F.size("found.runs").cast("bigint").alias("n_runs"), most.alias("most"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("found.text", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "most.start", "most.length", "most.period",
                    F.call_function("div", F.col("most.length") * 1000, F.col("most.period")).alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))


def verify_rows(documents: DataFrame, presented: str) -> DataFrame:
    """The manifest of all documents, and whether the rows presented for checking are part of it.

    ``presented`` names the column with the digest of the row that someone
    shows together with the document's proof.
    """
    proven = manifest.dataset_manifest(documents, keep=[presented])
    return (proven.withColumn("folded_root", manifest.proof_root(F.col(presented), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root",
                    F.sha2(F.array_join(manifest.proof_siblings(F.col("proof")), ""), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
