"""Removing passages that occurred before, by hashing stretches of words.

Every text is normalised and cut into overlapping stretches of words. They begin
at words that their content chooses, so a passage is cut alike wherever it
stands: at the top of a page or in the middle of a sentence. The digests of all
stretches are grouped over all documents, and the earliest occurrence of each
stays. Later ones that overlap or touch form a passage, which is followed to its
true ends by comparing the few words beside it. Passages long enough are
reported with their offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfscope.llm.checkpoints import stored

MIX = np.uint64(0x9E3779B97F4A7C15)


def word_digests(text: str) -> np.ndarray:
    """A 64-bit digest of each word, without regard to case."""
    return pd.util.hash_array(np.array(text.lower().split(), dtype=object), categorize=False)


def chosen_stretches(words: np.ndarray, length: int, among: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words and digests of the stretches that stand for a text, and whether their content chose them.

    Of any ``among`` stretches in a row, the one with the least digest is chosen.
    Two texts that share ``length + among - 1`` words in a row thus share a chosen one.
    The first and last stretch are always taken, so that copies are covered whole.
    """
    count = len(words) - length + 1
    if count < among:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)
    digests = np.zeros(count, np.uint64)
    for i in range(length):
        digests = (digests ^ words[i:i + count]) * MIX
        digests ^= digests >> np.uint64(29)
    windows = np.lib.stride_tricks.sliding_window_view
    least = np.pad(windows(digests, among).min(axis=1), among - 1)
    chosen = windows(least, among).max(axis=1) == digests
    first = np.union1d(np.flatnonzero(chosen), [0, count - 1])
    return first, digests[first], chosen[first]


def _version(text: str) -> int:
    """The upper half of the places in a text. It tells texts with the same id apart."""
    return (pd.util.hash_array(np.array([text], dtype=object), categorize=False)[0] >> np.uint64(33)).item() << 32


def _stretches(texts: DataFrame, length: int, among: int) -> DataFrame:
    """``doc_id``, ``place``, ``digest`` and ``chosen`` of the stretches that stand for the texts."""
    id_type = texts.schema["doc_id"].dataType

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chosen_stretches(np.empty(0, np.uint64), length, among)]
            rows = [np.empty(0, np.int64)]
            for row, text in enumerate(batch.column("text")):
                text = text.as_py()
                first, *others = chosen_stretches(word_digests(text), length, among)
                found.append((first + _version(text), *others))
                rows.append(np.full(len(first), row))
            places, digests, chosen = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(np.concatenate(rows))).cast(to_arrow_type(id_type)),
                 pa.array(places), pa.array(digests.view(np.int64)), pa.array(chosen)],
                names=["doc_id", "place", "digest", "chosen"])

    return texts.mapInArrow(convert, f"doc_id {id_type.simpleString()}, place bigint, digest bigint, chosen boolean")


def _surroundings(texts: DataFrame, edges: DataFrame, reach: int) -> DataFrame:
    """The words beside the ``edges`` (``doc_id``, ``place``, ``onward``) of passages.

    ``words`` has the digests of up to ``reach`` words from the edge on, onward or
    backward, and ``offsets`` where the passage ends if it takes in none, one,
    two, ... of them.
    """
    @F.udf("array<struct<place:bigint,onward:boolean,words:array<bigint>,offsets:array<int>>>", useArrow=True)
    def look(text: str, edges: list) -> list[dict]:
        version, words, found = _version(text), word_digests(text).view(np.int64), []
        spans = np.fromiter((side for word in re.finditer(r"\S+", text) for side in word.span()), np.int32).reshape(-1, 2)
        for place, onward in (tuple(e.values()) if isinstance(e, dict) else tuple(e) for e in edges):
            at = place - version
            if not 0 <= at <= len(words):
                continue
            if onward:
                beside, offsets = words[at:at + reach], spans[at - 1:at + reach, 1]
            else:
                low = max(at - reach, 0)
                beside, offsets = words[low:at][::-1], spans[low:at + 1, 0][::-1]
            found.append({"place": place, "onward": onward, "words": beside.tolist(), "offsets": offsets.tolist()})
        return found

    wanted = edges.groupBy("doc_id").agg(F.collect_set(F.struct("place", "onward")).alias("edges"))
    return texts.join(wanted, "doc_id").select("doc_id", F.inline(look("text", "edges")))


def _joined(spans: DataFrame, *values: Column) -> DataFrame:
    """Spans from ``first`` to ``last`` (exclusive) that overlap or touch in a document, as one with the aggregated values."""
    in_order = W.partitionBy("doc_id").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(W.unboundedPreceding, -1))
    return (spans.withColumn("apart", F.when(F.col("first") <= reached, 0).otherwise(1))
            .withColumn("run", F.sum("apart").over(in_order.rowsBetween(W.unboundedPreceding, W.currentRow)))
            .groupBy("doc_id", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), *values).drop("run"))


def _shared(words: Column, others: Column) -> Column:
    """How many words at the beginning of both arrays are equal."""
    both = F.least(F.size(words), F.size(others))
    equal = F.zip_with(F.slice(words, F.lit(1), both), F.slice(others, F.lit(1), both), lambda a, b: a == b)
    differing = F.array_position(equal, F.lit(False)).cast("int")
    return F.when(differing == 0, both).otherwise(differing - 1)


def repeated_passages(documents: DataFrame, least_words: int = 20,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages to remove: ``doc_id``, ``begin``, ``end`` (code points), ``words`` and ``kept_doc_ids``.

    Every stretch of ``least_words`` words or more that occurred before is
    found, in order of document id and place, wherever its sentences and lines
    begin. Words are compared without regard to case and white space. Stretches
    that touch are one passage, also if they occurred in different documents.
    ``kept_doc_ids`` lists the documents in which they stay. The first and last
    words of a passage are those that it shares with the first of these.

    Null and empty texts have no passages. Rows with a null id are left alone.
    Of rows with equal ids, those with equal texts count as one; the others are
    compared like different documents. Other columns are ignored.
    """
    length = least_words // 2 + 1
    among = least_words + 1 - length
    texts = (documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
             .where("doc_id is not null and text is not null"))
    stretches = _stretches(texts, length, among)
    place = F.struct("doc_id", "place")
    kept = stored(stretches.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("latest"))
                  .where("kept != latest").drop("latest"))
    # A stretch that overlaps its own earlier occurrence would take words from it.
    apart = (F.col("doc_id") != F.col("kept.doc_id")) | ~(F.col("place") - F.col("kept.place")).between(0, length - 1)
    again = (stretches.join(kept, "digest").where(apart)
             .select("doc_id", F.col("place").alias("first"), (F.col("place") + length).alias("last"), "kept", "chosen"))
    runs = stored(_joined(again, F.min_by("kept", "first").alias("first_kept"), F.max_by("kept", "last").alias("last_kept"),
                          F.collect_set(F.when(F.col("chosen"), F.col("kept.doc_id"))).alias("kept_doc_ids")))

    ends = runs.select("doc_id", "first", F.inline(F.array(
        F.struct(F.col("first").alias("place"), F.lit(False).alias("onward"),
                 F.col("first_kept.doc_id").alias("kept_id"), F.col("first_kept.place").alias("kept_place")),
        F.struct(F.col("last").alias("place"), F.lit(True).alias("onward"),
                 F.col("last_kept.doc_id").alias("kept_id"), (F.col("last_kept.place") + length).alias("kept_place")))))
    kept_ends = ends.select(F.col("kept_id").alias("doc_id"), F.col("kept_place").alias("place"), "onward")
    beside = stored(_surroundings(texts, ends.select("doc_id", "place", "onward").unionByName(kept_ends), least_words))
    others = beside.select(F.col("doc_id").alias("kept_id"), F.col("place").alias("kept_place"), "onward", F.col("words").alias("kept_words"))
    more = _shared(F.col("words"), F.col("kept_words"))
    followed = (ends.join(beside, ["doc_id", "place", "onward"]).join(others, ["kept_id", "kept_place", "onward"])
                .select("doc_id", "first", "onward", more.alias("more"), F.get("offsets", more).alias("offset"))
                .groupBy("doc_id", "first").pivot("onward", [False, True]).agg(F.max("more").alias("more"), F.max("offset").alias("offset")))
    whole = (runs.join(followed, ["doc_id", "first"])
             .select("doc_id", (F.col("first") - F.col("false_more")).alias("first"), (F.col("last") + F.col("true_more")).alias("last"),
                     F.col("false_offset").alias("begin"), F.col("true_offset").alias("end"), "kept_doc_ids"))
    passages = _joined(whole, F.min("begin").alias("begin"), F.max("end").alias("end"),
                       F.array_sort(F.array_distinct(F.flatten(F.collect_list("kept_doc_ids")))).alias("kept_doc_ids"))
    return (passages.select("doc_id", "begin", "end", (F.col("last") - F.col("first")).cast("int").alias("words"), "kept_doc_ids")
            .where(F.col("words") >= least_words))
