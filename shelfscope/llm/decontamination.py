"""Finding and removing benchmark passages in training documents.

Training documents are indexed shard by shard: each task builds a full-text
index over the words of its documents and looks up every window of the
benchmark items in it. Only stretches that consist of benchmark words and are
long enough for the shortest window go into the index; a match can't lie
anywhere else.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.fm_index import FmIndex

#: Words of one index; bounds the memory of a task.
SHARD_WORDS = 1 << 20
#: Benchmark text that is searched for in one pass over the documents.
BLOCK_BYTES = 16 << 20
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

RESULT = ("struct<n_words:bigint,n_hit:bigint,spans:array<struct<begin:int,end:int>>,item_ids:array<string>>")


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters, digits and any other characters beyond ASCII."""
    return (text or b"").translate(WORD_BYTES).split()


class Phrases:
    """The distinct windows of a block of benchmark items, and the items that each window belongs to."""

    def __init__(self, items: list[tuple[str, bytes | None]], window: int) -> None:
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for name, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if words else 0):
                owners[tuple(words[start:start + size])].add(name)
        self.items = list(owners.values())
        self.lengths = np.array([len(w) for w in owners], np.int64)
        self.rows = np.zeros((len(owners), window), np.int64)
        for row, phrase in enumerate(owners):
            self.rows[row, :len(phrase)] = phrase
        self.shortest = int(self.lengths.min(initial=window))


def _stretches(numbers: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the runs of benchmark words of at least the shortest window."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (numbers > 0).view(np.int8), [0]])))
    starts, ends = edges[::2], edges[1::2]
    long_enough = ends - starts >= shortest
    return starts[long_enough], ends[long_enough]


def _matches(shard: list[tuple[int, int, np.ndarray]], phrases: Phrases) -> Iterator[tuple[int, int, int]]:
    """(document, word, phrase) of each occurrence in a shard of (document, first word, numbers)."""
    symbols = np.concatenate([np.append(numbers, 0) for _, _, numbers in shard])
    begins = np.cumsum([0] + [numbers.size + 1 for _, _, numbers in shard[:-1]])
    index = FmIndex(symbols, len(phrases.numbers))
    positions, found = index.locate(*index.search(phrases.rows, phrases.lengths))
    places = np.searchsorted(begins, positions, side="right") - 1
    for position, phrase, place in zip(positions, found, places):
        document, first, _ = shard[place]
        yield document, first + int(position - begins[place]), int(phrase)


def _character_spans(text: bytes, begins: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    """Code-point spans of the word ranges of a text."""
    raw = np.frombuffer(text.translate(WORD_BYTES), np.uint8)
    inside = ~np.isin(raw, np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8))
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.view(np.int8), [0]])))
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [{"begin": int(characters[edges[2 * b]]), "end": int(characters[edges[2 * e - 1]])} for b, e in zip(begins, ends)]


def _search(texts: list[bytes | None], phrases: Phrases) -> list[dict]:
    """The result struct of each text."""
    hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
    counts, shard, held = [], [], 0

    def search_shard() -> None:
        for document, word, phrase in _matches(shard, phrases):
            hits[document].append((word, phrase))

    for document, text in enumerate(texts):
        words = words_of(text)
        counts.append(len(words))
        numbers = np.fromiter(map(phrases.numbers.get, words, repeat(0)), np.int64, len(words))
        for start, end in zip(*_stretches(numbers, phrases.shortest)):
            shard.append((document, int(start), numbers[start:end]))
            held += int(end - start)
            if held >= SHARD_WORDS:
                search_shard()
                shard, held = [], 0
    if shard:
        search_shard()

    results = []
    for document, text in enumerate(texts):
        found = hits.get(document, [])
        spans, n_hit, items = [], 0, set()
        if found:
            change = np.zeros(counts[document] + 1, np.int64)
            places, which = np.array(found).T
            np.add.at(change, places, 1)
            np.add.at(change, places + phrases.lengths[which], -1)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], (np.cumsum(change) > 0).view(np.int8)])))
            n_hit = int((edges[1::2] - edges[::2]).sum())
            spans = _character_spans(text, edges[::2], edges[1::2])
            items = set().union(*(phrases.items[p] for p in set(which.tolist())))
        results.append({"n_words": counts[document], "n_hit": n_hit, "spans": spans, "item_ids": sorted(items)})
    return results


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes | None]]]:
    """The benchmark in blocks of bounded size, each small enough to send to every executor."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    for number in range(blocks):
        yield [(row.item_id, bytes(row.text)) for row in benchmark.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toLocalIterator()]


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                       text_column: str = "text", result: str = "contamination") -> DataFrame:
    """The documents with a struct column ``contamination`` that says what they share with the benchmark.

    A window is ``window`` consecutive words of a benchmark item (``item_id``,
    ``text``); an item of fewer words is one window, an item without words or
    text is ignored. A document word inside any occurrence of a window is hit. The
    struct has ``n_words``, ``n_hit``, ``spans`` (code-point ranges of hit
    words, merged) and ``item_ids`` (items with an occurring window, sorted).

    A null or empty text has no words and no hits. All rows and columns of
    ``documents`` stay; an existing column named like the result is replaced.
    The benchmark is searched for in blocks of 16 MB, one pass each, so its
    size is not limited.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.col("text").cast("binary").alias("text")).where("text is not null")
    parts = []
    rows = documents.drop(result)
    for number, block in enumerate(_blocks(items)):
        phrases = documents.sparkSession.sparkContext.broadcast(Phrases(block, window))
        parts.append(f"__{result}_{number}")
        rows = _with_matches(rows, phrases, text_column, parts[-1])
    if len(parts) == 1:
        return rows.withColumnRenamed(parts[0], result)
    return _merged(rows, parts, text_column, result)


def _with_matches(rows: DataFrame, phrases, text_column: str, name: str) -> DataFrame:
    """``rows`` with the result struct for one block of the benchmark."""
    schema = f"{name} {RESULT}"
    added = rows.sparkSession.createDataFrame([], schema).schema
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                      ("spans", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))),
                      ("item_ids", pa.list_(pa.string()))])
    keyed = rows.withColumn("__bytes", F.col(text_column).cast("binary"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _search(batch.column(batch.num_columns - 1).to_pylist(), phrases.value)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)],
                                             names=[*batch.schema.names[:-1], name])

    return keyed.mapInArrow(search, type(rows.schema)([*rows.schema.fields, *added.fields]))


def _merged(rows: DataFrame, parts: list[str], text_column: str, result: str) -> DataFrame:
    """One result struct from those of several blocks; without blocks, a struct of no hits."""
    def merge(text: bytes | None, found: list) -> dict:
        words = words_of(text)
        spans = sorted((s["begin"], s["end"]) for part in found for s in part["spans"])
        joined: list[list[int]] = []
        for begin, end in spans:
            if joined and begin <= joined[-1][1]:
                joined[-1][1] = max(end, joined[-1][1])
            else:
                joined.append([begin, end])
        whole = (text or b"").decode()
        n_hit = sum(len(words_of(whole[b:e].encode())) for b, e in joined)
        return {"n_words": len(words), "n_hit": n_hit, "spans": [{"begin": b, "end": e} for b, e in joined],
                "item_ids": sorted({i for part in found for i in part["item_ids"]})}

    merged = F.udf(merge, RESULT, useArrow=False)
    found = F.array(*parts) if parts else F.array().cast(f"array<{RESULT}>")
    return rows.withColumn(result, merged(F.col(text_column).cast("binary"), found)).drop(*parts)


def remove_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                         text_column: str = "text") -> DataFrame:
    """The documents with benchmark passages cut from their texts; every row and all columns stay."""
    found = find_contamination(documents, benchmark, window, text_column, "__contamination")
    spans = F.col("__contamination.spans")

    def kept(i):
        begin = F.when(i == 0, F.lit(0)).otherwise(F.element_at(spans, F.greatest(i, F.lit(1)))["end"])
        end = F.when(i == F.size(spans), F.char_length(text_column)).otherwise(
            F.element_at(spans, F.least(i + 1, F.size(spans)))["begin"])
        return F.substring(F.col(text_column), begin + 1, end - begin)

    cut = F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), kept), "")
    return (found.withColumn(text_column, F.when(F.size(spans) > 0, cut).otherwise(F.col(text_column)))
            .drop("__contamination"))
