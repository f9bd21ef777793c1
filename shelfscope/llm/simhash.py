"""Near-duplicate documents by SimHash fingerprints.

Texts that share most word shingles have fingerprints that differ in few bits.
Fingerprints within the maximum distance are linked, and documents whose
fingerprints are connected by links form one group.

Candidates meet through the pigeonhole principle: of ``radius + 2`` blocks of
bits, two fingerprints within the radius agree in at least two. Each pair of
blocks is a key, and only the fingerprints that share a key are compared, many
at once, on vertically stored bit planes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.checkpoints import checkpointed
from shelfscope.llm.components import connected_components

BITS = 64
LANES = 64
#: Shingles whose bits are counted at once; bounds the memory for very long texts.
COUNTED_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text, as a signed 64-bit number; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    shingles = zip(*(words[i:] for i in range(size)))
    ones = np.zeros(BITS, np.int64)
    for _ in range(0, total, COUNTED_AT_ONCE):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(s), 42) for s in islice(shingles, COUNTED_AT_ONCE)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` of every whole text.

    Words are separated by ASCII white space, A-Z count as a-z, and repeated
    shingles count each time. A shorter text is one shingle; a null, empty or
    blank text has the fingerprint 0.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(convert, f"doc_id {kind}, fingerprint bigint")


def _exceeding(planes: list[np.ndarray], queries: list[np.ndarray], radius: int) -> np.ndarray:
    """For each query and lane, a set bit where the distance exceeds the radius.

    ``planes[b]`` holds bit b of 64 fingerprints a word; ``queries[b]`` is all
    ones or zero. Counters are kept in carry-save form, one bit of all counts
    a word. Words of which every lane has exceeded the radius are abandoned.
    """
    shape = np.broadcast_shapes(planes[0].shape, queries[0].shape)
    result = np.full(shape, np.uint64(2 ** 64 - 1)).ravel()
    active = np.arange(result.size)
    start = (1 << max(1, radius.bit_length())) - 1 - radius
    counters = [np.full(active.size, np.uint64(2 ** 64 - 1) if start >> i & 1 else np.uint64(0))
                for i in range(max(1, radius.bit_length()))]
    over = np.zeros(active.size, np.uint64)
    for first in range(0, BITS, 8):
        for b in range(first, first + 8):
            carry = np.broadcast_to(planes[b], shape).ravel()[active] ^ np.broadcast_to(queries[b], shape).ravel()[active]
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            over |= carry
        keep = over != np.uint64(2 ** 64 - 1)
        if not keep.all():
            active, over, counters = active[keep], over[keep], [c[keep] for c in counters]
            if not active.size:
                break
    result[active] = over
    return result.reshape(shape)


def _masks(values: np.ndarray) -> list[np.ndarray]:
    """All ones where bit b is set, for each b."""
    return [np.uint64(0) - (values >> np.uint64(b) & np.uint64(1)) for b in range(BITS)]


def _link_small(values: np.ndarray, group: np.ndarray, starts: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is within the radius, in many groups of up to 64 values at once."""
    lane = np.uint64(1) << (np.arange(values.size) - starts[group]).astype(np.uint64)
    masks = _masks(values)
    planes = [np.bitwise_or.reduceat(mask & lane, starts)[group] for mask in masks]
    members = np.bitwise_or.reduceat(lane, starts)[group]
    near = ~_exceeding(planes, masks, radius) & members & ~lane
    open_rows = {int(i): int(near[i]) for i in np.flatnonzero(near)}
    while open_rows:
        root, row = next(iter(open_rows.items()))
        base = int(starts[group[root]])
        del open_rows[root]
        seen, todo = 1 << (root - base) | row, row
        while todo:
            at = base + (todo & -todo).bit_length() - 1
            todo &= todo - 1
            yield root, at
            fresh = open_rows.pop(at, 0) & ~seen
            seen, todo = seen | fresh, todo | fresh


def _link_large(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """The same in one larger group: a search from value to value over the bit planes of all."""
    padded = np.concatenate([values, np.zeros(-values.size % LANES, np.uint64)])
    lane = np.uint64(1) << (np.arange(padded.size) % LANES).astype(np.uint64)
    planes = [np.bitwise_or.reduce((mask & lane).reshape(-1, LANES), axis=1)[None, :] for mask in _masks(padded)]
    left = np.ones(padded.size, bool)
    left[values.size:] = False
    for root in range(values.size):
        if not left[root]:
            continue
        left[root] = False
        todo = np.array([root])
        while todo.size:
            queries, todo = todo[:LANES], todo[LANES:]
            over = _exceeding(planes, [m[:, None] for m in _masks(values[queries])], radius)
            near = np.bitwise_or.reduce(~over, axis=0)
            found = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little").astype(bool) & left)
            left[found] = False
            yield from ((root, int(at)) for at in found)
            todo = np.concatenate([todo, found])


def _link_groups(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with equal keys; the last columns hold the values."""
    def linked(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        sizes = np.diff(np.append(starts, values.size))
        pairs = [(int(s) + a, int(s) + b) for s, n in zip(starts[sizes > LANES], sizes[sizes > LANES])
                 for a, b in _link_large(values[s:s + n], radius)]
        small = np.repeat(sizes <= LANES, sizes)
        if small.any():
            rows, sizes = np.flatnonzero(small), sizes[sizes <= LANES]
            pairs += [(int(rows[a]), int(rows[b])) for a, b in _link_small(
                values[rows], np.repeat(np.arange(sizes.size), sizes), np.cumsum(sizes) - sizes, radius)]
        ends = np.array(pairs, np.int64).reshape(-1, 2)
        signed = values.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(signed[ends[:, 0]]), pa.array(signed[ends[:, 1]])],
                                          names=["node", "other"])

    rest: np.ndarray | None = None
    for batch in batches:
        rows = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64)
                                for i in range(batch.num_columns)])
        rows = rows if rest is None else np.concatenate([rest, rows])
        if not len(rows):
            continue
        whole = np.flatnonzero((rows[:, :-1] != rows[-1, :-1]).any(axis=1))
        cut = int(whole[-1]) + 1 if whole.size else 0
        if cut:
            yield linked(rows[:cut, :-1], np.ascontiguousarray(rows[:cut, -1]).view(np.uint64))
        rest = rows[cut:]
    if rest is not None and len(rest):
        yield linked(rest[:, :-1], np.ascontiguousarray(rest[:, -1]).view(np.uint64))


def fingerprint_links(distinct: DataFrame, radius: int = 3, largest_group: int = 16384) -> DataFrame:
    """Links ``node``, ``other`` that connect all fingerprints within the radius.

    ``distinct`` has one row per ``fingerprint``. Not every pair within the
    radius is listed, but whatever such pairs connect is connected. A key
    shared by more than ``largest_group`` fingerprints is dealt out in parts,
    of which each two meet in one task.
    """
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, (a, b) in enumerate(combinations(range(blocks), 2)):
        mask = sum(1 << bit for i in (a, b) for bit in range(edges[i], edges[i + 1]))
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(number).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bits")))
    keyed = distinct.select("fingerprint", F.inline(F.array(*keys)))
    shared = keyed.groupBy("blocks", "bits").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(2 * F.col("size") / largest_group) if largest_group else F.lit(1)
    dealt = (keyed.join(shared, ["blocks", "bits"])
             .withColumn("parts", F.when(F.col("size") > largest_group, parts).otherwise(1).cast("int"))
             .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("blocks", "bits", F.least("part", "with").alias("low"),
                     F.greatest("part", "with").alias("high"), "fingerprint"))
    order = ["blocks", "bits", "low", "high"]
    return (dealt.repartition(*order).sortWithinPartitions(*order, "fingerprint")
            .mapInArrow(lambda batches: _link_groups(batches, radius), "node bigint, other bigint"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 3,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id among the documents that can be reached
    over fingerprints at most ``radius`` bits apart, the document itself
    included. Texts without words have equal fingerprints and so form one
    group. Rows with a null id belong to their group but never name it; a
    group of only such rows has a null ``component_id``. Other columns of
    ``documents`` are ignored.
    """
    prints = checkpointed(fingerprints(documents, shingle_words, id_column, text_column))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    reached = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    classes = (distinct.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    named = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = classes.join(named, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")
