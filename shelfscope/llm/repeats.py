"""Removing text that occurred before, byte for byte, by maximal repeats.

Every string of ``length`` bytes contains an anchor: the 16-byte string with
the smallest hash in it. Equal strings have equal anchors, so all occurrences
of a repeat meet where their anchor is dealt to. An anchor travels with its
surroundings, the bytes that any such string around it can cover.

Surroundings that are equal as a whole are told by their digest. The others are
put in suffix order; a scan over the common prefixes of neighbours gives the
repeats that can't be extended to either side, with all their occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfscope.llm.checkpoints import stored

ANCHOR = 16
MULTIPLIER = 0x9E3779B97F4A7C15
WORD = 1 << 64
LOW = np.uint64(0xFFFFFFFF)
#: Anchors of one kind that are compared in one task; more are dealt out in parts, of which each two meet.
LARGEST_GROUP = 8192
#: Surroundings that are put in suffix order together, if their anchors allow.
COMPARED_AT_ONCE = 8192


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes along the last axis, put together from those of half the length."""
    part, size = data.astype(np.uint64) + np.uint64(1), 1
    whole, done = None, 0
    while True:
        if length & size:
            count = data.shape[-1] - done - size + 1
            following = part[..., done:done + count]
            whole = following if whole is None else whole[..., :count] * np.uint64(pow(MULTIPLIER, size, WORD)) + following
            done += size
        if done == length:
            return whole
        part = part[..., :-size] * np.uint64(pow(MULTIPLIER, size, WORD)) + part[..., size:]
        size *= 2


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all strings of ``length`` bytes in a text."""
    window = length - ANCHOR + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = string_hashes(np.frombuffer(data, np.uint8), ANCHOR)
    order = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    smallest = order & ~LOW | np.arange(order.size, dtype=np.uint64)  # equal hashes: the first
    size = 1
    while size * 2 <= window:
        smallest = np.minimum(smallest[:-size], smallest[size:])
        size *= 2
    if size < window:
        smallest = np.minimum(smallest[:size - window], smallest[window - size:])
    positions = (smallest & LOW).astype(np.int64)
    positions = positions[np.concatenate([[True], positions[1:] != positions[:-1]])]
    return positions, hashes[positions]


def _anchor_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row per anchor; of equal surroundings in a batch, all but the first are done (``again``)."""
    for batch in batches:
        positions, hashes, digests, rows = [], [], [], []
        for row, text in enumerate(batch.column(1)):
            data = text.as_py() or b""
            at, value = anchors(data, length)
            positions.append(at)
            hashes.append(value)
            digests.append(np.fromiter((xxhash.xxh64_intdigest(data[max(0, p + ANCHOR - length):p + length])
                                        for p in at.tolist()), np.uint64, at.size))
            rows.append(np.full(at.size, row))
        if not rows:
            continue
        position, anchor, digest, row = (np.concatenate(x) for x in (positions, hashes, digests, rows))
        by_id = np.argsort(np.asarray(batch.column(0).to_pylist(), object), kind="stable")
        place = np.empty(by_id.size, np.int64)
        place[by_id] = np.arange(by_id.size)
        order = np.lexsort((position, place[row], digest, anchor))
        again = np.zeros(order.size, bool)
        again[order[1:]] = (anchor[order[1:]] == anchor[order[:-1]]) & (digest[order[1:]] == digest[order[:-1]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64)), batch.column(0).take(pa.array(row)),
             pa.array(position.astype(np.int32)), pa.array(again)], names=["anchor", "digest", "doc_id", "position", "again"])


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted anchors, those that occur elsewhere; ``again`` if their whole surroundings occurred before."""
    waiting = None  # the first surroundings of an anchor, until there are others
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, digest = (batch.column(i).to_numpy() for i in (0, 1))
        done = batch.column(4).to_numpy(zero_copy_only=False)
        before = np.concatenate([[last[0] if last else ~anchor[0]], anchor[:-1]])
        new_anchor = anchor != before
        same = ~new_anchor & (digest == np.concatenate([[last[1] if last else 0], digest[:-1]]))
        fresh = np.flatnonzero(~same & ~done)
        follows = np.zeros(anchor.size, bool)
        follows[fresh[:-1]] = ~new_anchor[fresh[1:]] & (anchor[fresh[1:]] == anchor[fresh[:-1]])
        if waiting is not None and fresh.size:
            if anchor[fresh[0]] == waiting[0][0].as_py():
                yield pa.RecordBatch.from_arrays(waiting, names=batch.schema.names)
            waiting = None
        keep = done | same | ~new_anchor | follows
        again = done | same
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(again)], names=batch.schema.names).filter(pa.array(keep))
        if fresh.size and not keep[fresh[-1]]:
            waiting = [batch.column(i).slice(int(fresh[-1]), 1) for i in range(5)]
        last = anchor[-1], digest[-1]


def _repeated_prefixes(pieces: list[bytes], length: int) -> Iterator[list[tuple[int, int]]]:
    """Suffixes (piece, offset) by their first ``length`` bytes, where several agree in them.

    Left out are those of which all can be extended to the left by the same byte.
    """
    width = 2 * length - ANCHOR
    table = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
    prefixes = string_hashes(table, length)
    columns = prefixes.shape[1]
    sizes = np.array([len(p) for p in pieces])
    suffixes = np.flatnonzero((np.arange(columns)[None, :] + length <= sizes[:, None]).ravel())
    if not suffixes.size:
        return
    prefixes = prefixes.ravel()[suffixes]
    order = np.argsort(prefixes)
    suffixes, prefixes = suffixes[order], prefixes[order]
    previous = np.where(suffixes % columns, table[suffixes // columns, suffixes % columns - 1].astype(np.int64), -1)
    starts = np.flatnonzero(np.concatenate([[True], prefixes[1:] != prefixes[:-1]]))
    ends = np.append(starts[1:], suffixes.size)
    low, high = np.minimum.reduceat(previous, starts), np.maximum.reduceat(previous, starts)
    wanted = (ends - starts > 1) & ((low < high) | (low < 0))
    for start, end in zip(starts[wanted].tolist(), ends[wanted].tolist()):
        yield [divmod(s, columns) for s in suffixes[start:end].tolist()]


class Repeat(NamedTuple):
    """A repeat that can't be extended to either side.

    An occurrence is the number of a piece and an offset. ``later`` are those
    for which this is the longest repeat that occurred before. All occurrences
    are the suffixes from ``left`` to ``right`` of ``suffixes``, which end with
    the same two numbers.
    """

    size: int
    first: tuple[int, int]
    later: list[tuple[int, int]]
    suffixes: list[tuple[bytes, int, int]]
    left: int
    right: int


def maximal_repeats(pieces: list[bytes], places: list[tuple], length: int) -> Iterator[Repeat]:
    """The maximal repeats of at least ``length`` bytes; ``places`` says where each piece begins (text, offset).

    Scans the common prefixes of neighbours in suffix order with a stack of
    open intervals. An interval is a repeat if its occurrences follow different
    bytes; the start of a piece differs from everything.
    """
    mixed = object()
    for run in _repeated_prefixes(pieces, length):
        suffixes = sorted((pieces[piece][offset:], piece, offset) for piece, offset in run)
        where = [(*places[piece][:-1], places[piece][-1] + offset) for _, piece, offset in suffixes]
        stack: list[list] = []  # common prefix, first suffix, earliest suffix, byte before, suffixes with an earlier one
        for i, (text, piece, offset) in enumerate(suffixes):
            common = 0
            if i + 1 < len(suffixes):
                size = min(len(text), len(suffixes[i + 1][0]))
                different = int.from_bytes(text[:size]) ^ int.from_bytes(suffixes[i + 1][0][:size])
                common = size - (different.bit_length() + 7) // 8
                common = common if common >= length else 0
            left, earliest, before = i, i, pieces[piece][offset - 1] if offset else mixed
            while stack and stack[-1][0] >= common and stack[-1][0]:
                top = stack[-1]
                later, top[2] = (earliest, top[2]) if where[top[2]] <= where[earliest] else (top[2], earliest)
                top[3] = before if top[3] == before else mixed
                if where[later] != where[top[2]]:
                    top[4].append(later)
                if top[0] == common:
                    break
                size, left, earliest, before, found = stack.pop()
                if before is mixed and found:
                    yield Repeat(size, suffixes[earliest][1:], [suffixes[n][1:] for n in found], suffixes, left, i)
            else:
                if common:
                    stack.append([common, left, earliest, before, []])


def repeat_groups(documents: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """Strings that occurred before, among different surroundings: ``repeat``, ``occurrences``, ``size``, ``doc_id``, ``begin``.

    Offsets are in bytes. ``repeat`` is a digest of the repeated bytes, which
    occur ``occurrences`` times where they were compared. Every place is listed
    once, with the longest repeat of which it isn't the first occurrence.
    """
    id_type = documents.schema["doc_id"].dataType
    name, arrow_id = id_type.simpleString(), to_arrow_type(id_type)
    different = shared.where("not again")
    hot = (different.groupBy("anchor").agg(F.count("*").alias("times")).where(F.col("times") > LARGEST_GROUP)
           .select("anchor", F.ceil(2 * F.col("times") / LARGEST_GROUP).cast("int").alias("parts")))
    wanted = (different.join(hot, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
              .groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "position", "parts")).alias("anchors")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [], [])
            for row, (text, found) in enumerate(zip(batch.column(1), batch.column(2))):
                data = text.as_py()
                for item in found.as_py():
                    begin = max(0, item["position"] + ANCHOR - length)
                    for column, value in zip(out, (item["anchor"], item["parts"], row, begin,
                                                   data[begin:item["position"] + length])):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32()), batch.column(0).take(pa.array(out[2], pa.int64())),
                 pa.array(out[3], pa.int32()), pa.array(out[4], pa.binary())],
                names=["anchor", "parts", "doc_id", "begin", "piece"])

    pieces = (documents.join(wanted, "doc_id").select("doc_id", "text", "anchors")
              .mapInArrow(cut, f"anchor bigint, parts int, doc_id {name}, begin int, piece binary")
              .withColumn("part", F.pmod(F.xxhash64("doc_id", "begin"), "parts").cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("anchor", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"),
                      "doc_id", "begin", "piece"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns))
            while len(held) > COMPARED_AT_ONCE:
                cut_at = next((i for i in range(COMPARED_AT_ONCE, len(held)) if held[i][:3] != held[i - 1][:3]), None)
                if cut_at is None:
                    break
                yield found_in(held[:cut_at])
                held = held[cut_at:]
        if held:
            yield found_in(held)

    def found_in(rows: list[tuple]) -> pa.RecordBatch:
        out: dict[tuple, tuple] = {}
        texts = [row[5] for row in rows]
        for found in maximal_repeats(texts, [row[3:5] for row in rows], length):
            piece, offset = found.first
            repeat = xxhash.xxh64_intdigest(texts[piece][offset:offset + found.size]) - (1 << 63)
            for piece, offset in found.later:
                place = rows[piece][3], rows[piece][4] + offset
                if place not in out or out[place][2] < found.size:
                    out[place] = repeat, found.right - found.left + 1, found.size, *place
        columns = list(zip(*out.values())) or [()] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), arrow_id, pa.int32()))],
            names=["repeat", "occurrences", "size", "doc_id", "begin"])

    keys = ["anchor", "low", "high"]
    return (pieces.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(compare, f"repeat bigint, occurrences int, size int, doc_id {name}, begin int"))


def remove_repeats(documents: DataFrame, length: int = 100, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Each document without the bytes of strings that occurred before.

    A byte is removed if it lies in a string of ``length`` bytes that also
    starts earlier: in a document with a smaller id, or earlier in the same
    one. Strings never cross documents and are judged on the texts as given.
    Returns ``doc_id``, ``n_bytes``, ``spans`` (byte ranges removed, merged)
    and ``kept_sha256``, a digest of the bytes that stay.

    Null texts are empty. Ids must be unique; rows with a null id are returned
    with nothing removed and never count as earlier. Other columns are ignored.
    """
    every = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    texts = every.where("doc_id is not null")
    id_type = every.schema["doc_id"].dataType.simpleString()
    schema = f"anchor bigint, digest bigint, doc_id {id_type}, position int, again boolean"
    dealt = F.when(F.col("again"), F.xxhash64("doc_id", "position")).otherwise(F.col("anchor"))
    shared = stored(texts.mapInArrow(lambda b: _anchor_rows(b, length), schema)
                    .repartition(dealt).sortWithinPartitions("again", "anchor", "digest", "doc_id", "position")
                    .mapInArrow(_shared_anchors, schema).drop("digest"))
    whole = shared.where("again").select(
        "doc_id", F.greatest(F.col("position") + ANCHOR - length, F.lit(0)).alias("begin"),
        (F.col("position") + length).alias("end"))
    partial = (repeat_groups(texts, shared, length)
               .select("doc_id", "begin", (F.col("begin") + F.col("size")).alias("end")))
    spans = whole.unionByName(partial).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("found"))
    joined = texts.join(spans, "doc_id", "left").select("doc_id", "text", "found")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, merged, digests = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = text.as_py() or b""
                ranges: list[list[int]] = []
                for span in sorted((s["begin"], min(s["end"], len(data))) for s in found.as_py() or []):
                    if ranges and span[0] <= ranges[-1][1]:
                        ranges[-1][1] = max(ranges[-1][1], span[1])
                    else:
                        ranges.append(list(span))
                kept, at = hashlib.sha256(), 0
                for begin, end in ranges:
                    kept.update(data[at:begin])
                    at = end
                kept.update(data[at:])
                sizes.append(len(data))
                merged.append([{"begin": b, "end": e} for b, e in ranges])
                digests.append(kept.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(merged, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))), pa.array(digests, pa.string())],
                names=["doc_id", "n_bytes", "spans", "kept_sha256"])

    without_id = every.where("doc_id is null").withColumn("found", F.lit(None).cast("array<struct<begin:int,end:int>>"))
    return joined.unionByName(without_id).mapInArrow(
        cut, f"doc_id {id_type}, n_bytes bigint, spans array<struct<begin:int,end:int>>, kept_sha256 string")
