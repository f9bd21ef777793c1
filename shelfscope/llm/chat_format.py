r"""Formatting conversations as training examples, one for each reply.

Every assistant turn becomes an example of its own: all turns before it as
context, and that reply as the only text to learn from. Turns after the last
reply follow in a closing example without a reply, so that the examples of a
conversation hold all of it.

A turn is written as ``<turn>role<text>what it says</turn>`` and a line break.
Where a role or text contains one of these three marks, a backslash follows the
``<``; a backslash is doubled. The marks of an example are thus always its own,
and every text can be read back as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

MARK = re.compile(r"<(?=turn>|text>|/turn>)")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)
REPLY = "assistant"
#: Characters of examples that are passed on together, unless a single one is longer.
BATCH_CHARS = 1 << 22


def escape(text: str) -> str:
    r"""The text without marks: ``\`` is doubled, and ``<turn>`` becomes ``<\turn>``."""
    return MARK.sub(r"<\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return ESCAPED.sub(r"\1", text) if "\\" in text else text


def written_turn(role: str | None, text: str | None) -> tuple[str, int, int]:
    """A turn as text, and where in it the escaped words of the speaker begin and end."""
    head, said = f"<turn>{escape(role or '')}<text>", escape(text or "")
    return f"{head}{said}</turn>\n", len(head), len(head) + len(said)


def read_turns(example: str) -> list[tuple[str, str]]:
    """Role and text of each turn of an example."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(example)]


def _in_turn(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, text: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of up to 10,000 rows and ``BATCH_CHARS`` characters in column ``text``."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text]) if text is not None else 0
        if len(held) == 10_000 or chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def reply_examples(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                   role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Training examples: ``conv_id``, ``example`` (from 0), ``text``, ``loss_begin``, ``loss_end`` and ``last``.

    The loss mask covers the code points from ``loss_begin`` up to
    ``loss_end``: the reply's own text, without marks. A closing example has
    null there. ``last`` marks each conversation's last example, which holds
    all of its turns.

    Turns are taken by number, those without one last; equal numbers by role
    and text. A null role or text is empty, repeated rows are repeated turns, and
    turns with a null ``conv_id`` form one conversation. Other columns are
    ignored. As every example repeats its context, a conversation's examples
    grow with the square of its turns; they are written one by one, so a task
    holds one conversation's text and never all of its examples. Examples of a
    conversation lie in one partition, in order.
    """
    chosen = turns.select(F.col(id_column).alias("conv_id"), F.col(turn_column).alias("turn"),
                          F.coalesce(role_column, F.lit("")).alias("role"), F.coalesce(text_column, F.lit("")).alias("text"))
    id_type = chosen.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(id_type)), ("example", pa.int32()), ("text", pa.string()),
                        ("loss_begin", pa.int64()), ("loss_end", pa.int64()), ("last", pa.bool_())])

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conversation, parts, length, number, reply = None, [], 0, 0, None
        for conv_id, role, text in _in_turn(batches):
            if parts and conv_id != conversation:
                yield conversation, number, "".join(parts), *(reply or (None, None)), True
                parts, length, number, reply = [], 0, 0, None
            elif reply:
                parts = ["".join(parts)]
                yield conversation, number, parts[0], *reply, False
                number, reply = number + 1, None
            written, begin, end = written_turn(role, text)
            reply = (length + begin, length + end) if role == REPLY else None
            conversation, length = conv_id, length + len(written)
            parts.append(written)
        if parts:
            yield conversation, number, "".join(parts), *(reply or (None, None)), True

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(examples(batches), schema, text=2)

    ordered = (chosen.repartition("conv_id")
               .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(
        convert, f"conv_id {id_type.simpleString()}, example int, text string, loss_begin bigint, loss_end bigint, last boolean")


def read_back(examples: DataFrame) -> DataFrame:
    """What :func:`reply_examples` wrote, read from its examples alone.

    One row per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (of
    each turn's role, line break, text and line break), ``loss_chars`` and
    ``loss_sha256`` (of all text under the loss mask, in order) and
    ``formatted_chars`` (of all examples). Examples must come as
    ``reply_examples`` returns them.
    """
    id_type = examples.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(id_type)), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        learnt, loss_chars, chars = sha256(), 0, 0
        for conv_id, text, begin, end, last in _in_turn(batches):
            chars += len(text)
            if begin is not None:
                reply = unescape(text[begin:end])
                learnt.update(reply.encode())
                loss_chars += len(reply)
            if last:
                turns, whole = read_turns(text), sha256()
                for role, said in turns:
                    whole.update(f"{role}\n{said}\n".encode())
                yield conv_id, len(turns), whole.hexdigest(), loss_chars, learnt.hexdigest(), chars
                learnt, loss_chars, chars = sha256(), 0, 0

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(summaries(batches), schema)

    return examples.select("conv_id", "text", "loss_begin", "loss_end", "last").mapInArrow(
        convert, f"conv_id {id_type.simpleString()}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                 "loss_sha256 string, formatted_chars bigint")
