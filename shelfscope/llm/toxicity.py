"""Toxicity scores from a weighted lexicon that is learned from labelled texts.

Texts are folded first, so that look-alike letters and digits written for
letters don't hide a word. The lexicon holds word beginnings with weights; an
Aho-Corasick automaton finds all of them in one pass over a text. Hits inside
an exception phrase don't count. The sum of weights, set against the length of
the text, gives the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from unicodedata import normalize

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.checkpoints import stored

#: Letters of other scripts and digits, and the Latin letter that each stands for. 1, I and l look alike, so l counts as i.
LOOK_ALIKES = (
    ("аɑα@4", "a"), ("сϲ", "c"), ("ԁ", "d"), ("еε3", "e"), ("һ", "h"), ("іιıl1", "i"), ("ј", "j"), ("кκ", "k"),
    ("м", "m"), ("оοσ0", "o"), ("рρ", "p"), ("ѕ5$", "s"), ("тτ7", "t"), ("υ", "u"), ("ѵν", "v"), ("хχ", "x"), ("уγ", "y"),
)
FOLDED = {ord(char): " " for char in "\t\n\v\f\r!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~"}
FOLDED |= {ord(char): letter for chars, letter in LOOK_ALIKES for char in chars}
#: Soft hyphens and characters without width.
FOLDED |= {code: None for code in (0xAD, *range(0x200B, 0x2010), *range(0x2060, 0x2065), *range(0xFE00, 0xFE10), 0xFEFF)}
#: Harmless phrases around words that are also used as insults.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "pathetic fallacy")
#: Letters of a word beginning that can become a lexicon entry.
LENGTHS = range(3, 13)


def folded(text: str | None) -> str:
    """Lower-cased text with look-alikes replaced and one space before and after all words.

    Full-width, circled and other styled letters count as the plain ones.
    """
    text = text or ""
    return f" {(text if text.isascii() else normalize('NFKC', text)).lower().translate(FOLDED)} "


@dataclass
class Lexicon:
    """Weights of word beginnings, exception phrases and the line that turns features into a score."""

    weights: dict[str, float]
    exceptions: Iterable[str] = EXCEPTIONS
    line: tuple[float, float, float] = (-4.0, 1.0, 20.0)
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    @property
    def automaton(self) -> ahocorasick.Automaton:
        """Built once in each process."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for phrase in self.exceptions:
                entry = folded(phrase)[:-1]
                self._automaton.add_word(entry, (len(entry), None))
            for entry, weight in self.weights.items():
                self._automaton.add_word(f" {entry}", (len(entry) + 1, weight))
            if not len(self._automaton):
                self._automaton.add_word("\0", (1, 0.0))
            self._automaton.make_automaton()
        return self._automaton

    def _total(self, plain: str) -> float:
        """Sum of weights of a folded text."""
        best: dict[int, float] = {}
        excepted: set[int] = set()
        for end, (length, weight) in self.automaton.iter(plain):
            start = end - length + 1
            if weight is None:
                excepted.update(range(start, end))
            elif weight > best.get(start, 0.0):
                best[start] = weight
        return sum(w for at, w in best.items() if at not in excepted)

    def features(self, text: str | None) -> tuple[float, float]:
        """Sum of weights, and the same for each of the words (20 added, so that one hit in a short text isn't all)."""
        plain = folded(text)
        total = self._total(plain)
        return math.log1p(total), total / (20 + len(plain.split())) if total else 0.0

    def score(self, text: str | None) -> float:
        """From 0 to 1; higher means more likely toxic."""
        base, by_sum, by_rate = self.line
        total, rate = self.features(text)
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, base + by_sum * total + by_rate * rate))))


def _beginnings(text: str | None) -> set[str]:
    return {word[:n] for word in set(folded(text).split()) for n in LENGTHS if n <= len(word)}


def _document_counts(labelled: DataFrame, wanted: frozenset[str] | None) -> DataFrame:
    """In how many toxic and other texts each word beginning occurs: ``entry``, ``toxic``, ``other``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, other = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                found = _beginnings(text.as_py())
                (toxic if label.as_py() else other).update(found if wanted is None else found & wanted)
        entries = list(toxic | other)
        yield pa.RecordBatch.from_arrays(
            [pa.array(entries, pa.string()), pa.array([toxic[e] for e in entries], pa.int64()),
             pa.array([other[e] for e in entries], pa.int64())], names=["entry", "toxic", "other"])

    return (labelled.select("text", "toxic").mapInArrow(count, "entry string, toxic bigint, other bigint")
            .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def _chosen(counts: dict[str, tuple[float, int]]) -> dict[str, float]:
    """The entries to keep of ``{beginning: (weight, toxic texts)}``.

    A beginning gives way to a longer one found in nearly all of the same
    texts, and a longer one to a beginning that says as much.
    """
    covered = {entry[:-1] for entry, (_, texts) in counts.items()
               if texts >= 0.9 * counts.get(entry[:-1], (0, math.inf))[1]}
    kept: dict[str, float] = {}
    for entry in sorted((e for e in counts if e not in covered), key=lambda e: (len(e), e)):
        weight = counts[entry][0]
        if all(kept.get(entry[:n], -math.inf) < weight - 0.7 for n in range(1, len(entry))):
            kept[entry] = weight
    return kept


def _fitted_line(features: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a small penalty, by Newton's method."""
    rows = np.column_stack([np.ones(len(features)), features])
    line = np.zeros(3)
    penalty = np.diag([1e-6, 1e-2, 1e-4])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        gradient = rows.T @ (chance - toxic) + penalty @ line
        curvature = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty
        step = np.linalg.solve(curvature, gradient)
        line -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(x) for x in line)


def learn_lexicon(labelled: DataFrame, least_texts: int = 4, least_weight: float = 2.0,
                  exceptions: Iterable[str] = EXCEPTIONS) -> Lexicon:
    """A lexicon from rows of ``text`` and ``toxic`` (0 or 1; rows with another label are ignored).

    Give it a bounded sample: a few ten thousand rows are plenty. Three
    quarters of the rows, by a hash of the text, supply the entries: word
    beginnings found in at least ``least_texts`` toxic texts and at least
    ``exp(least_weight)`` times as often as in others. The rest sets the score. All entries that qualify are used; their number is
    bounded by the sample alone.
    Without toxic or without other rows, the lexicon is empty and the scores
    are all low.
    """
    rows = stored(labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
                  .withColumn("part", F.pmod(F.xxhash64("text"), F.lit(4))))
    learning = rows.where("part > 0")
    sizes = {row.toxic: row["count"] for row in learning.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({}, exceptions)
    frequent = (_document_counts(learning.where("toxic = 1"), None).where(F.col("toxic") >= least_texts)
                .select("entry"))
    wanted = frozenset(row.entry for row in frequent.collect())
    counts = {}
    for row in _document_counts(learning, wanted).collect():
        weight = (math.log((row.toxic + 0.5) / (sizes[1] + 1)) - math.log((row.other + 0.5) / (sizes[0] + 1)))
        if weight >= least_weight:
            counts[row.entry] = (weight, row.toxic)
    lexicon = Lexicon(_chosen(counts), tuple(exceptions))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lexicon.features(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in found], pa.float64()), pa.array([b for _, b in found], pa.float64()),
                 batch.column(1)], names=["total", "rate", "toxic"])

    held = (rows.where("part = 0").select("text", "toxic")
            .mapInArrow(measure, "total double, rate double, toxic int").collect())
    if len({row.toxic for row in held}) == 2:
        table = np.array(sorted((row.total, row.rate, row.toxic) for row in held))
        lexicon.line = _fitted_line(table[:, :2], table[:, 2])
    return lexicon


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 to 1 of a whole text; a null or empty text has the score of a text without hits."""
    @F.udf("double", useArrow=True)
    def score(value: str | None) -> float:
        return lexicon.score(value)

    return score(text)
