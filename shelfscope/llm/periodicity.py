"""Finding stretches of words that repeat with a period, by string synchronising sets.

Generators stuck in a loop, tables of one repeated row and pasted rulers show as
runs: stretches in which words a fixed distance apart are identical. For each
scale of 1, 2, 4, ... words, a synchronising set picks positions by the hashes of
the windows around them, so that equal surroundings have equal picks. Two
neighbouring picks with equal surroundings propose their distance as a period,
which is then followed to both ends. Regions already known to repeat with a
much smaller period are left out of the picks; their period was found at an
earlier scale.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run holds its period at least so many times.
LEAST_REPEATS = 4
#: A run has at least so many words.
LEAST_WORDS = 6
#: Texts are searched together up to so many words; a longer one is searched alone.
WORDS_AT_ONCE = 1 << 19
NONE = np.iinfo(np.uint64).max


def _wider(names: np.ndarray, width: int) -> np.ndarray:
    """Numbers of windows of twice the ``width``, from those of the width; -1 where a window occurs once."""
    wider = np.full(len(names), -1)
    starts = np.flatnonzero((names[:-width] >= 0) & (names[width:] >= 0))
    _, same, times = np.unique(names[starts] * (len(names) + 1) + names[starts + width], return_inverse=True, return_counts=True)
    repeated = times[same] > 1
    wider[starts[repeated]] = same[repeated]
    return wider


def _synchronised(windows: np.ndarray, width: int, runs: np.ndarray) -> np.ndarray:
    """Positions whose window, or the one ``width`` on, has the least hash of all windows between."""
    hashes = np.where(windows >= 0, windows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(0x5851F42D4C957F2D), NONE)
    start, end, period = runs.T
    periodic = (period * LEAST_REPEATS <= width) & (end - start >= width)
    if periodic.any():
        edges = np.zeros(len(windows) + 1, np.int64)
        np.add.at(edges, start[periodic], 1)
        np.add.at(edges, end[periodic] - width + 1, -1)
        hashes[np.cumsum(edges[:-1]) > 0] = NONE
    least, reach = hashes, 1
    while reach < width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least != NONE) & ((hashes[:len(least)] == least) | (hashes[width:][:len(least)] == least)))


def _matching(names: Sequence[np.ndarray], place: np.ndarray, distance: np.ndarray, forward: bool) -> np.ndarray:
    """How far from each place on the words equal those ``distance`` later, forward or backward."""
    size, far = len(names[0]), np.zeros(len(place), np.int64)
    for level in reversed(range(len(names))):
        going = np.arange(len(place))
        while len(going):
            left = place[going] + far[going] if forward else place[going] - far[going] - (1 << level)
            right = left + distance[going]
            inside = (left >= 0) & (right + (1 << level) <= size)
            going, left, right = going[inside], left[inside], right[inside]
            going = going[(names[level][left] >= 0) & (names[level][left] == names[level][right])]
            far[going] += 1 << level
            if level < len(names) - 1:
                break
    return far


def repeating_stretches(words: np.ndarray) -> np.ndarray:
    """``start``, ``end`` and smallest period of each maximal stretch that holds its period four times or more.

    ``words`` are numbers from 0 that are equal for equal words. Numbers of
    windows are kept for each scale up to the longest window that occurs twice:
    a few scales in prose.
    """
    found = np.empty((0, 3), np.int64)
    names = [np.where(np.bincount(words, minlength=1)[words] > 1, words, -1)]
    width = 1
    while 2 * width < len(words):
        names.append(_wider(names[-1], width))
        if names[-1].max() < 0:
            break
        picks = _synchronised(names[-2], width, found)
        picks = picks[names[-1][picks] >= 0]
        picks = picks[np.argsort(names[-1][picks], kind="stable")]
        distance = np.diff(picks)
        near = (np.diff(names[-1][picks]) == 0) & (distance >= width) & (distance < 2 * width)
        place, distance = picks[:-1][near], distance[near]
        order = np.lexsort((place, distance))
        place, distance = place[order], distance[order]
        # Pairs with overlapping surroundings and the same distance belong to one stretch.
        first = np.ones(len(place), bool)
        first[1:] = (np.diff(distance) != 0) | (np.diff(place) > 2 * width)
        last = np.append(first[1:], True)[:len(place)]
        begin, end, period = place[first], place[last] + 2 * width, distance[first]
        begin = begin - _matching(names, begin, period, forward=False)
        end = end + _matching(names, end, period, forward=True) + period
        whole = end - begin >= LEAST_REPEATS * period
        found = np.unique(np.concatenate([found, np.stack([begin, end, period], 1)[whole]]), axis=0)
        width *= 2
    return found


def _numbered(texts: Sequence[list[bytes]]) -> np.ndarray:
    """The words of all texts as numbers; no two texts share a number."""
    numbers, used = [], 0
    for words in texts:
        known = dict(zip(dict.fromkeys(words), count()))
        numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)) + used)
        used += len(known)
    return np.concatenate(numbers)


def _searched(texts: Sequence[list[bytes]]) -> Iterator[tuple[list[dict], bytes]]:
    """Runs of each text, and the text with every run cut down to its first period."""
    numbers = _numbered(texts)
    runs = repeating_stretches(numbers)
    runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]
    edges = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    begins = np.cumsum([0, *map(len, texts)])
    bounds = np.searchsorted(runs[:, 0], begins)
    for words, begin, low, high in zip(texts, begins.tolist(), bounds, bounds[1:]):
        if low == high:
            yield [], b" ".join(words)
            continue
        yield ([{"start": start - begin, "length": end - start, "period": period} for start, end, period in runs[low:high].tolist()],
               b" ".join(compress(words, kept[begin:begin + len(words)].tolist())))


def _together(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """Words of the texts, in groups to search together."""
    group, words = [], 0
    for text in texts:
        group.append((text.as_py() or b"").split())
        words += len(group[-1])
        if words >= WORDS_AT_ONCE:
            yield group
            group, words = [], 0
    if group:
        yield group


def periodic_runs(text: Column) -> Column:
    """``runs`` and ``text``: where words repeat with a period, and the words left without the repeats.

    A run is a stretch of ``length`` words from word ``start`` (from 0) with
    ``period`` as its smallest period, which no word beside it continues. It has
    at least 6 words and holds its period at least four times. Runs are
    sorted by start, then period. The returned text keeps the first period of
    each run and all words outside of runs, joined by single spaces. Words are
    separated by ASCII white space and compared exactly. A null or empty text
    has no runs and leaves an empty text.
    """
    place = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,text:string>")
    def search(texts: pa.Array) -> pa.Array:
        found = list(chain.from_iterable(map(_searched, _together(texts.cast(pa.large_binary())))))
        return pa.StructArray.from_arrays([
            pa.array([runs for runs, _ in found], pa.list_(place)),
            pa.array([left for _, left in found], pa.binary()).cast(pa.string())], names=["runs", "text"])

    return search(text)
