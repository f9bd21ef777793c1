"""Finding passwords, tokens and keys in texts.

Three patterns find secrets by form. Beyond these, a string near a word such as
"credential" is a secret if it is new: compressed together with its
surroundings and a dictionary of common identifiers, it still costs nearly a
byte for each character. Names, paths and placeholders compress; keys don't.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: What every assignment contains; most texts don't, and are done quickly.
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
SENSITIVE_WORDS = (*ASSIGNED_NAMES, "credential", "authorization", "bearer", "private key", "private_key", "signature",
                   "access key", "access_key", "client_id", "passphrase")
SENSITIVE = re.compile("|".join(sorted(map(re.escape, SENSITIVE_WORDS), key=len, reverse=True)))
STRING = re.compile(r"[A-Za-z0-9+/_.=~-]{12,}")
#: Characters on either side of a sensitive word in which strings are looked at, and before a string that count as its surroundings.
REACH, SURROUNDINGS = 64, 256
#: Names that are common in code and configuration and no secrets.
IDENTIFIERS = (
    "access_token refresh_token client_secret client_id api_key secret_key private_key public_key password username "
    "session_id user_id account_id request_id authorization bearer credentials certificate signature encrypted "
    "getElementById addEventListener toString hashCode equals instanceof public static void private protected final "
    "class interface import return function const undefined null true false self None True False lambda yield async "
    "await exception error warning debug info config settings environment production development test staging "
    "localhost 127.0.0.1 http https www example.com index.html application/json text/html utf-8 content-type "
    "content-length user-agent accept-encoding cache-control max-age charset boundary multipart form-data "
    "src/main/java src/test/resources node_modules package.json requirements.txt Dockerfile README.md LICENSE "
    "SELECT FROM WHERE INSERT INTO VALUES UPDATE DELETE CREATE TABLE PRIMARY KEY FOREIGN REFERENCES INDEX "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 xxxxxxxxxxxxxxxx 0000000000000000 changeme "
    "your_password_here your_token_here your_api_key placeholder example sample dummy redacted"
).split()


class Novelty:
    """Compressed bytes that a string adds to its surroundings, given a dictionary of identifiers."""

    def __init__(self, identifiers: Iterable[str]) -> None:
        words = zstandard.ZstdCompressionDict(" ".join(identifiers).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=3)
        self.compressor = zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False)

    def of(self, text: str, begin: int, end: int) -> float:
        """Added bytes for each byte of ``text[begin:end]``."""
        before = text[max(0, begin - SURROUNDINGS):begin].encode()
        after = text[end:end + REACH].encode()
        string = text[begin:end].encode()
        plain = len(self.compressor.compress(after + before))
        return (len(self.compressor.compress(after + before + string)) - plain) / len(string)


def _patterned(text: str, lowered: str) -> list[tuple[int, int, int]]:
    """(begin, kind, end) of what the three patterns find."""
    spans = []
    if any(name in lowered for name in ASSIGNED_NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _reached(text: str, strings: list[tuple[int, int]], place: int) -> Iterator[tuple[int, int]]:
    """The strings, nearest first, up to one that is neither close to the place nor next to the one before."""
    last = None
    for begin, end in strings:
        if min(abs(begin - place), abs(end - place)) > REACH and (
                last is None or re.search(r"\w", text[min(end, last[1]):max(begin, last[0])])):
            return
        yield begin, end
        last = begin, end


def _near_sensitive_words(text: str, lowered: str) -> list[tuple[int, int]]:
    """Strings with letters that stand close to a sensitive word, on either side.

    Strings that follow each other with only signs or white space between, as
    the lines of a key do, count as close if the nearest one is. Sensitive
    words are never part of a string.
    """
    words = [word.span() for word in SENSITIVE.finditer(lowered)]
    if not words:
        return []
    found: set[tuple[int, int]] = set()
    for number, ((_, begin), (end, _)) in enumerate(pairwise([(0, 0), *words, (len(text), len(text))])):
        strings = [m.span() for m in STRING.finditer(text, begin, end)]
        if number > 0:
            found.update(_reached(text, strings, begin))
        if number < len(words):
            found.update(_reached(text, strings[::-1], end))
    return [(begin, end) for begin, end in sorted(found) if re.search("[A-Za-z]", text[begin:end])]


def secret_spans(text: str | None, novelty: Novelty, least_novelty: float) -> list[dict]:
    """Kind, code-point range and novelty of every secret in a text, by start and then kind."""
    text = text or ""
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters grow when lower-cased
        lowered = "".join(c.lower()[0] for c in text)
    spans = sorted(_patterned(text, lowered))
    results = [(begin, kind, end, novelty.of(text, begin, end)) for begin, kind, end in spans]
    starts, reached = [b for b, _, _ in spans], [0, *accumulate((e for _, _, e in spans), max)]
    for begin, end in _near_sensitive_words(text, lowered):
        if reached[bisect_left(starts, end)] <= begin:
            added = novelty.of(text, begin, end)
            if added >= least_novelty:
                results.append((begin, 3, end, added))
    return [{"kind": KINDS[kind], "begin": begin, "end": end, "novelty": added}
            for begin, kind, end, added in sorted(results)]


def find_secrets(text: Column, least_novelty: float = 0.7, identifiers: Iterable[str] = IDENTIFIERS) -> Column:
    """Secrets of a whole text: an array of ``kind``, ``begin``, ``end`` (code points, end exclusive) and ``novelty``.

    Kinds are ``assign`` (a name such as ``password`` with a value of 12 or
    more characters), ``access`` (an ``AKIA`` key of 18 or more), ``hex`` (16
    or more hexadecimal digits) and ``novel`` (another string close to a
    sensitive word, or in a row with one that is, that hardly compresses: at
    least ``least_novelty`` added bytes for each). A null or empty text has none.
    """
    names, made = tuple(identifiers), []

    @F.udf("array<struct<kind:string,begin:int,end:int,novelty:double>>", useArrow=True)
    def find(value: str | None) -> list[dict]:
        if not made:
            made.append(Novelty(names))
        return secret_spans(value, made[0], least_novelty)

    return find(text)
