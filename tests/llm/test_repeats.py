"""Bytes that occurred before, against a set of all strings seen so far."""

import hashlib

import pytest

from shelfscope.llm import repeats


def expected(texts, length):
    seen, result = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            string = data[i:i + length]
            if string in seen:
                gone |= set(range(i, i + length))
            seen.add(string)
        result[key] = len(data), len(gone), hashlib.sha256(bytes(b for i, b in enumerate(data) if i not in gone)).hexdigest()
    return result


@pytest.mark.parametrize("length, largest_group", [(100, 8192), (40, 4)])
def test_removed_bytes_are_those_seen_before(odd_documents, texts_of, monkeypatch, length, largest_group):
    monkeypatch.setattr(repeats, "LARGEST_GROUP", largest_group)
    found = repeats.remove_repeats(odd_documents, length).collect()
    assert {r.doc_id: (r.n_bytes, sum(s.end - s.begin for s in r.spans), r.kept_sha256) for r in found} == expected(
        texts_of(odd_documents), length)


def test_no_documents(no_documents):
    assert repeats.remove_repeats(no_documents).collect() == []


def test_maximal_repeats_have_all_occurrences():
    shared = bytes(range(65, 90)) * 2
    pieces = [b"1" + shared + b"2", b"3" + shared + b"4", b"5" + shared[5:] + b"6"]
    found = {r.size: [s[1:] for s in r.suffixes[r.left:r.right + 1]]
             for r in repeats.maximal_repeats(pieces, [(i, 0) for i in range(3)], 40)}
    assert {size: sorted(where) for size, where in found.items()} == {50: [(0, 1), (1, 1)], 45: [(0, 6), (1, 6), (2, 1)]}
