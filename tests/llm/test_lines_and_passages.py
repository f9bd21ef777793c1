"""Recurring lines and repeated passages, on small cases worked out by hand."""

import itertools
import random

import pytest

from shelfscope.llm import line_templates
from shelfscope.llm.line_templates import drop_recurring_lines, recurring_lines
from shelfscope.llm.passages import repeated_passages

NOTICE = "This page was updated on {} by the editors of the site"


def test_lines_that_differ_in_variable_fields_recur(spark):
    documents = spark.createDataFrame([
        (1, "Alpha beta gamma delta epsilon\n" + NOTICE.format("2024-01-02"), 1),
        (2, NOTICE.format("12/05/23") + "\nNothing else recurs in this text\nshort line", 2),
        (3, "short line\n" + NOTICE.format("yesterday"), 3),
        (4, "Own words only here\nOwn words only here", 4),
        (5, None, 5), (6, "", 6), (None, NOTICE.format("2"), 7)], "doc_id bigint, text string, template int")
    dropped = {(r.doc_id, r.line, r.kept_doc_id) for r in recurring_lines(documents).collect()}
    assert dropped == {(2, 0, 1), (3, 1, 1)}
    kept = {r.template: r.text for r in drop_recurring_lines(documents).collect()}
    assert kept == {1: "Alpha beta gamma delta epsilon\n" + NOTICE.format("2024-01-02"),
                    2: "Nothing else recurs in this text\nshort line", 3: "short line",
                    4: "Own words only here\nOwn words only here", 5: None, 6: "", 7: NOTICE.format("2")}


def test_variants_recur_beside_a_more_common_line(spark):
    edited = "This page was edited by {} for the news desk"
    common = "This page was never meant to be so very long"
    texts = [common, common, common, edited.format("Anna"), edited.format("Bert"), edited.format("Carla")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    dropped = {(r.doc_id, r.kept_doc_id) for r in recurring_lines(documents).collect()}
    assert dropped == {(1, 0), (2, 0), (4, 3), (5, 3)}


def test_short_lines_of_many_documents_recur_by_their_exact_text(spark):
    texts = [f"All rights reserved\n\nPage {i}\n" + "Rarely said\n" * (i < 2) for i in range(9)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    dropped = {(r.doc_id, r.line, r.kept_doc_id) for r in recurring_lines(documents).collect()}
    assert dropped == {(i, 0, 0) for i in range(1, 9)}


def test_no_lines(no_documents):
    assert recurring_lines(no_documents).collect() == []
    assert drop_recurring_lines(no_documents).columns == no_documents.columns


def test_passages_are_found_within_lines_with_their_offsets(spark, prose):
    passage = ". ".join(f"The {i} boats left the harbour at dawn with lanterns lit" for i in range(6)) + "."
    texts = {3: f"Some opening words. {passage} And an end.", 5: f"{prose(1, 40)}. {passage}", 9: passage.upper(), 11: None, 12: ""}
    documents = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: r for r in repeated_passages(documents).collect()}
    assert set(found) == {5, 9}
    for key, row in found.items():
        assert texts[key][row.begin:row.end].lower() == passage.lower()
        assert row.kept_doc_ids == [3]


def test_passages_that_begin_and_end_within_sentences(spark):
    """53 shared words: the end of a sentence, a whole one and the beginning of a third."""
    words = [f"shared{i}" for i in range(53)]
    words[17] += "."
    words[34] += "."
    passage = " ".join(words)
    texts = {1: f"one two three four five {passage} six seven.", 2: f"Other words stand before {passage} and after it."}
    found = repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert [(r.doc_id, texts[2][r.begin:r.end], r.words, r.kept_doc_ids) for r in found] == [(2, passage, 53, [1])]


def test_passages_against_comparing_all_words(spark, prose):
    """Every stretch of 20 words that occurred before is covered; no other word is."""
    rng = random.Random(11)
    passages = [prose(seed, rng.randrange(12, 90)) for seed in range(100, 112)]
    texts = []
    for seed in range(60):
        parts = [prose(seed, rng.randrange(1, 120))]
        for passage in rng.sample(passages, k=rng.randrange(3)):
            own = prose(seed + 1000 * len(parts), rng.randrange(1, 40))
            parts += [f"before{seed}", passage.upper() if rng.randrange(2) else passage, f"after{seed}", own]
        texts.append(" \n".join(parts))
    texts += [texts[7], prose(400, 60) + " " + prose(400, 60), "", "la " * 200, prose(500, 19), prose(500, 19), prose(501, 20), prose(501, 20)]
    texts.append(" ".join(prose(600, 70_000).split() + texts[9].split()))
    expected, seen = {}, set()
    for doc_id, text in enumerate(texts):
        words, covered = text.lower().split(), set()
        for i in range(len(words) - 19):
            stretch = tuple(words[i:i + 20])
            if stretch in seen:
                covered.update(range(i, i + 20))
            seen.add(stretch)
        expected[doc_id] = covered
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(7)
    found = {doc_id: set() for doc_id in expected}
    for row in repeated_passages(documents).collect():
        before = len(texts[row.doc_id][:row.begin].split())
        assert len(texts[row.doc_id][row.begin:row.end].split()) == row.words >= 20
        assert not found[row.doc_id] & set(range(before, before + row.words))
        found[row.doc_id].update(range(before, before + row.words))
    looped = texts.index("la " * 200)
    assert found.pop(looped) == set(range(11, 200)) and expected.pop(looped)
    assert found == expected
    assert sum(map(bool, expected.values())) > 20


def test_passages_of_rows_with_equal_ids(spark, prose):
    rows = [(1, prose(1, 50)), (1, prose(1, 50)), (2, prose(2, 50)), (2, prose(1, 50)), (None, prose(1, 50))]
    documents = spark.createDataFrame(rows, "id int, words string").selectExpr("id", "words", "1 AS doc_id", "2 AS place")
    found = repeated_passages(documents, id_column="id", text_column="words").collect()
    assert [(r.doc_id, r.words, r.kept_doc_ids) for r in found] == [(2, 50, [1])]


def test_no_passages(no_documents):
    assert repeated_passages(no_documents).collect() == []


@pytest.mark.parametrize("heads", [1, 64])
def test_templates_of_a_leaf_are_like_their_lines_and_unlike_each_other(spark, heads):
    rng = random.Random(5)
    forms = []
    for n in range(900):
        size = rng.choice([5, 6, 7, 10, 13, 24])
        forms.append((size, n, rng.randrange(9), ["a", "b", "c", *(rng.choice("xyz") for _ in range(size - 3))]))
    alike = lambda a, b: sum(x == y for x, y in zip(a, b)) >= 0.7 * len(a)
    frame = spark.createDataFrame(forms, "leaf bigint, form bigint, lines bigint, tokens array<string>")
    placed = {r.form: r.head for r in line_templates._headed(frame, 3, 0.7, heads).collect()}
    found = {form: (leaf, lines, tokens) for leaf, form, lines, tokens in forms}
    for form, head in placed.items():
        (leaf, lines, tokens), (of, more, common) = found[form], found[head]
        assert leaf == of and (lines, form) < (more, head) and alike(tokens, common) and head not in placed
    templates = [found[form] for form in found if form not in placed]
    assert 20 < len(templates) < 700
    assert not any(a[0] == b[0] and alike(a[2], b[2]) for a, b in itertools.combinations(templates, 2))


def test_many_lines_of_one_leaf(spark):
    """Distinct lines of equal length and beginning, some repeated in another document with a word changed."""
    rng = random.Random(6)
    line = lambda: ["we", "met", "at", *("".join(rng.choices("abcdefgh", k=6)) for _ in range(7))]
    lines = [line() for _ in range(20_000)]
    changed = [[*words[:5], "other", *words[6:]] for words in lines[::10]]
    text = lambda group: "\n".join(map(" ".join, group))
    documents = spark.createDataFrame([(1, text(lines)), (2, text(changed))], "doc_id bigint, text string")
    found = recurring_lines(documents).groupBy("doc_id", "kept_doc_id").count().collect()
    assert [tuple(r) for r in found] == [(2, 1, 2000)]
