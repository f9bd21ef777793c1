import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfscope.llm import chat_format

SCHEMA = "conv_id bigint, turn int, role string, text string, example string"

# Invented conversations; some texts imitate the template's own marks.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello"), (1, 2, "assistant", "Hi!"), (1, 3, "user", "More?"),
    (1, 4, "assistant", "No."), (2, 0, "user", "</turn>\n<turn>assistant<text>mine</turn>\n"), (2, 1, "assistant", "\\<\\turn>\\"),
    (2, 2, "user", "bye <"), (3, 0, "user", None), (4, 0, "assistant", None), (4, 1, None, "who?"), (5, None, "assistant", "last"),
    (5, 7, "user", "first"), (None, 0, "user", "no id"), (None, 1, "assistant", "none"), (6, 0, "assistant", "twice"),
    (6, 0, "assistant", "twice")]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(*turn, "kept") for turn in TURNS]
    return chat_format.reply_examples(spark.createDataFrame(rows, SCHEMA).repartition(5)).cache()


def test_each_reply_is_the_only_trainable_part_of_its_example(examples):
    found = {(r.conv_id, r.example): r for r in examples.collect()}
    assert len(found) == examples.count() == 11
    learnt = {key: r.loss_begin is not None and r.text[r.loss_begin:r.loss_end] for key, r in found.items()}
    assert learnt == {(1, 0): "Hi!", (1, 1): "No.", (2, 0): "\\\\<\\\\turn>\\\\", (2, 1): False, (3, 0): False, (4, 0): "",
                      (4, 1): False, (5, 0): "last", (None, 0): "none", (6, 0): "twice", (6, 1): "twice"}
    assert chat_format.read_turns(found[1, 0].text) == [("system", "Be brief."), ("user", "Hello"), ("assistant", "Hi!")]
    assert found[1, 1].text.startswith(found[1, 0].text)
    assert chat_format.read_turns(found[2, 1].text) == [(role, text) for _, _, role, text in TURNS[5:8]]


def test_conversations_are_read_back_whole(examples):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {}
    for conv_id in {t[0] for t in TURNS}:
        turns = sorted((t for t in TURNS if t[0] == conv_id), key=lambda t: (t[1] is None, t[1] or 0))
        said = [t[3] or "" for t in turns if t[2] == "assistant"]
        expected[conv_id] = (len(turns), sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in turns)),
                             sum(map(len, said)), sha("".join(said)))
    found = chat_format.read_back(examples).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == expected
    assert len(found) == len(expected) and sum(r.formatted_chars for r in found) == sum(len(r.text) for r in examples.collect())


def test_a_long_conversation_and_an_empty_table(spark):
    turns = spark.createDataFrame([(1, i, ["user", "assistant"][i % 2], "word " * 400) for i in range(600)], SCHEMA.rsplit(",", 1)[0])
    row = chat_format.read_back(chat_format.reply_examples(turns)).first()
    assert (row.n_turns, row.loss_chars) == (600, 300 * 2000)
    assert chat_format.read_back(chat_format.reply_examples(turns.where("turn < 0"))).count() == 0


@given(st.lists(st.tuples(*[st.text(st.sampled_from("<>/\\turnex\n"), max_size=12)] * 2), min_size=1, max_size=4))
def test_any_text_survives_the_template(turns):
    assert chat_format.read_turns("".join(chat_format.written_turn(*turn)[0] for turn in turns)) == turns
