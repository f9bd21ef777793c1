"""Secrets, toxicity, page texts and version sketches."""

import hashlib
import random
import string

import pytest
from pyspark.sql import functions as F

from shelfscope.llm import page_text, secrets, toxicity

# The keys and passwords below are made up for the test.
KEY = "Zx81kqPw02LmQr77vTe"
HEX = "0f3a9c5b7d1e8f26"


def test_secrets_have_kind_and_place(spark):
    texts = [f'API_KEY = "{KEY}"', f"AKIA{'Q7' * 8} and {HEX}", "password: short", f"our credential is {KEY}, keep it",
             "credential of example_application_name2", None, "", f"token=token=tokentoken {'x' * 3000}",
             f"é password={HEX}"]
    frame = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = {r.n: [(s.kind, texts[r.n][s.begin:s.end]) for s in r.found]
             for r in frame.select("n", secrets.find_secrets(F.col("text")).alias("found")).collect()}
    assert found == {0: [("assign", f'API_KEY = "{KEY}')], 1: [("access", f"AKIA{'Q7' * 8}"), ("hex", HEX)], 2: [],
                     3: [("novel", KEY)], 4: [], 5: [], 6: [], 7: [("assign", "token=token=tokentoken")],
                     8: [("assign", f"password={HEX}"), ("hex", HEX)]}


def test_keys_are_found_whole_and_on_both_sides_of_a_word():
    # The keys are made up for the test.
    rng = random.Random(4)
    make = lambda letters, length: "".join(rng.choices(letters, k=length))
    lines = [make(string.ascii_letters + string.digits + "+/", 64) for _ in range(12)]
    password = make(string.ascii_letters, 16)
    novelty = secrets.Novelty(secrets.IDENTIFIERS)
    for text, keys in [("-----BEGIN PRIVATE KEY-----\n" + "\n".join(lines) + "\n-----END PRIVATE KEY-----", lines),
                       (f"{KEY} is the credential", [KEY]), (f"the passphrase {password} opens it", [password])]:
        assert [text[s["begin"]:s["end"]] for s in secrets.secret_spans(text, novelty, 0.7)] == keys


def test_strings_full_of_sensitive_words_take_linear_time():
    novelty = secrets.Novelty(secrets.IDENTIFIERS)
    text = "secrettoken" * 200_000 + KEY
    found = secrets.secret_spans(text, novelty, 0.7)
    assert [(s["kind"], text[s["begin"]:s["end"]]) for s in found] == [("novel", KEY)]
    assert secrets.secret_spans(f"password={HEX} " * 20_000, novelty, 2.0)[-1]["kind"] == "hex"


def test_a_learned_lexicon_tells_held_out_texts_apart(spark, prose):
    # Invented insults, some written with digits or letters of another script.
    rude = ["blorkhead", "Bl0rkhead", "blorkhеads", "gnarfling", "GNARFLING!"]
    rows = [(f"{prose(i, 50)} {rude[i % 5]} {prose(i + 9000, 20)} {rude[i % 3]}" if i % 4 == 0 else prose(i, 70), int(i % 4 == 0))
            for i in range(800)]
    frame = spark.createDataFrame([*rows, (None, 0), ("", 0), ("no label", None)], "text string, toxic int")
    lexicon = toxicity.learn_lexicon(frame, exceptions=("gnarfling fish",))
    tests = {f"{prose(7777, 40)} blorkhead gnarfling": True, prose(7778, 40): False, None: False, "": False,
             f"{prose(7779, 30)} gnarfling fish": False}
    scored = spark.createDataFrame([(t,) for t in tests], "text string").select(
        "text", toxicity.toxicity_score(F.col("text"), lexicon).alias("score")).collect()
    assert {r.text: r.score >= 0.5 for r in scored} == tests
    assert all(0 <= r.score <= 1 for r in scored)


def test_disguised_words_score_like_plain_ones():
    """An invented insult in full-width letters, split by characters without width, and with digits."""
    lexicon = toxicity.Lexicon({toxicity.folded("blorkhead").strip(): 5.0})
    plain = lexicon.score("you blorkhead")
    assert plain > lexicon.score("you there")
    for disguised in ("ｂｌｏｒｋｈｅａｄ", "blork\u00adhe\u200bad", "bl0rkh3ad"):
        assert lexicon.score(f"you {disguised}") == plain


def test_a_lexicon_without_toxic_rows_is_empty(spark):
    assert toxicity.learn_lexicon(spark.createDataFrame([("a", 0)], "text string, toxic int")).weights == {}


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>if (a < b) "</p>"</script></head><body class="no-sidebar">
<header><h2>The Daily Site</h2></header><ul class="menu"><li><a href="/">Home page of the site</a></ul>
<div id="cookie-notice">We use cookies to make this site better for everybody who reads it.</div>
<div class="page"><h1>Boats &amp; lanterns</h1><div class="text"><p>The boats left   the <a href="x">old harbour</a> at dawn,
one by one, with lanterns lit.<p>Nobody had slept that night&#8230; <b>except</b> the cat.
<form>Your mail <input name=m></form></div></div>
<div class="comments"><p>First! I was there too and saw all the boats leave, it was lovely.</p></div>
<footer>&copy; The Daily Site, all rights reserved for all the texts and pictures.</footer></body></html>"""


@pytest.mark.parametrize("html, text", [
    (PAGE, "Boats & lanterns\nThe boats left the old harbour at dawn, one by one, with lanterns lit.\n"
           "Nobody had slept that night… except the cat."),
    (None, ""), ("", ""), ("<nav><a href=1>only a menu</a></nav>", ""), ("<p>one<p>two</div>", "one\ntwo"), ("plain text", "plain text"),
    ("<div>" * 3000 + "deep", "deep")])
def test_main_text(html, text):
    assert page_text.main_text(html) == text


LONG = "The boats left the old harbour at dawn, one by one, with lanterns lit, and nobody had slept that night. "


@pytest.mark.parametrize("body, lines", [
    (f"<div class=story><p>Intro.</p><div><p>{LONG * 6}</p></div><div><p>{LONG}</p></div><div><p>{LONG}</p></div><ul><li>one<li>two</ul></div>",
     ["Intro.", (LONG * 6).strip(), LONG.strip(), LONG.strip(), "one", "two"]),
    (f"<section><h2>A</h2><p>{LONG * 5}</p></section><section><h2>B</h2><p>{LONG}</p></section><section><h2>C</h2><p>short</p></section>",
     ["A", (LONG * 5).strip(), "B", LONG.strip(), "C", "short"]),
    (f"<div><div><p>{LONG * 4}</p></div><p>End.</p></div><div><ul><li><a href=1>See this long thing as well</a><li><a href=2>More</a></ul></div>",
     [(LONG * 4).strip(), "End."]),
    (f"<article><p>{LONG}</p><div class='price-share'><p>Shares fell.</p></div><p class='notice-of-death'>He died.</p>"
     "<div class='share-buttons'>Share me</div><div class='top ad slot'>Buy it</div><div id='comment-list-2'>First!</div></article>",
     [LONG.strip(), "Shares fell.", "He died."])])
def test_articles_of_several_parts_stay_whole(body, lines):
    html = f"<html><body><nav><a href=1>Home</a><a href=2>News</a></nav>{body}<footer>All rights reserved</footer></body></html>"
    assert page_text.main_text(html).split("\n") == lines


def replace_last_third(text, following):
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]
