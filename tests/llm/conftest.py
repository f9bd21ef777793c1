import random

import pytest

WORDS = "river stone lantern quiet market seven window paper garden copper signal autumn velvet engine harbour".split()


@pytest.fixture(scope="session")
def prose():
    """A maker of invented prose: ``prose(seed, words)``."""
    def make(seed: int, words: int) -> str:
        rng = random.Random(seed)
        text = []
        for _ in range(words):
            text.append(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ly", "er", "ing"]) + str(rng.randrange(40)) * rng.randrange(2))
            if not rng.randrange(7):
                text[-1] += "."
            if not rng.randrange(30):
                text[-1] += "\n"
        return " ".join(text)
    return make


@pytest.fixture(scope="session")
def odd_documents(spark, prose):
    """Copies, near copies, nulls, empty and long texts, and columns named like results."""
    base = [prose(i, 60 + 5 * i) for i in range(12)]
    texts = [*base, base[0], base[0], base[1] + " indeed", base[2].upper(), None, "", " \n\t ", "one", "é ñ ü", "word " * 3000,
             base[3] + "\n" + base[4], "a" * 5000, base[5][:150] + " other ending " + base[6][-200:]]
    rows = [(i * 3 + 1, t, ["web", "books", None, ""][i % 4], 7, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int, spans string").repartition(5)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("doc_id < 0")


@pytest.fixture(scope="session")
def texts_of():
    return lambda documents: {r.doc_id: r.text for r in documents.collect()}
