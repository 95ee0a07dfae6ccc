"""Small document tables, with rows of every odd kind."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_words int, size string, block int"


def prose(seed: int, n: int, vocabulary: int = 4000) -> str:
    """Made-up words, drawn so that low numbers are frequent, with a line break now and then."""
    r = random.Random(seed)
    letters = str.maketrans("0123456789", "abcdefghij")
    words = [f"w{int(vocabulary * r.random() ** 3)}".translate(letters) for _ in range(n)]
    return "".join(w + ("\n" if i % 17 == 16 else " ") for i, w in enumerate(words)).strip()


@pytest.fixture(scope="session")
def odd_rows():
    """(doc_id, text, lang, source) and columns whose names the operators use themselves."""
    texts = [prose(i, 40 + 7 * i) for i in range(30)]
    texts += [texts[3], texts[3], texts[4].upper(), None, "", " \n\t ", "one", "Ünïcode  wörds\n\nhere", "é" * 300_000]
    texts += [prose(99, 60_000), "same line of ten words that many other pages hold\n" * 12]
    rows = [(i, t, "en" if i % 3 else None, None if i % 7 == 5 else f"s{i % 4}", 1, "x", None) for i, t in enumerate(texts)]
    return rows + [rows[5], (None, "no id", "en", "s1", 1, "x", 2)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
