import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs, with columns whose names operators use for themselves."""

    def make(pairs):
        rows = [(i, t, "en", None if n % 3 == 0 else "web", len(t or ""), n, "x") for n, (i, t) in enumerate(pairs)]
        return spark.createDataFrame(rows, DOCS + ", n_words long, kept string")

    return make


@pytest.fixture()
def prose():
    """Text of invented words, the same in every run."""
    rng = random.Random(7)
    syllables = ["an", "the", "or", "in", "sta", "ré", "mu", "li", "ko", "den"]

    def text(words, line=12):
        made = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)]
        return "\n".join(" ".join(made[i : i + line]) for i in range(0, words, line))

    return text
