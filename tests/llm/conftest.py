"""Small document tables, with odd rows, that the corpus tests share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, lines string, rate string"


@pytest.fixture(scope="session")
def documents():
    """Made-up texts: copies, near copies, shared lines, nulls, blanks, and one long text."""
    rng = random.Random(5)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "té") for b in ("", "st", "ran", "vel", "ö")]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared = ["This line is SHARED by many texts", "  another shared line of this set\t", "short"]
    texts: list[str | None] = [None, "", "  ", "\n\n", "one", "One", "a b", "A  b", " a b"]
    for _ in range(25):
        base = words(rng.randint(8, 60))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
        lines = [" ".join(words(5)) for _ in range(3)] + rng.sample(shared, rng.randint(0, 3))
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    texts.append(" ".join(words(20_000)))
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [
        (k, texts[i], None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 4}", None, "x", "y", "z", "r")
        for k, i in enumerate(order)
    ]


@pytest.fixture(scope="session")
def docs(spark, documents):
    return spark.createDataFrame(documents, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
