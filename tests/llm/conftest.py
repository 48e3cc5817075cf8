"""Small document tables. Their texts are made up for the tests."""

import random

import pytest
from small_documents import COLUMNS


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, repeated rows and ids, ties, empty and very long texts."""
    long = " ".join(f"w{i % 977}" for i in range(60_000))
    rows = [(1, "one two three four five six", "en", "a", 27), (1, "one two three four five six", "en", "a", 27),
            (2, None, "en", "a", None), (3, "", None, "b", 0), (4, "  \n\t ", "en", None, 5), (5, long, "de", "a", len(long)),
            (6, long, "de", "b", len(long)), (7, "x" * 100_000, "en", "a", 100_000), (None, "lost", "en", "a", 4),
            (8, "a\x00b \x1c é 漢字   end<|endoftext|>", "en", "a", 9), (9, "word", None, None, None),
            (10, " word\n", "en", "a", 6)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def similar_texts():
    """Families of texts that differ in some words, copies, and short texts."""
    rng = random.Random(7)
    texts = ["", " ", "alone", "Alone", "two words", "two  words", "tiny text here", "tiny text there"]
    for _ in range(25):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([8, 30, 120, 400]))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(3000)}"
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    return texts
