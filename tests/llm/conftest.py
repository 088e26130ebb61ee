"""Documents that the tests of all training-data operators share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, size string, shard string, first string"


def prose(seed: int, words: int, per_line: int = 9) -> str:
    """Invented sentences, the same for one seed."""
    rng = random.Random(seed)
    made = ["".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(2, 8))) for _ in range(words)]
    return " ".join(w + (". " if i % per_line == per_line - 1 else "") for i, w in enumerate(made)).replace(".  ", ".\n")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls in every column, empty, blank and very long texts, copies, repeated rows, clashing column names."""
    rows = [
        (i, prose(i, 20 + 7 * i), "en", f"s{i % 3}", 1, "big", "x", "y") for i in range(30)
    ] + [
        (100, None, "en", "s0", None, None, None, None),
        (101, "", "en", "s0", 0, None, None, None),
        (102, " \n\t ", None, "s1", 4, None, None, None),
        (103, prose(3, 41), "en", None, 1, None, None, None),
        (104, prose(3, 41), "en", None, 1, None, None, None),
        (105, prose(105, 30_000), "en", "s2", 1, None, None, None),
        (106, "word", None, "s2", 4, None, None, None),
        (None, prose(7, 69), "en", "s1", 1, None, None, None),
        (None, None, None, None, None, None, None, None),
        (5, prose(5, 55), "en", "s2", 1, "big", "x", "y"),
        (5, prose(5, 55), "en", "s2", 1, "big", "x", "y"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
