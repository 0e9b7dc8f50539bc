"""Small tables of documents, with the odd rows that every operator has to take."""

from __future__ import annotations

import random

import pytest
from made_up import made_up_text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, row string"


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes documents of (id, text); further columns clash with result names."""

    def make(rows, source="s", lang="xx"):
        full = [(i, t, lang, source, None if t is None else len(t), "x", "y") for i, t in rows]
        return spark.createDataFrame(full, COLUMNS)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, repeated, non-Latin and very long texts, and a null id."""
    rng = random.Random(5)
    long = made_up_text(rng, 30_000)
    plain = made_up_text(rng, 60)
    return [(1, None), (2, ""), (3, " \n\t"), (4, plain), (4, plain), (5, plain), (None, "ÄÖ ß 漢字 😀"), (6, long), (7, "one")]
