"""Near spellings, coded blocks and phrases on small made-up inputs."""

from __future__ import annotations

from tessera.operators import  vocabulary
from tessera.plans import corpus_analysis, indexing


def _one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def test_suggestions_are_those_of_comparing_all_words(spark, sf0001):
    known = {r.word: r.df for r in indexing.document_frequency(spark, sf0001).collect()}
    asked = {r.word for r in corpus_analysis.term_lookup(spark, sf0001).filter("df = 0").select("word").collect()}
    want = set()
    for word in asked:
        near = sorted((-known[k], k.encode("utf-16-be"), k) for k in known if _one_edit(word, k))
        want.add((word, near[0][2], -near[0][0], len(near)) if near else (word, None, None, 0))
    got = {tuple(r) for r in corpus_analysis.closest_known_word(spark, sf0001).collect()}
    assert got == want and any(w[1] for w in want)


def test_spelling_edge_cases(spark):
    known = spark.createDataFrame([("cat", 3), ("cut", 3), ("catt", 1), ("c", 1), ("😀b", 2), ("x" * 5000, 1)], "word string, df long")
    words = spark.createDataFrame([("ct",), ("cat",), ("act",), ("b",), ("😁b",), ("y" * 40,)], "word string")
    got = {r.word: tuple(r)[1:] for r in vocabulary.closest_words(words, known).collect()}
    assert got == {
        "ct": ("cat", 3, 3), "act": (None, None, 0), "b": ("😀b", 2, 2), "😁b": ("😀b", 2, 1), "y" * 40: (None, None, 0)
    }
