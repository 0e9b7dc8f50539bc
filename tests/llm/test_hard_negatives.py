"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import hard_negatives

SCHEMA = "id long, label int, vector array<float>, score string, codes string"


def plain_negatives(rows, every: int) -> set[tuple]:
    """The contract of the search, over all pairs of (id, label, vector)."""
    width = max((len(v) for _, _, v in rows), default=0)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    values = np.array([np.floor(256 * np.float32(v).astype(float)).tolist() + [0] * (width - len(v)) for *_, v in rows]).astype(int)
    found = set()
    for a in np.flatnonzero(ids % every == 0):
        score = values @ values[a]
        order = np.lexsort((ids, -score))
        positives = [p for p in order if labels[p] == labels[a] and p != a][:5]
        for p in positives:
            fits = [n for n in order if labels[n] != labels[a] and 80 * score[p] <= 100 * score[n] <= 100 * score[p]]
            found |= {(ids[a], ids[p], k + 1, ids[n], score[p], score[n]) for k, n in enumerate(fits[:5])}
    return found


@pytest.mark.parametrize("dim", [3, 64, 70])
def test_negatives_are_those_of_all_pairs(spark, monkeypatch, dim):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 50)  # several shards and anchor blocks
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)
    rng = np.random.default_rng(dim)
    centres = rng.normal(size=(6, dim))
    near = centres[rng.integers(0, 6, 300)] + rng.normal(scale=0.4, size=(300, dim))
    vectors = np.round(near, 1 if dim == 3 else 6)  # few digits make ties
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, 1, [0.5]), (1010, 2, [0.0] * dim)]
    odd = [(None, 1, [1.0] * dim), (2000, None, [1.0] * dim), (2010, 1, None), (2020, 1, [None] * dim)]
    odd += [(2030, 1, [float("nan")] * dim), (2040, 1, [float("-inf")] * dim), rows[0], rows[10]]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA)
    got = hard_negatives.hard_negatives(table, "id % 10 = 0").collect()
    want = plain_negatives(rows, 10)
    assert len(want) > 100 and len(got) == len(want) and set(map(tuple, got)) == want


def test_bounds_hold_and_exclude_far_rows():
    rng = np.random.default_rng(1)
    centres = rng.normal(scale=100, size=(20, 64))
    values = (centres.repeat(50, 0) + rng.normal(scale=10, size=(1000, 64))).astype(int)
    none = np.zeros((1000, 0), int)
    rows = hard_negatives.Codes.of(np.arange(1000), np.zeros(1000, int), values, none)
    rows = hard_negatives.Codes.unpack(rows.pack())
    low, high = rows.bounds(rows, 0)
    exact = values @ values[0]
    assert (low <= exact).all() and (exact <= high).all()
    assert (high < np.sort(low)[-5]).mean() > 0.9


def test_no_rows_and_scores_beyond_64_bits(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), "id % 10 = 0").count() == 0
    with pytest.raises(ValueError):
        hard_negatives.hard_negatives(spark.createDataFrame([(0, 1, [1e30], "", "")], SCHEMA), "id % 10 = 0")
