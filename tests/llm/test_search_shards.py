"""Shards of the text search: pruning by blocks must lose no document of the result."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm.bm25_search import Queries, Shard

N_DOCS, N_WORDS, K = 3000, 1500, 10


@pytest.fixture(scope="module")
def counts() -> np.ndarray:
    """Documents by words, made up: a few frequent words, many rare ones and 400 equal documents."""
    rng = np.random.default_rng(5)
    share = 0.5 / (1 + np.arange(N_WORDS) / 20)
    held = (rng.random((N_DOCS, N_WORDS)) < share) * rng.integers(1, 5, (N_DOCS, N_WORDS))
    held[1000:1400] = held[1000]
    return held.astype(np.int32)


def shard_of(counts: np.ndarray) -> pa.RecordBatch:
    words, docs = np.nonzero(counts.T)
    offsets = np.searchsorted(words, np.arange(N_WORDS + 1))
    lists = {
        "lengths": counts.sum(axis=1, dtype=np.int32),
        "words": np.arange(N_WORDS, dtype=np.uint64),
        "offsets": offsets,
        "docs": docs.astype(np.int32),
        "counts": counts[docs, words],
    }
    arrays = {name: pa.array([values.tobytes()], pa.binary()) for name, values in lists.items()}
    return pa.record_batch({"doc_ids": pa.array([np.arange(N_DOCS) * 3]), **arrays})


@pytest.mark.parametrize("floor_share", [0, 1])
def test_blocks_are_skipped_without_loss(counts, floor_share):
    lengths = counts.sum(axis=1)
    norm = 1.2 * (0.25 + 0.75 * lengths / lengths.mean())
    parts = 2.2 * counts / (counts + norm[:, None])
    weights = np.log(N_DOCS / (counts > 0).sum(axis=0).clip(1)) + 0.1
    asked = np.r_[0:60, 1000:1003]
    lists = [np.flatnonzero(counts[i]) for i in asked]
    flat = np.concatenate(lists)
    queries = Queries(asked, np.cumsum([len(x) for x in lists]), flat.astype(np.uint64), weights[flat])
    scores = np.array([parts[:, x] @ weights[x] for x in lists])
    floor = floor_share * np.sort(scores, axis=1)[:, -K]  # as another shard with equal documents would set it
    found = shard_of(counts), lengths.mean()
    query, doc, score = map(np.concatenate, zip(*Shard(shard_of(counts), lengths.mean()).top(queries, floor, K)))
    for i, all_scores in enumerate(scores):
        best = np.lexsort((np.arange(N_DOCS), -all_scores.round(3)))[:K]
        np.testing.assert_allclose(score[query == i], all_scores[best], rtol=1e-5)
        if asked[i] >= 1000:
            assert doc[query == i].tolist() == [3 * d for d in range(1000, 1000 + K)]
