"""Density clusters and near neighbours against comparing all vectors with each other."""

from __future__ import annotations

import numpy as np
import pytest
from tessera.plans import vector_jobs
from tessera.sources.corpus import read_table


def _distances(x):
    return sum((c[:, None] - c[None]) ** 2 for c in x.T)


def _plain_clusters(ids, x, reach, least):
    order = np.argsort(ids)
    ids, d = ids[order], _distances(x[order])
    near = d <= reach * reach
    core = near.sum(1) >= least
    label = np.where(core, np.arange(len(ids)), len(ids))
    while True:
        lowest = np.where(near & core[None], label[None], len(ids)).min(1)
        if (lowest[core] == label[core]).all():
            break
        label[core] = lowest[core]
    found = {}
    for i, own in enumerate(ids.tolist()):
        nearest = int(np.where(core, d[i], np.inf).argmin())
        joins = core.any() and d[i, nearest] <= reach * reach
        found[own] = (int(ids[label[i if core[i] else nearest]]) if joins else None, bool(core[i]))
    return found


def _share_right(rows, ids, x, k):
    """Share of rows that are as near as the k-th true neighbour; also checks ranks and distances."""
    d = _distances(x)
    np.fill_diagonal(d, np.inf)
    kth = np.sort(d, 1)[:, min(k, len(ids) - 1) - 1]
    at = {int(i): n for n, i in enumerate(ids)}
    assert len(rows) == len({(r[0], r[2]) for r in rows}) == len(ids) * min(k, len(ids) - 1)
    order = {}
    for own, rank, other, dist2 in rows:
        assert abs(d[at[own], at[other]] - dist2) < 1e-9
        order.setdefault(own, []).append((dist2, other, rank))
    assert all([r for *_, r in sorted(o)] == list(range(1, len(o) + 1)) for o in order.values())
    return np.mean([r[3] <= kth[at[r[0]]] + 1e-9 for r in rows])


def test_nine_in_ten_neighbours_are_found(spark, sf001):
    rows = read_table(spark, sf001, "embeddings").filter("embedding is not null").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    assert _share_right([tuple(r) for r in vector_jobs.embedding_neighbours(spark, sf001).collect()], ids, x, 10) >= 0.9
