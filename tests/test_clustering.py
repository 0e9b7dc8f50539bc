"""Nearest centres and k-means: the small worked case, a brute-force check, resuming."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import clustering as cl
from tessera.operators.index import word_share_vectors
from tessera.plans import cluster_jobs
from tessera.plans.indexing import corpus_postings
from tessera.sources import vectors as vs
from tessera.sources.corpus import read_table

POINTS = [(0, [0.0, 0.0]), (1, [0.0, 2.0]), (2, [3.0, 4.0]), (3, [10.0, 10.0]), (4, [10.0, 12.0]), (5, [5.0, 5.0])]
SEEDS = [(0, [0.0, 0.0]), (1, [10.0, 10.0]), (2, [100.0, 100.0])]


def test_worked_example(spark, scratch):
    pts = spark.createDataFrame(POINTS, "point_id long, v array<double>")
    first = {r.point_id: (r.cid, r.dist2) for r in cl.assign_nearest(pts, SEEDS, 2).collect()}
    assert first == {0: (0, 0.0), 1: (0, 4.0), 2: (0, 25.0), 3: (1, 0.0), 4: (1, 4.0), 5: (0, 50.0)}
    run = cl.kmeans(pts, SEEDS, 2, max_iter=20, tol=1e-9, state_dir=os.path.join(scratch, "s"), track_changes=True)
    assert run.rounds[None] == 2
    assert dict(run.centers[None]) == {0: [2.0, 2.75], 1: [10.0, 11.0], 2: [100.0, 100.0]}
    assert run.counts[None] == {0: 4, 1: 2, 2: 0}
    assert [h["n_changed"] for h in run.history] == [6, 0]
    last = {r.point_id: r.dist2 for r in cl.assign_nearest(pts, run.previous[None], 2).collect()}
    assert last == {0: 11.5625, 1: 4.5625, 2: 2.5625, 3: 1.0, 4: 1.0, 5: 14.0625}


def test_ties_go_to_lowest_cid_even_for_copies(spark):
    pts = spark.createDataFrame([(0, [1.0, 1.0])], "point_id long, v array<double>")
    got = cl.assign_nearest(pts, [(7, [0.0, 0.0]), (3, [0.0, 0.0]), (5, [2.0, 2.0])], 2).first()
    assert (got.cid, got.dist2) == (3, 2.0)


def _numpy_kmeans(x, ids, seeds, max_iter, tol):
    cids = np.array([c for c, _ in seeds])
    c = np.array([v for _, v in seeds], dtype=float)
    for r in range(1, max_iter + 1):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        new = c.copy()
        for j in range(len(c)):
            m = a == j
            if m.any():
                new[j] = x[m].sum(axis=0) * (1.0 / m.sum())
        shift = ((new - c) ** 2).sum(axis=1).max()
        c = new
        if shift <= tol:
            break
    return r, dict(zip(cids.tolist(), c)), dict(zip(ids, cids[a].tolist()))


def test_kmeans_matches_brute_force_on_points(spark, sf001, scratch):
    pts = vs.usable_points(read_table(spark, sf001, "points"), 8, finite=True)
    rows = pts.select("point_id", "v").collect()
    seeds = cl.collect_centers(read_table(spark, sf001, "seed_centers"), 8)
    x = np.array([r.v for r in rows])
    rounds, centers, assign = _numpy_kmeans(x, [r.point_id for r in rows], seeds, 20, 1e-9)
    run = cl.kmeans(pts, seeds, 8, max_iter=20, tol=1e-9, state_dir=os.path.join(scratch, "s"))
    assert run.rounds[None] == rounds
    for cid, c in run.centers[None]:
        assert np.allclose(c, centers[cid], rtol=1e-9, atol=1e-9)
    got = {r.point_id: r.cid for r in cl.assign_nearest(pts, run.previous[None], 8).collect()}
    assert got == assign


def test_kmeans_resumes_from_saved_rounds(spark, sf001, scratch):
    pts = vs.usable_points(read_table(spark, sf001, "points"), 8, finite=True)
    seeds = cl.collect_centers(read_table(spark, sf001, "seed_centers"), 8)
    full = cl.kmeans(pts, seeds, 8, max_iter=20, tol=1e-9, state_dir=os.path.join(scratch, "full"))
    state = os.path.join(scratch, "stopped")
    cl.kmeans(pts, seeds, 8, max_iter=2, tol=1e-9, state_dir=state)  # stops after two rounds
    resumed = cl.kmeans(pts, seeds, 8, max_iter=20, tol=1e-9, state_dir=state)
    assert resumed.rounds == full.rounds
    for (c1, v1), (c2, v2) in zip(resumed.centers[None], full.centers[None]):
        assert c1 == c2 and np.allclose(v1, v2, rtol=1e-12)


def test_per_dataset_runs_equal_separate_runs(spark, sf001):
    got = {(r.dataset, r.cid): (r.n, r.center) for r in cluster_jobs.kmeans_per_dataset(spark, sf001).collect()}
    pts = vs.usable_points(read_table(spark, sf001, "points"), 8, finite=True)
    seeds = cl.collect_centers(read_table(spark, sf001, "seed_centers"), 8)
    one = pts.filter("dataset = 'fleet_a'")
    run = cl.kmeans(one, seeds, 8, max_iter=20, tol=1e-9)
    for cid, c in run.centers[None]:
        n, center = got[("fleet_a", cid)]
        assert n == run.counts[None][cid] and np.allclose(center, c, rtol=1e-9)


def test_kmeans_plus_plus_picks_distinct_points(spark):
    pts = spark.createDataFrame(POINTS, "point_id long, v array<double>")
    seeds = cl.kmeans_plus_plus_seeds(pts, 3, 2, seed=7)
    assert len(seeds) == 3
    assert len({tuple(v) for _, v in seeds}) == 3
    assert all(list(v) in [p for _, p in POINTS] for _, v in seeds)


def test_short_centres_are_rejected_at_every_width(spark):
    for dim in (8, 64):
        centres = spark.createDataFrame([(0, [1.0] * dim), (1, [1.0] * (dim - 1))], "cid long, center array<double>")
        with pytest.raises(ValueError):
            cl.collect_centers(centres, dim)


def test_seed_fixes_sampled_jobs_at_any_partitioning(spark, sf0001):
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in ("4", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append(sorted((r.cid, r.n_sample, r.n) for r in cluster_jobs.sampled_kmeans(spark, sf0001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_every_cluster_count_has_its_own_run(spark, sf0001):
    rows = {r.k: r for r in cluster_jobs.choose_cluster_count(spark, sf0001).collect()}
    seeds = cl.collect_centers(read_table(spark, sf0001, "seed_centers"), 8)
    assert sorted(rows) == list(range(1, len(seeds) + 1))
    points = vs.usable_points(read_table(spark, sf0001, "points"), 8, finite=True)
    for k in (1, len(seeds)):
        run = cl.kmeans(points, seeds[:k], 8)
        total = cl.assign_nearest(points, run.centers[None], 8).agg({"dist2": "sum"}).first()[0]
        assert rows[k].rounds == run.rounds[None] and np.isclose(rows[k].total, total)
        assert rows[k].n_used == sum(n > 0 for n in run.counts[None].values())


def test_documents_are_grouped_by_their_words(spark, sf0001):
    found = {r.doc: r for r in cluster_jobs.cluster_documents(spark, sf0001).collect()}
    lengths = {r.doc: r.n for r in corpus_postings(spark, sf0001).groupBy("doc").agg(F.sum("tf").alias("n")).collect()}
    assert {d: r.n_tokens for d, r in found.items()} == lengths
    assert all(0 <= r.cid < 8 and r.dist2 >= 0 for r in found.values())
    # "a" has hash 97 and "b" 98: shards 1 and 2 of 4
    small = spark.createDataFrame([("a", "d", 3), ("b", "d", 1)], "word string, doc string, tf long")
    assert word_share_vectors(small, 4).first().v == [0.0, 0.75, 0.25, 0.0]


def test_vector_files_are_labelled_and_rejects_kept_apart(spark, sf0001, scratch):
    files, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    good, short = " ".join(["1.0"] * 8), "1.0 2.0"
    lines = [("a.txt", good + " "), ("a.txt", good), ("a.txt", short), ("b.txt", "NaN " + good)]
    spark.createDataFrame(lines, "source_file string, line string").write.partitionBy("source_file").text(files)
    got = cluster_jobs.score_vector_files(spark, sf0001, files, out).collect()
    assert sorted((r.source_file, r.cid is None, r.n) for r in got) == [("a.txt", False, 2), ("a.txt", True, 1), ("b.txt", True, 1)]
    cid = next(r.cid for r in got if r.cid is not None)
    assert [r.value for r in spark.read.text(f"{out}/labelled").collect()] == [f"{good} {cid}"] * 2
    rejected = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r.line, r.reason) for r in rejected) == [(short, "missing_field"), ("NaN " + good, "non_finite")]


def test_assignments_history_and_mix_describe_the_same_run(spark, sf0001):
    final = {r.cid: r for r in cluster_jobs.kmeans(spark, sf0001).collect()}
    sizes = {r.cid: r["count"] for r in cluster_jobs.kmeans_assignments(spark, sf0001).groupBy("cid").count().collect()}
    assert sizes == {c: r.n for c, r in final.items() if r.n}
    history = sorted(cluster_jobs.kmeans_cost_history(spark, sf0001).collect())
    assert [h.round for h in history] == list(range(1, final[0].rounds + 1))
    assert all(a.cost >= b.cost - 1e-6 for a, b in zip(history, history[1:]))
    mix = cluster_jobs.cluster_dataset_mix(spark, sf0001).collect()
    assert sum(r.n for r in mix) == sum(sizes.values())
    for dataset in {r.dataset for r in mix}:
        assert np.isclose(sum(r.share for r in mix if r.dataset == dataset), 1.0)
