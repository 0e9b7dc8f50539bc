"""Estimates against exact counts, and clustering jobs against their parts."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import clustering as cl
from tessera.operators import sketches
from tessera.plans import cluster_jobs, corpus_analysis, stream_jobs, vector_jobs
from tessera.sources import vectors as vs
from tessera.sources.corpus import read_table


def test_estimates_stay_within_their_bounds(spark, sf001):
    exact = {r.word: (r.cf, r.df) for r in corpus_analysis.collection_frequency(spark, sf001).collect()}
    total = sum(cf for cf, _ in exact.values())

    words = corpus_analysis.approx_distinct_terms(spark, sf001).first()
    assert abs(words.n_words - len(exact)) <= 0.02 * len(exact) and words.n_tokens == total

    top = {r.word: r.cf_est for r in corpus_analysis.heavy_hitter_terms(spark, sf001).collect()}
    hundredth = sorted((cf for cf, _ in exact.values()), reverse=True)[99]
    assert len(top) == 100 and all(abs(exact[w][0] - n) <= 0.0001 * total for w, n in top.items())
    assert all(exact[w][0] >= hundredth - 0.0001 * total for w in top)
    assert all(w in top for w, (cf, _) in exact.items() if cf >= hundredth + 0.0001 * total)

    dfs = np.sort([df for _, df in exact.values()])
    for r in corpus_analysis.approx_df_quantiles(spark, sf001).collect():
        assert (r.max_df, r.n_words) == (dfs[-1], len(dfs))
        low, high = np.searchsorted(dfs, r.df, "left"), np.searchsorted(dfs, r.df, "right")
        assert low - 2 <= r.q * len(dfs) <= high + 2


def test_heavy_hitters_of_many_rare_words(spark):
    lines = spark.range(3000).selectExpr("concat('w', id, ' W', id + 3000, ' often', if(id % 3 = 0, ' third', '')) line")
    got = [(r.word, r.cf_est) for r in sketches.heavy_hitters(lines, 2, 0.0001).collect()]
    assert got == [("often", 3000), ("third", 1000)]
    assert sketches.heavy_hitters(lines.limit(0)).count() == 0


def _settled(x, centers, tol=1e-6):
    """Whether every centre is the mean of the vectors nearest to it."""
    near = ((x[:, None] - centers[None]) ** 2).sum(2).argmin(1)
    return all(np.allclose(x[near == i].mean(0), c, atol=tol) for i, c in enumerate(centers) if (near == i).any())


def test_runs_from_drawn_centres_and_from_text_settle(spark, sf001):
    points = vs.usable_points(read_table(spark, sf001, "points"), 8, finite=True)
    x = np.array([r.v for r in points.select("v").collect()])
    drawn = cluster_jobs.kmeans_random_init(spark, sf001, k=5).collect()
    assert len(drawn) == 5 and sum(r.n for r in drawn) == len(x)
    assert drawn[0].rounds == 20 or _settled(x, np.array([r.center for r in sorted(drawn, key=lambda r: r.cid)]))

    text = vector_jobs.read_vectors(spark, sf001).collect()
    v = np.array([r.v for r in text if all(map(math.isfinite, r.v))])
    assert sum(r.n for r in cluster_jobs.kmeans_from_text(spark, sf001).collect()) == len(v)


def test_exported_centres_are_those_of_the_run(spark, sf0001, scratch):
    lines = {r.cid: r.line for r in cluster_jobs.export_centers(spark, sf0001, f"{scratch}/out").collect()}
    for r in cluster_jobs.kmeans(spark, sf0001).collect():
        assert np.allclose([float(f) for f in lines[r.cid].split()], r.center, atol=6e-5)
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out").collect()) == sorted(lines.values())


def test_embedding_clusters_after_three_rounds(spark, sf001):
    rows = read_table(spark, sf001, "embeddings").orderBy("vec_id").collect()
    x = np.array([r.embedding for r in rows], float)
    centers = x[:10]
    for _ in range(3):
        near = ((x[:, None] - centers[None]) ** 2).sum(2).argmin(1)
        centers = np.array([x[near == i].mean(0) if (near == i).any() else c for i, c in enumerate(centers)])
    got = {r.cid: (r.n, r.center) for r in cluster_jobs.embeddings_kmeans(spark, sf001).collect()}
    assert all(got[i][0] == (near == i).sum() and np.allclose(got[i][1], c) for i, c in enumerate(centers))


def test_groups_with_a_null_name_and_of_one_point(spark):
    rows = [(None, [0.0, 0.0]), (None, [0.0, 2.0]), ("a", [10.0, 10.0]), ("a ", [1.0, 1.0])]
    points = spark.createDataFrame(rows, "g string, v array<double>")
    got = cl.kmeans_by_group(points, [(0, [0.0, 0.0]), (1, [10.0, 10.0])], 2, "g")
    found = {(r.g, r.cid): (r.n, r.center, r.rounds) for r in got.collect()}
    assert found == {
        (None, 0): (2, [0.0, 1.0], 2), (None, 1): (0, [10.0, 10.0], 2),
        ("a", 0): (0, [0.0, 0.0], 1), ("a", 1): (1, [10.0, 10.0], 1),
        ("a ", 0): (1, [1.0, 1.0], 2), ("a ", 1): (0, [10.0, 10.0], 2),
    }


def test_hours_that_the_watermark_passed_are_exact(spark, sf0001):
    got = stream_jobs.watermarked_hourly_counts(spark, sf0001).collect()
    lines = read_table(spark, sf0001, "corpus_lines").dropDuplicates(["line_id"])
    every = {r.h: r.n for r in lines.groupBy(F.date_trunc("hour", "read_at").alias("h")).agg(F.count("*").alias("n")).collect()}
    assert got and all((r.hour_end - r.hour_start).seconds == 3600 for r in got)
    assert all(r.n_lines == every[r.hour_start] for r in got)


def test_text_keeps_four_decimals_of_every_coordinate(spark, sf001):
    rows = vector_jobs.vector_export_roundtrip(spark, sf001).collect()
    usable = vs.usable_points(read_table(spark, sf001, "points"), 8, finite=False).count()
    assert len(rows) == 8 * usable
    for r in rows:
        assert abs(r.x - r.y) <= 0.0000501 if math.isfinite(r.x) else repr(r.x) == repr(r.y)
