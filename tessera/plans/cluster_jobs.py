"""Clustering jobs over ``points`` and ``seed_centers`` (and ``vector_lines``, ``embeddings``).

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Clustering uses distinct
points whose first ``dim`` coordinates are present and finite. k-means keeps its per-round
centres in a fresh state folder under the work root, so a stopped run can be resumed with
:func:`tessera.operators.clustering.kmeans` and the same folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import vectors as vx
from tessera.functions.text import utf16_key
from tessera.operators import clustering as cl
from tessera.operators import density
from tessera.operators.index import word_share_vectors
from tessera.plans.indexing import corpus_postings
from tessera.runtime import new_work_dir
from tessera.sinks.vector_text import write_vector_text
from tessera.sources import vectors as vs
from tessera.sources.corpus import read_table

DIM = 8
MAX_ITER = 20
TOL = 1e-9


def _usable(spark: SparkSession, tables_dir: str, dim: int = DIM) -> DataFrame:
    return vs.usable_points(read_table(spark, tables_dir, "points"), dim, finite=True)


def _seeds(spark: SparkSession, tables_dir: str, dim: int = DIM) -> list[cl.Center]:
    return cl.collect_centers(read_table(spark, tables_dir, "seed_centers"), dim)


def _run(spark, points, seeds, dim=DIM, max_iter=MAX_ITER, tol=TOL, **kw) -> cl.KMeansRun:
    state = kw.pop("state_dir", None) or new_work_dir(spark, "kmeans-state")
    return cl.kmeans(points, seeds, dim, max_iter=max_iter, tol=tol, state_dir=state, **kw)


def _final_centers(spark: SparkSession, run: cl.KMeansRun, *, with_rounds: bool) -> DataFrame:
    """The saved state rows of each group's last round as (cid, n, center[, rounds])."""
    state = spark.read.parquet(run.state_dir)
    last = state.groupBy("grp").agg(F.max("r").alias("r"))
    rows = state.join(last, ["grp", "r"]) if run.centers.keys() != {None} else state.join(last.drop("grp"), "r")
    cols = [F.col("cid"), F.col("n").cast("bigint").alias("n"), F.col("center")]
    if with_rounds:
        cols.append(F.col("r").cast("int").alias("rounds"))
    return rows.select(*cols)


def nearest_center(spark: SparkSession, tables_dir: str, dim: int = DIM, quarantine: str | None = None) -> DataFrame:
    """Each usable point's nearest seed centre; unusable points are quarantined with a reason."""
    points = read_table(spark, tables_dir, "points")
    quarantine = quarantine or new_work_dir(spark, "point-quarantine")
    reason = vs.point_reason("coords", dim)
    vs.distinct_points(points).select("point_id", reason.alias("reason")).filter(
        F.col("reason").isin("null_vector", "short_vector", "null_element", "non_finite")
    ).write.parquet(quarantine)
    usable = vs.usable_points(points, dim, finite=True)
    return cl.assign_nearest(usable, _seeds(spark, tables_dir, dim), dim).select("point_id", "cid", "dist2")


def squared_distance(spark: SparkSession, tables_dir: str, dim: int = DIM) -> DataFrame:
    usable = vs.usable_points(read_table(spark, tables_dir, "points"), dim, finite=False)
    return cl.distances_to_centers(usable.select("point_id", "v"), _seeds(spark, tables_dir, dim), dim)


def cluster_cost(spark: SparkSession, tables_dir: str, dim: int = DIM) -> DataFrame:
    seeds = _seeds(spark, tables_dir, dim)
    assigned = cl.assign_nearest(_usable(spark, tables_dir, dim), seeds, dim)
    per = assigned.groupBy("cid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("dist2").alias("sse"), F.max("dist2").alias("max_dist2")
    )
    all_cids = read_table(spark, tables_dir, "seed_centers").select(F.col("cid").cast("bigint").alias("cid"))
    return all_cids.join(per, "cid", "left").select(
        "cid",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("sse", F.lit(0.0)).alias("sse"),
        "max_dist2",
    )


def outlier_points(spark: SparkSession, tables_dir: str, limit: float = 2500.0, dim: int = DIM) -> DataFrame:
    assigned = cl.assign_nearest(_usable(spark, tables_dir, dim), _seeds(spark, tables_dir, dim), dim)
    return assigned.filter(F.col("dist2") > limit).select("point_id", "dataset", "cid", "dist2")


def knn_to_centers(spark: SparkSession, tables_dir: str, k: int = 5, dim: int = DIM) -> DataFrame:
    """The ``k`` nearest usable points of each seed centre (ties by point_id).

    ``row_number() <= k`` over each centre lets the planner keep ``k`` rows per centre in
    every task before the shuffle, so no task gathers all points of a centre.
    """
    d = cl.distances_to_centers(_usable(spark, tables_dir, dim).select("point_id", "v"), _seeds(spark, tables_dir, dim), dim)
    rank = F.row_number().over(Window.partitionBy("cid").orderBy("dist2", "point_id"))
    return d.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k).select("cid", "rank", "point_id", "dist2")


def center_separation(spark: SparkSession, tables_dir: str, dim: int = DIM) -> DataFrame:
    """Squared distance between every pair of seed centres (cid_a < cid_b)."""
    centers = read_table(spark, tables_dir, "seed_centers").select(
        F.col("cid").cast("bigint").alias("cid_a"), vx.truncate("center", dim).alias("v")
    )
    d = cl.distances_to_centers(centers, _seeds(spark, tables_dir, dim), dim)
    return d.filter(F.col("cid_a") < F.col("cid")).select("cid_a", F.col("cid").alias("cid_b"), "dist2")


def kmeans(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """k-means from the seed centres; the same ``state_dir`` again resumes from its last round."""
    run = _run(spark, _usable(spark, tables_dir), _seeds(spark, tables_dir), state_dir=state_dir)
    return _final_centers(spark, run, with_rounds=True)


def kmeans_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = _usable(spark, tables_dir)
    run = _run(spark, points, _seeds(spark, tables_dir))
    return cl.assign_nearest(points, run.previous[None], DIM).select("point_id", "cid", "dist2")


def kmeans_cost_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, _usable(spark, tables_dir), _seeds(spark, tables_dir), track_changes=True)
    state = spark.read.parquet(run.state_dir).filter(F.col("r") > 0)
    return (
        state.groupBy("r")
        .agg(F.first("cost").alias("cost"), F.first("shift").alias("shift"), F.first("n_changed").alias("n_changed"))
        .select(F.col("r").cast("int").alias("round"), "cost", "shift", F.col("n_changed").cast("bigint"))
    )


def kmeans_per_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means within each dataset, all runs from the same seeds, in one pass per round."""
    runs = cl.kmeans_by_group(_usable(spark, tables_dir), _seeds(spark, tables_dir), DIM, "dataset", max_iter=MAX_ITER, tol=TOL)
    return runs.drop("rounds")


def cluster_dataset_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = _usable(spark, tables_dir)
    run = _run(spark, points, _seeds(spark, tables_dir))
    assigned = cl.assign_nearest(points, run.previous[None], DIM)
    per = assigned.groupBy("cid", "dataset").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("dataset"))
    return per.select("cid", "dataset", "n", (F.col("n") / total).alias("share"))


def embeddings_kmeans(spark: SparkSession, tables_dir: str, dim: int = 64) -> DataFrame:
    emb = read_table(spark, tables_dir, "embeddings")
    usable = emb.filter(vx.is_usable("embedding", dim, finite=True)).select(
        F.col("vec_id").alias("point_id"), vx.truncate("embedding", dim).alias("v")
    )
    seeds = cl.collect_centers(usable.filter(F.col("point_id") < 10).withColumnRenamed("point_id", "cid"), dim, center="v")
    run = _run(spark, usable, seeds, dim=dim, max_iter=3, tol=0.0)
    return _final_centers(spark, run, with_rounds=False)


def _line_reason(dim: int) -> F.Column:
    """Why a parsed vector line cannot be clustered; null if it can."""
    return F.coalesce("reason", F.when(~vx.all_finite("v", dim), F.lit("non_finite")))


def kmeans_from_text(spark: SparkSession, tables_dir: str, dim: int = DIM, output: str | None = None) -> DataFrame:
    """Parse vector text, quarantine bad lines, cluster from the seeds and write the centres."""
    parsed = vs.parse_vector_lines(read_table(spark, tables_dir, "vector_lines"), dim)
    reason = _line_reason(dim)
    work = output or new_work_dir(spark, "kmeans-from-text")
    parsed.withColumn("why", reason).filter(F.col("why").isNotNull()).select(
        "line_id", "line", "field", F.col("why").alias("reason")
    ).write.mode("overwrite").parquet(f"{work}/quarantine")
    vectors = parsed.filter(reason.isNull()).select(F.col("line_id").alias("point_id"), "v")
    run = _run(spark, vectors, _seeds(spark, tables_dir, dim), dim=dim, state_dir=f"{work}/state")
    centers = _final_centers(spark, run, with_rounds=False)
    write_vector_text(centers.orderBy("cid").select(vx.format_four_decimals("center", dim)), f"{work}/centers")
    return centers


def export_centers(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    run = _run(spark, _usable(spark, tables_dir), _seeds(spark, tables_dir))
    lines = _final_centers(spark, run, with_rounds=False).select("cid", vx.format_four_decimals("center", DIM).alias("line"))
    write_vector_text(lines.orderBy("cid").select("line"), output or new_work_dir(spark, "centers-text"))
    return lines


def sampled_kmeans(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Fit centres on a sample of the usable points, drawn by a hash of their id, then size clusters on all.

    Columns: cid, n_sample (sample points in the last round), n (all usable points nearest
    to the fitted centre), center, rounds.
    """
    points = _usable(spark, tables_dir)
    sample = points.filter(F.pmod(F.xxhash64("point_id", F.lit(seed)), F.lit(1_000_000)) < int(fraction * 1_000_000))
    run = _run(spark, sample, _seeds(spark, tables_dir))
    fitted = _final_centers(spark, run, with_rounds=True).withColumnRenamed("n", "n_sample")
    full = cl.assign_nearest(points, run.centers[None], DIM).groupBy("cid").agg(F.count(F.lit(1)).alias("n"))
    return fitted.join(full, "cid", "left").select(
        "cid", "n_sample", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "center", "rounds"
    )


def kmeans_random_init(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """k-means from k centres drawn from the points by k-means++ weighting."""
    points = _usable(spark, tables_dir)
    seeds = cl.kmeans_plus_plus_seeds(points, k, DIM, seed=seed)
    run = _run(spark, points, seeds)
    return _final_centers(spark, run, with_rounds=True)


def choose_cluster_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means for every number k of seed centres: (k, rounds, n_used, total), total the final cost.

    All runs share their rounds, so the points are read as often as the longest run needs.
    """
    seeds = _seeds(spark, tables_dir)
    starts = {k: seeds[:k] for k in range(1, len(seeds) + 1)}
    points = _usable(spark, tables_dir).select("v").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        each = points.select("v", F.explode(F.sequence(F.lit(1), F.lit(len(seeds)))).alias("k"))
        run = _run(spark, each, starts, group="k", persist=False)
        fitted = cl.assign_nearest_in_group(each, run.centers, DIM, "k")
        total = {r["k"]: r["total"] for r in fitted.groupBy("k").agg(F.sum("dist2").alias("total")).collect()}
    finally:
        points.unpersist()
    rows = [(k, run.rounds[k], sum(n > 0 for n in run.counts[k].values()), total.get(k, 0.0)) for k in starts]
    return spark.createDataFrame(rows, "k int, rounds int, n_used int, total double")


def density_clusters(spark: SparkSession, tables_dir: str, reach: float = 8.0, least: int = 10) -> DataFrame:
    """Points that lie densely together, with no number of clusters given; null marks noise."""
    return density.density_clusters(_usable(spark, tables_dir), reach, least, DIM)


def cluster_documents(spark: SparkSession, tables_dir: str, dim: int = 64, k: int = 8) -> DataFrame:
    """Documents grouped by the words they use: (doc, n_tokens, cid, dist2).

    Each document is a vector of word shares; the ``k`` longest documents are the first centres.
    """
    table = new_work_dir(spark, "document-vectors")
    vectors = word_share_vectors(corpus_postings(spark, tables_dir), dim)
    vectors.write.parquet(table)
    vectors = spark.read.schema(vectors.schema).parquet(table)
    longest = vectors.orderBy(F.col("n_tokens").desc(), utf16_key("doc")).limit(k).collect()
    if not longest:
        return vectors.select("doc", "n_tokens", F.lit(0).cast("bigint").alias("cid"), F.lit(0.0).alias("dist2"))
    run = _run(spark, vectors, [(i, r["v"]) for i, r in enumerate(longest)], dim=dim)
    return cl.assign_nearest(vectors, run.previous[None], dim, id_col="doc").select("doc", "n_tokens", "cid", "dist2")


def score_vector_files(
    spark: SparkSession, tables_dir: str, files: str, output: str | None = None, dim: int = DIM
) -> DataFrame:
    """Label vector text with the k-means centres of the points, and count lines per file and centre.

    ``files`` holds text under ``source_file=<name>/``. Accepted lines are written with their centre
    id as a further field to ``<output>/labelled``, in the same layout, and the others with their
    reason to ``<output>/quarantine``. Rejected lines are counted under a null ``cid``.
    """
    output = output or new_work_dir(spark, "scored-vectors")
    run = _run(spark, _usable(spark, tables_dir, dim), _seeds(spark, tables_dir, dim), dim=dim)
    text = spark.read.schema("line string, source_file string").text(files)
    parsed = vs.parse_vector_lines(text, dim).withColumn("reason", _line_reason(dim))
    nearest = cl.assign_nearest(parsed, run.centers[None], dim, id_col="line")
    good = F.col("reason").isNull()
    judged = nearest.select(
        "source_file", "line", "reason", F.when(good, F.col("cid")).alias("cid"), F.when(good, F.col("dist2")).alias("dist2")
    )
    judged.write.parquet(f"{output}/judged")
    judged = spark.read.schema(judged.schema).parquet(f"{output}/judged")
    labelled = F.concat(F.rtrim("line"), F.lit(" "), F.col("cid").cast("string"))
    judged.filter(good).select("source_file", labelled).write.partitionBy("source_file").text(f"{output}/labelled")
    judged.filter(~good).select("source_file", "line", "reason").write.parquet(f"{output}/quarantine")
    return judged.groupBy("source_file", "cid").agg(F.count(F.lit(1)).alias("n"), F.avg("dist2").alias("mean_dist2"))
