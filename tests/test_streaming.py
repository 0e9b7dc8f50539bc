"""Streams fed in several files, stopped and restarted, end equal to the batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import clustering as cl
from tessera.plans import indexing, stream_jobs, vector_jobs
from tessera.sources.corpus import read_table
from tessera.streaming import jobs
from tessera.streaming.runner import table_stream


def _stage(spark, src_dir, name, dest, parts, order, *, visible=None):
    """Copy a table into ``parts`` files, each holding a slice of rows by ``order``; only the
    first ``visible`` files are placed where the stream looks, the rest come later."""
    df = read_table(spark, src_dir, name)
    with_slice = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        part = with_slice.filter(F.col("_slice") == i).drop("_slice")
        part.coalesce(1).write.parquet(os.path.join(dest, f"tmp-{i}"))
        (f,) = [x for x in os.listdir(os.path.join(dest, f"tmp-{i}")) if x.endswith(".parquet")]
        target = os.path.join(dest, f"{name}.parquet" if visible is None or i <= visible else "later")
        os.makedirs(target, exist_ok=True)
        os.link(os.path.join(dest, f"tmp-{i}", f), os.path.join(target, f"{name}-{i:03d}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_postings_stream_with_restart_equals_batch(spark, sf001, scratch):
    staged = os.path.join(scratch, "in")
    os.makedirs(staged)
    _stage(spark, sf001, "corpus_lines", staged, 3, "read_at", visible=2)
    files = read_table(spark, sf001, "corpus_files")
    work = os.path.join(scratch, "work")
    jobs.postings_stream(table_stream(spark, staged, "corpus_lines", files_per_batch=1), files, work)
    # the stream stops; a new file arrives; the restarted stream takes only the new file
    os.link(os.path.join(staged, "later", "corpus_lines-003.parquet"), os.path.join(staged, "corpus_lines.parquet", "003.parquet"))
    jobs.postings_stream(table_stream(spark, staged, "corpus_lines", files_per_batch=1), files, work)
    got = jobs.read_postings(spark, work)
    assert _rows(got) == _rows(indexing.term_frequency(spark, sf001))


def test_centroid_stream_counts_each_point_once(spark, sf001, scratch):
    staged = os.path.join(scratch, "in")
    os.makedirs(staged)
    _stage(spark, sf001, "points", staged, 4, "received_at")
    work = os.path.join(scratch, "work")
    jobs.centroid_stream(table_stream(spark, staged, "points", files_per_batch=1), 8, work)
    got = {r.dataset: (r.n, r.center) for r in jobs.read_centroids(spark, work, 8).collect()}
    want = {r.dataset: (r.n, r.center) for r in vector_jobs.centroids(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert all(abs(a - b) <= 1e-9 * max(1.0, abs(b)) for a, b in zip(got[k][1], want[k][1]))


def test_nearest_stream_emits_each_point_once(spark, sf001, scratch):
    staged = os.path.join(scratch, "in")
    os.makedirs(staged)
    _stage(spark, sf001, "points", staged, 3, "received_at")
    work = os.path.join(scratch, "work")
    centers = cl.collect_centers(read_table(spark, sf001, "seed_centers"), 8)
    jobs.nearest_center_stream(table_stream(spark, staged, "points", files_per_batch=1), centers, 8, work)
    got = jobs.read_assignments(spark, work)
    assert got.count() == got.select("point_id").distinct().count()
    want = vector_jobs.vector_validation(spark, sf001)
    assert got.join(want.filter(F.col("reason") != "long_vector"), "point_id").count() == 0


def test_resumed_job_keeps_its_result(spark, sf0001, scratch):
    work = os.path.join(scratch, "work")
    first = _rows(stream_jobs.streaming_centroids(spark, sf0001, work).select("dataset", "n").fillna(""))
    again = _rows(stream_jobs.streaming_centroids(spark, sf0001, work).select("dataset", "n").fillna(""))
    assert first and first == again


def test_sessions_are_corrected_by_late_lines(spark, sf001, scratch):
    staged = os.path.join(scratch, "in")
    os.makedirs(staged)
    _stage(spark, sf001, "line_feed", staged, 4, "arrived_at", visible=3)
    work = os.path.join(scratch, "work")
    early = _rows(stream_jobs.writing_sessions(spark, staged, work))
    os.link(os.path.join(staged, "later", "line_feed-004.parquet"), os.path.join(staged, "line_feed.parquet", "004.parquet"))
    late = _rows(stream_jobs.writing_sessions(spark, staged, work))
    assert late == _rows(stream_jobs.writing_sessions(spark, sf001)) and set(early) - set(late)
    assert sum(r[3] for r in late) == read_table(spark, sf001, "line_feed").count()


def test_small_files_share_a_batch(spark, sf0001, scratch):
    staged = os.path.join(scratch, "in")
    os.makedirs(staged)
    _stage(spark, sf0001, "points", staged, 6, "received_at")
    work = os.path.join(scratch, "work")
    jobs.centroid_stream(table_stream(spark, staged, "points"), 8, work)
    assert os.listdir(os.path.join(work, "sums")) == ["batch_id=0"]


def test_hourly_counts_do_not_keep_the_text(spark, sf0001, scratch, monkeypatch):
    seen = []
    monkeypatch.setattr(jobs, "run_until_done", lambda hourly, *a, **k: seen.append(hourly))
    jobs.hourly_counts_stream(table_stream(spark, sf0001, "corpus_lines"), scratch)
    step = seen[0]._jdf.queryExecution().analyzed()
    while step.nodeName() != "DeduplicateWithinWatermark":
        step = step.children().apply(0)
    assert [c.split("#")[0] for c in step.output().mkString(" ").split(" ")] == ["line_id", "read_at", "n"]


def test_lookup_stream_ships_only_small_indexes(spark, monkeypatch):
    limits = []
    monkeypatch.setattr(jobs, "broadcast_if_small", lambda df, limit=2_000_000: limits.append(limit) or df)
    monkeypatch.setattr(jobs, "run_until_done", lambda *_: None)
    requests = spark.createDataFrame([(1, "a")], "query_id bigint, query_text string")
    jobs.term_lookup_stream(requests, spark.createDataFrame([("a", 1, 1)], "word string, df bigint, cf bigint"), "unused")
    assert limits and max(limits) <= 100_000
