"""Streaming jobs over a folder of tables: the table file is read as a stream to its end.

Each function takes ``(spark, tables_dir)``, runs its stream until all available input is
processed, and returns the folded result. Checkpoint and output lie in ``work``, by default a
fresh folder under the work root; calling again with the same folder resumes the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import clustering as cl
from tessera.operators import index as ix
from tessera.plans.indexing import corpus_postings
from tessera.runtime import new_work_dir
from tessera.sources.corpus import read_table
from tessera.streaming import jobs
from tessera.streaming.runner import table_stream

DIM = 8


def streaming_postings(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream-postings")
    jobs.postings_stream(table_stream(spark, tables_dir, "corpus_lines"), read_table(spark, tables_dir, "corpus_files"), work)
    return jobs.read_postings(spark, work)


def streaming_daily_counts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream-daily")
    jobs.daily_counts_stream(
        table_stream(spark, tables_dir, "corpus_lines"), read_table(spark, tables_dir, "corpus_files"), work
    )
    return jobs.read_daily_counts(spark, work)


def watermarked_hourly_counts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream-hourly")
    jobs.hourly_counts_stream(table_stream(spark, tables_dir, "corpus_lines"), work)
    return jobs.read_hourly_counts(spark, work)


def streaming_term_lookup(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Lookups against an index built once and written to the work folder for every batch."""
    work = work or new_work_dir(spark, "stream-lookup")
    ix.collection_frequency(corpus_postings(spark, tables_dir)).write.mode("overwrite").parquet(f"{work}/index")
    stats = spark.read.parquet(f"{work}/index")
    jobs.term_lookup_stream(table_stream(spark, tables_dir, "term_queries"), stats, work)
    return jobs.read_term_lookups(spark, work)


def streaming_centroids(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream-centroids")
    jobs.centroid_stream(table_stream(spark, tables_dir, "points"), DIM, work)
    return jobs.read_centroids(spark, work, DIM)


def streaming_nearest_center(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream-nearest")
    centers = cl.collect_centers(read_table(spark, tables_dir, "seed_centers"), DIM)
    jobs.nearest_center_stream(table_stream(spark, tables_dir, "points"), centers, DIM, work)
    return jobs.read_assignments(spark, work)


def writing_sessions(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Bursts of writing by file, corrected as late lines arrive in the feed."""
    work = work or new_work_dir(spark, "stream-sessions")
    jobs.sessions_stream(table_stream(spark, tables_dir, "line_feed"), work)
    return jobs.read_sessions(spark, work)
