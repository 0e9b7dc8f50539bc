"""Streaming jobs over arriving corpus lines, points and word lookups.

Each job deduplicates its stream on the record id with ``dropDuplicates`` (state kept in the
checkpoint, with no watermark, because a redelivery or a late row may come at any time) and
writes per-batch results through :mod:`tessera.streaming.runner`. Aggregates are written as
per-batch partial sums and folded when read, so the state store only holds the seen ids and
a restart never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import vectors as vx
from tessera.operators import clustering as cl
from tessera.operators import index as ix
from tessera.operators import vectors as vo
from tessera.operators.corpus_stats import token_count, utc_day
from tessera.operators.search import request_words
from tessera.runtime import broadcast_if_small
from tessera.sources import corpus as cs
from tessera.sources import vectors as vs
from tessera.streaming.runner import batch_output, read_batches, run_until_done

# Most words of an index that are sent whole to every task of a lookup stream; more are shuffled.
LOOKUP_ROWS = 100_000


def counted_lines(lines_stream: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of current visible files, each ``line_id`` once across all micro-batches."""
    visible = broadcast_if_small(cs.visible_files(files))
    return lines_stream.join(visible, "file_id").dropDuplicates(["line_id"])


def postings_stream(lines_stream: DataFrame, files: DataFrame, work: str) -> None:
    """Per micro-batch postings deltas ``(word, doc, tf)`` under ``work/out``."""
    lines = counted_lines(lines_stream, files)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_output(f"{work}/out")(ix.term_frequency(batch), batch_id)

    run_until_done(lines, write, f"{work}/checkpoint")


def read_postings(spark: SparkSession, work: str) -> DataFrame:
    deltas = read_batches(spark, f"{work}/out", "word string, doc string, tf bigint")
    return deltas.groupBy("word", "doc").agg(F.sum("tf").cast("bigint").alias("tf"))


def daily_counts_stream(lines_stream: DataFrame, files: DataFrame, work: str) -> None:
    """Per micro-batch partial counts by day and document."""
    lines = counted_lines(lines_stream, files)

    def write(batch: DataFrame, batch_id: int) -> None:
        # One row for each day and document; the lines are read, deduplicated and counted once.
        per_doc = batch.groupBy(utc_day("read_at").alias("day"), "doc").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("line").isNull()).alias("n_null"),
            F.sum(token_count("line")).cast("bigint").alias("n_tokens"),
        )
        batch_output(f"{work}/counts")(per_doc, batch_id)

    run_until_done(lines, write, f"{work}/checkpoint")


def read_daily_counts(spark: SparkSession, work: str) -> DataFrame:
    counts = read_batches(spark, f"{work}/counts", "day date, doc string, n_lines bigint, n_null bigint, n_tokens bigint")
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("n_lines", "n_null", "n_tokens")]
    per_doc = counts.groupBy("day", "doc").agg(*sums)
    return per_doc.groupBy("day").agg(*sums, F.count(F.lit(1)).alias("n_docs"))


def hourly_counts_stream(lines_stream: DataFrame, work: str, *, delay: str = "1 day") -> None:
    """Hourly line and token counts, each hour written once the watermark passes its end.

    Rows later than the watermark are dropped, both by the deduplication (redeliveries within
    the delay count once) and by the windowed aggregation. Tokens are counted first, so the text
    is not shuffled.
    """
    hourly = (
        lines_stream.select("line_id", "read_at", token_count("line").alias("n"))
        .withWatermark("read_at", delay)
        .dropDuplicatesWithinWatermark(["line_id"])
        .groupBy(F.window("read_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("n").cast("bigint").alias("n_tokens"))
        .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "n_lines", "n_tokens")
    )
    run_until_done(hourly, batch_output(f"{work}/out"), f"{work}/checkpoint", output_mode="append")


def read_hourly_counts(spark: SparkSession, work: str) -> DataFrame:
    out = read_batches(spark, f"{work}/out", "hour_start timestamp, hour_end timestamp, n_lines bigint, n_tokens bigint")
    return out.select("hour_start", "hour_end", "n_lines", "n_tokens")


def term_lookup_stream(requests_stream: DataFrame, stats: DataFrame, work: str) -> None:
    """Answer each arriving request against a fixed ``(word, df, cf)`` table."""
    answers = (
        request_words(requests_stream)
        .join(broadcast_if_small(stats, LOOKUP_ROWS), "word", "left")
        .select(
            "query_id",
            "word",
            F.coalesce("df", F.lit(0)).cast("bigint").alias("df"),
            F.coalesce("cf", F.lit(0)).cast("bigint").alias("cf"),
        )
    )
    run_until_done(answers, batch_output(f"{work}/out"), f"{work}/checkpoint")


def read_term_lookups(spark: SparkSession, work: str) -> DataFrame:
    out = read_batches(spark, f"{work}/out", "query_id bigint, word string, df bigint, cf bigint")
    return out.select("query_id", "word", "df", "cf")


def centroid_stream(points_stream: DataFrame, dim: int, work: str) -> None:
    """Per micro-batch partial sums of usable points per dataset; unusable ones quarantined."""
    points = points_stream.dropDuplicates(["point_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            reason = vs.point_reason("coords", dim)
            bad = batch.select("point_id", reason.alias("reason")).filter(
                F.col("reason").isin("null_vector", "short_vector", "null_element", "non_finite")
            )
            batch_output(f"{work}/quarantine")(bad, batch_id)
            usable = batch.filter(vx.is_usable("coords", dim, finite=True)).select(
                "dataset", vx.truncate("coords", dim).alias("v")
            )
            batch_output(f"{work}/sums")(vo.group_sums(usable, ["dataset"], "v", dim), batch_id)
        finally:
            batch.unpersist()

    run_until_done(points, write, f"{work}/checkpoint")


def read_centroids(spark: SparkSession, work: str, dim: int) -> DataFrame:
    sums = read_batches(spark, f"{work}/sums", "dataset string, n bigint, s array<double>")
    parts = [F.sum(F.get("s", i)).alias(f"_s{i}") for i in range(dim)]
    total = sums.groupBy("dataset").agg(F.sum("n").cast("bigint").alias("n"), *parts)
    s = F.array(*[F.col(f"_s{i}") for i in range(dim)])
    return total.select("dataset", "n", vo.mean_of_sums("n", s, dim).alias("center"))


def nearest_center_stream(points_stream: DataFrame, centers: list, dim: int, work: str) -> None:
    """Assign each arriving usable point, once, to its nearest centre."""
    usable = (
        points_stream.dropDuplicates(["point_id"])
        .filter(vx.is_usable("coords", dim, finite=True))
        .select("point_id", vx.truncate("coords", dim).alias("v"))
    )
    assigned = cl.assign_nearest(usable, centers, dim).select("point_id", "cid", "dist2")
    run_until_done(assigned, batch_output(f"{work}/out"), f"{work}/checkpoint")


def read_assignments(spark: SparkSession, work: str) -> DataFrame:
    out = read_batches(spark, f"{work}/out", "point_id bigint, cid bigint, dist2 double")
    return out.select("point_id", "cid", "dist2")


PIECE_SECONDS = 3 * 3600  # lines of one piece are never a whole gap apart
SESSION_GAP = "6 hours"
PIECES = "file_id bigint, piece bigint, started_at timestamp, ended_at timestamp, n_lines bigint, n_tokens bigint"


def sessions_stream(feed_stream: DataFrame, work: str) -> None:
    """Per micro-batch, the lines of each file and three hours of writing as one row.

    Lines of three hours always share a session, so late lines only change sums, minima and
    maxima, however late they come, and no state has to be kept in the stream.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        piece = F.floor(F.unix_micros("written_at") / (PIECE_SECONDS * 1_000_000))
        pieces = batch.groupBy("file_id", piece.alias("piece")).agg(
            F.min("written_at").alias("started_at"),
            F.max("written_at").alias("ended_at"),
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(token_count("line")).cast("bigint").alias("n_tokens"),
        )
        batch_output(f"{work}/pieces")(pieces, batch_id)

    run_until_done(feed_stream, write, f"{work}/checkpoint")


def read_sessions(spark: SparkSession, work: str) -> DataFrame:
    """Runs of writing by file: (file_id, started_at, ended_at, n_lines, n_tokens).

    A piece starts a session if it begins a whole gap after the one before it ended. A file has at
    most one piece for every three hours, however many lines it holds.
    """
    pieces = read_batches(spark, f"{work}/pieces", PIECES).groupBy("file_id", "piece").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    in_order = Window.partitionBy("file_id").orderBy("piece")
    apart = F.col("started_at") >= F.lag("ended_at").over(in_order) + F.expr(f"INTERVAL {SESSION_GAP}")
    session = F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(in_order)
    return pieces.withColumn("session", session).groupBy("file_id", "session").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("n_tokens").cast("bigint").alias("n_tokens"),
    ).drop("session")
