"""Approximate statistics in bounded memory: distinct words, df quantiles, heavy hitters."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.index import document_frequency, line_words


def approx_distinct_words(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: ``n_words`` estimated with HyperLogLog++ and the exact ``n_tokens``.

    Each task keeps one fixed-size sketch; only sketches are shuffled. The default relative
    standard deviation of 0.5% keeps the estimate within 2% with overwhelming probability.
    """
    words = line_words(lines, keep=())
    return words.agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("n_words"),
        F.count(F.lit(1)).cast("bigint").alias("n_tokens"),
    )


def df_quantiles(postings: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Approximate document-frequency quantiles with exact ``max_df`` and ``n_words``.

    ``percentile_approx`` with accuracy A has rank error at most W / A, here 0.0001 * W.
    """
    dfs = document_frequency(postings)
    agg = dfs.agg(
        F.percentile_approx("df", list(qs), accuracy).alias("dfq"),
        F.max("df").cast("bigint").alias("max_df"),
        F.count(F.lit(1)).cast("bigint").alias("n_words"),
    )
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select(
        F.posexplode(F.arrays_zip(q_arr.alias("q"), F.col("dfq").alias("df"))).alias("i", "z"), "max_df", "n_words"
    ).select(F.col("z.q").alias("q"), F.col("z.df").cast("bigint").alias("df"), "max_df", "n_words")


def heavy_hitters(lines: DataFrame, k: int = 100, epsilon: float = 0.0001) -> DataFrame:
    """Approximately the ``k`` most frequent words, each with ``cf_est``.

    One pass: every task keeps a sketch of frequent items, and only sketches are merged. A sketch of
    ``m`` counters is off by at most 3.5 / m of all words, so ``m`` follows from ``epsilon``: no
    estimate is further off than that share, and no word is missed that is more frequent than the
    k-th by more.
    """
    counters = min(1_000_000, max(k, ceil(3.5 / epsilon)))
    top = line_words(lines, keep=()).agg(F.expr(f"approx_top_k(word, {int(k)}, {counters})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("word"), F.col("t.count").alias("cf_est"))
