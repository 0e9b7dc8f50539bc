"""Relations between index words: spellings one edit apart, and words that documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import utf16_key
from tessera.runtime import broadcast_if_small, saved


def _with_letter_removed(word: Column) -> Column:
    """The word itself and every form of it that lacks one character."""
    short = F.transform(
        F.sequence(F.lit(1), F.length(word)),
        lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))),
    )
    return F.array_distinct(F.array_append(short, word))


def closest_words(words: DataFrame, known: DataFrame) -> DataFrame:
    """(word, suggestion, df, n_near) for words that ``known(word, df)`` lacks.

    Two words one edit apart agree once at most one character is removed from each, so only words
    that share such a form are compared. Known words of other lengths are left out first; they may
    be very long. The suggestion is the near word with the highest ``df``, then the lowest in
    UTF-16 order; words without any have nulls and ``n_near`` 0.
    """
    unknown = saved(words.select("word").distinct().join(known, "word", "left_anti"), "unknown-words")
    sizes = unknown.select(F.explode(F.sequence(F.length("word") - 1, F.length("word") + 1)).alias("size")).distinct()
    fitting = known.withColumn("size", F.length("word")).join(broadcast_if_small(sizes), "size", "left_semi")
    forms = fitting.select(F.struct("word", "df").alias("other"), F.explode(_with_letter_removed(F.col("word"))).alias("form"))
    asked = unknown.select("word", F.explode(_with_letter_removed(F.col("word"))).alias("form"))
    near = (
        forms.join(broadcast_if_small(asked), "form")
        .select("word", "other")
        .distinct()
        .filter(F.levenshtein("word", "other.word", 1) == 1)
    )
    order = F.struct((-F.col("other.df")).alias("df"), utf16_key("other.word").alias("key"))
    best = near.groupBy("word").agg(F.min_by("other", order).alias("best"), F.count(F.lit(1)).alias("n_near"))
    return unknown.join(best, "word", "left").select(
        "word", F.col("best.word").alias("suggestion"), F.col("best.df").alias("df"), F.coalesce("n_near", F.lit(0)).alias("n_near")
    )


def words_together(postings: DataFrame, share: tuple[int, int]) -> DataFrame:
    """(word_a, word_b, n_docs, lift) of word pairs held by at least ``share`` of all documents.

    Each word of such a pair is held by that share itself. So few words are left to pair, however
    many documents there are, that every document lists its own and pairs are counted where they
    arise. ``lift`` is the count over what independent words would have.
    """
    part, whole = share
    n = postings.agg(F.count_distinct("doc")).first()[0]
    enough = lambda count: F.col(count) * whole >= part * n
    common = saved(postings.groupBy("word").agg(F.count(F.lit(1)).alias("df")).filter(enough("df")), "common-words")
    own = postings.join(F.broadcast(common), "word").groupBy("doc").agg(
        F.array_sort(F.collect_list(F.struct(utf16_key("word").alias("key"), "word", "df"))).alias("words")
    )
    # Documents with equal lists are paired once.
    lists = own.groupBy("words").agg(F.count(F.lit(1)).alias("n"))
    first = lists.select("n", "words", F.posexplode("words").alias("i", "a"))
    pairs = first.select("n", "a", F.explode(F.slice("words", F.col("i") + 2, F.size("words"))).alias("b"))
    together = pairs.groupBy("a", "b").agg(F.sum("n").alias("n_docs")).filter(enough("n_docs"))
    lift = F.col("n_docs") * F.lit(float(n)) / (F.col("a.df").cast("double") * F.col("b.df"))
    return together.select(F.col("a.word").alias("word_a"), F.col("b.word").alias("word_b"), "n_docs", lift.alias("lift"))
