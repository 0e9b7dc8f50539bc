"""Corpus and index statistics built from the flat postings and the counted lines."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import tokens, utf16_key
from tessera.operators.index import collection_frequency, line_words


def utc_day(ts: F.Column | str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_instant(when: str | datetime) -> F.Column:
    """A timestamp literal for ``when``; a value without a zone is taken as UTC."""
    ts = datetime.fromisoformat(when) if isinstance(when, str) else when
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    micros = (ts - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def token_count(line: F.Column | str) -> F.Column:
    """Number of tokens of a line; 0 for a null line."""
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line.isNull(), F.lit(0)).otherwise(F.size(tokens(line)))


def index_totals(postings: DataFrame) -> DataFrame:
    """One row: n_documents, n_tokens, n_postings, n_words, max_df.

    One aggregation over grouping sets ``(word)`` and ``(doc)`` gives per-word and per-document
    rows in a single pass; a final one-row aggregate folds them.
    """
    g = postings.groupingSets([["word"], ["doc"]], "word", "doc").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.sum("tf").alias("tf"),
    )
    is_word = F.col("gid") == 1  # grouped by word, doc rolled up
    return g.agg(
        F.count_if(~is_word).cast("bigint").alias("n_documents"),
        F.coalesce(F.sum(F.when(is_word, F.col("tf"))), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce(F.sum(F.when(is_word, F.col("n"))), F.lit(0)).cast("bigint").alias("n_postings"),
        F.count_if(is_word).cast("bigint").alias("n_words"),
        F.max(F.when(is_word, F.col("n"))).cast("bigint").alias("max_df"),
    )


def document_lengths(lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Per document: n_files, n_lines (null, empty and blank included), n_tokens, n_words."""
    per_lines = lines.groupBy("doc").agg(
        F.count_distinct("file_id").alias("n_files"), F.count(F.lit(1)).alias("n_lines")
    )
    per_postings = postings.groupBy("doc").agg(
        F.sum("tf").cast("bigint").alias("n_tokens"), F.count(F.lit(1)).alias("n_words")
    )
    return per_lines.join(per_postings, "doc", "left").select(
        "doc",
        "n_files",
        "n_lines",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
    )


def top_terms_by_df(postings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` words held by most documents, ties by UTF-16 word order: rank, word, df, cf.

    ``orderBy`` + ``limit`` plans a partial top-k in every task and one merge of ``k`` rows
    per task, never a global sort.
    """
    top = (
        collection_frequency(postings)
        .withColumn("_k", utf16_key("word"))
        .orderBy(F.col("df").desc(), F.col("_k").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("df").desc(), F.col("_k").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "df", "cf")


def frequent_terms(postings: DataFrame, p: float = 0.5) -> DataFrame:
    """Words held by at least ``p`` of the documents with a token: word, df, ratio."""
    n_docs = postings.select("doc").distinct().count()
    if n_docs == 0:
        return postings.sparkSession.createDataFrame([], "word string, df bigint, ratio double")
    dfs = postings.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    return dfs.filter(F.col("df") >= F.lit(p * n_docs)).select(
        "word", "df", (F.col("df") / F.lit(float(n_docs))).alias("ratio")
    )


def rare_terms(postings: DataFrame) -> DataFrame:
    """Words occurring exactly once in the corpus, with their document."""
    return (
        postings.groupBy("word")
        .agg(F.sum("tf").alias("cf"), F.max("doc").alias("doc"))
        .filter(F.col("cf") == 1)
        .select("word", "doc")
    )


def df_change_since(lines: DataFrame, cutoff: str) -> DataFrame:
    """Words whose document count differs between lines read before ``cutoff`` and all lines.

    ``lines`` holds each line once with its earliest ``read_at``. A posting is 'before' when
    any of its occurrences was read before the cutoff, so one pass gives both counts.
    """
    cut = utc_instant(cutoff)
    first = line_words(lines, keep=("doc", "read_at")).groupBy("word", "doc").agg(F.min("read_at").alias("first"))
    return (
        first.groupBy("word")
        .agg(
            F.count_if(F.col("first") < cut).cast("bigint").alias("df_before"),
            F.count(F.lit(1)).alias("df_after"),
        )
        .filter(F.col("df_after") != F.col("df_before"))
    )


def daily_vocabulary(lines: DataFrame) -> DataFrame:
    """Per UTC day of (earliest) arrival: n_lines, n_tokens and n_new_words."""
    dated = lines.withColumn("day", utc_day("read_at"))
    per_day = dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(token_count("line")).cast("bigint").alias("n_tokens"),
    )
    first_day = line_words(dated, keep=("day",)).groupBy("word").agg(F.min("day").alias("day"))
    new = first_day.groupBy("day").agg(F.count(F.lit(1)).alias("n_new_words"))
    return per_day.join(new, "day", "left").select(
        "day", "n_lines", "n_tokens", F.coalesce("n_new_words", F.lit(0)).cast("bigint").alias("n_new_words")
    )


def document_keywords(postings: DataFrame, k: int) -> DataFrame:
    """(doc, rank, word, tf, weight): the ``k`` words that set each document apart.

    A word weighs its count times ``ln(N / df)``, to six decimals, so one that all ``N`` documents
    hold weighs nothing. Ties go to the lower word in UTF-16 order.
    """
    n = postings.agg(F.count_distinct("doc")).first()[0]
    df = postings.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    weight = F.round(F.col("tf") * F.log(F.lit(float(n)) / F.col("df")), 6)
    rank = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("weight"), utf16_key("word")))
    weighed = postings.join(df, "word").select("doc", "word", "tf", weight.alias("weight"))
    return weighed.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k).select("doc", "rank", "word", "tf", "weight")
