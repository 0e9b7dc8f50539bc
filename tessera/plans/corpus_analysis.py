"""Statistics, lookups and search over the corpus tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import corpus_stats as st
from tessera.operators import index as ix
from tessera.operators import posting_blocks, search, similarity, sketches, vocabulary
from tessera.plans.indexing import corpus_postings
from tessera.runtime import broadcast_if_small, new_work_dir, saved
from tessera.sources import corpus as cs

# The cutoff for comparing the index before and after a point in time (UTC).
DF_CHANGE_CUTOFF = "2026-04-05T00:00:00+00:00"


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.index_totals(corpus_postings(spark, tables_dir))


def collection_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ix.collection_frequency(corpus_postings(spark, tables_dir))


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    # both branches read the same deduplicated lines; Spark reuses that shuffle
    lines = cs.load_indexed_lines(spark, tables_dir)
    return st.document_lengths(lines, ix.term_frequency(lines))


def top_terms_by_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.top_terms_by_df(corpus_postings(spark, tables_dir), 100)


def frequent_terms_by_df_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.frequent_terms(corpus_postings(spark, tables_dir), 0.5)


def rare_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.rare_terms(corpus_postings(spark, tables_dir))


def index_change_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = cs.load_indexed_lines(spark, tables_dir, earliest_read=True)
    return st.df_change_since(lines, DF_CHANGE_CUTOFF)


def daily_vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.daily_vocabulary(cs.load_indexed_lines(spark, tables_dir, earliest_read=True))


def shard_balance(spark: SparkSession, tables_dir: str, n: int = 16) -> DataFrame:
    """Words, postings and text bytes per shard for ``n`` shards, empty shards included."""
    # A line is "word\t: df :" and a line feed around one " (doc, tf)" for each posting.
    entry = F.octet_length("doc") + F.length(F.col("tf").cast("string")) + 5
    words = corpus_postings(spark, tables_dir).groupBy("word").agg(
        F.count(F.lit(1)).alias("df"), F.sum(entry).alias("entries")
    )
    line = F.octet_length("word") + F.length(F.col("df").cast("string")) + F.col("entries") + 6
    sized = ix.with_shard(words, n).groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_words"), F.sum("df").alias("n_postings"), F.sum(line).alias("n_bytes")
    )
    shards = spark.range(n).select(F.col("id").cast("int").alias("shard"))
    return shards.join(sized, "shard", "left").select(
        "shard",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_words", "n_postings", "n_bytes")],
    )


def merged_document_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document names shared by several current visible files, with their line counts."""
    files = cs.visible_files(cs.read_table(spark, tables_dir, "corpus_files"))
    shared = files.groupBy("doc").agg(F.count(F.lit(1)).alias("n_files")).filter(F.col("n_files") >= 2)
    members = files.join(shared.select("doc"), "doc", "left_semi")
    lines = cs.read_table(spark, tables_dir, "corpus_lines").select("line_id", "file_id")
    counted = (
        lines.join(broadcast_if_small(members), "file_id")
        .groupBy("doc")
        .agg(F.count_distinct("line_id").alias("n_lines"))
    )
    return shared.join(counted, "doc", "left").select(
        "doc", "n_files", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines")
    )


def index_input_report(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Counts of lines and files the index skips or treats specially, by kind.

    Every quarantined ``(line_id, kind)`` is written to ``quarantine`` (a fresh folder under
    the work root by default) before counting.
    """
    lines = cs.read_table(spark, tables_dir, "corpus_lines")
    names = cs.document_names(cs.read_table(spark, tables_dir, "corpus_files"))
    per_line = lines.groupBy("line_id").agg(
        F.first("file_id").alias("file_id"),
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("line").isNull().cast("int")).alias("is_null"),
    )
    info = broadcast_if_small(names.select("file_id", "hidden", "current"))
    tagged = per_line.join(info, "file_id", "left")
    kinds = F.array(
        F.when(F.col("hidden").isNull(), F.lit("unlisted_line")),
        F.when(F.col("hidden"), F.lit("hidden_line")),
        F.when(~F.col("hidden") & ~F.col("current"), F.lit("superseded_line")),
        F.when(F.col("is_null") == 1, F.lit("null_line")),
        F.when(F.col("copies") > 1, F.lit("redelivered_line")),
    )
    flagged = tagged.select("line_id", F.explode(F.array_compact(kinds)).alias("kind"))
    quarantine = quarantine or new_work_dir(spark, "index-input-quarantine")
    flagged.write.partitionBy("kind").parquet(quarantine)
    line_counts = spark.read.schema("line_id bigint, kind string").parquet(quarantine).groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    with_lines = lines.select("file_id").distinct()
    empty = (
        names.filter(F.col("current") & ~F.col("hidden"))
        .join(with_lines, "file_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("empty_file").alias("kind"), "n")
    )
    all_kinds = spark.createDataFrame(
        [(k,) for k in ("unlisted_line", "hidden_line", "superseded_line", "null_line", "redelivered_line", "empty_file")],
        "kind string",
    )
    return all_kinds.join(line_counts.unionByName(empty), "kind", "left").select(
        "kind", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.read_table(spark, tables_dir, "term_queries")


def term_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.term_lookup(_requests(spark, tables_dir), corpus_postings(spark, tables_dir))


def _requested_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings of the requests' words, counted once and saved for the steps that follow."""
    lines = cs.load_delivered_lines(spark, tables_dir)
    return saved(search.requested_postings(_requests(spark, tables_dir), lines), "requested-postings")


def conjunctive_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.conjunctive_search(_requests(spark, tables_dir), _requested_postings(spark, tables_dir), 10)


def disjunctive_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.disjunctive_search(_requests(spark, tables_dir), _requested_postings(spark, tables_dir), 10)


def query_term_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.term_coverage(_requests(spark, tables_dir), _requested_postings(spark, tables_dir))


def phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in which the words of a request stand next to each other in the order asked."""
    return search.phrase_search(_requests(spark, tables_dir), cs.load_delivered_lines(spark, tables_dir))


def search_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents of each request, each with the line that fits the request best."""
    requests, lines = _requests(spark, tables_dir), cs.load_delivered_lines(spark, tables_dir)
    found = saved(search.requested_words_by_line(requests, lines), "requested-words")
    return search.search_result_lines(requests, lines, found, 10)


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each document apart from the rest of the corpus."""
    return st.document_keywords(saved(corpus_postings(spark, tables_dir), "postings"), 10)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each document, scored by BM25 over the word index."""
    return similarity.similar_documents(saved(corpus_postings(spark, tables_dir), "postings"), 10)


def df_when_asked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request word's document count as the index stood when it was asked for."""
    return search.df_when_asked(_requests(spark, tables_dir), cs.load_delivered_lines(spark, tables_dir))


def closest_known_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A spelling for each requested word that no document holds."""
    words = search.request_words(_requests(spark, tables_dir))
    return vocabulary.closest_words(words, saved(ix.document_frequency(corpus_postings(spark, tables_dir)), "known-words"))


def words_used_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of words that at least three in ten documents hold, and how far from chance they are."""
    return vocabulary.words_together(saved(corpus_postings(spark, tables_dir), "postings"), (3, 10))


def blocked_postings(spark: SparkSession, tables_dir: str, size: int = 128, output: str | None = None) -> DataFrame:
    """Store the index as coded blocks under ``output/blocks`` and document numbers under
    ``output/documents``, and return the stored blocks."""
    output = output or new_work_dir(spark, "blocked-postings")
    postings = saved(corpus_postings(spark, tables_dir), "postings")
    posting_blocks.document_numbers(postings).write.parquet(f"{output}/documents")
    blocks = posting_blocks.posting_blocks(postings, spark.read.parquet(f"{output}/documents"), size)
    blocks.write.parquet(f"{output}/blocks")
    return spark.read.schema(blocks.schema).parquet(f"{output}/blocks")


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_words(cs.load_indexed_lines(spark, tables_dir))


def approx_df_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.df_quantiles(corpus_postings(spark, tables_dir))


def heavy_hitter_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitters(cs.load_indexed_lines(spark, tables_dir), 100, 0.0001)
