"""Index jobs over a folder of corpus tables (``corpus_lines``, ``corpus_files``, ``documents``).

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; the ones that export
text write to a fresh folder under the session's shared work folder and read it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import index as ix
from tessera.runtime import new_work_dir, spread
from tessera.sinks.index_text import write_index_text
from tessera.sources import corpus as cs


def corpus_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ix.term_frequency(cs.load_indexed_lines(spark, tables_dir))


def build_index(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``(word, df, line)``: one index entry per word of the readable corpus."""
    return ix.index_lines(ix.posting_lists(ix.term_frequency(cs.indexed_lines(lines, files))))


def text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines of the current visible files, split at CR: (line_id, piece, file_id, text)."""
    lines = cs.load_indexed_lines(spark, tables_dir)
    return cs.scan_pieces(lines.select("line_id", "file_id", "line")).select(
        "line_id", "piece", "file_id", "text"
    )


def document_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed file with its document name and its hidden and current flags."""
    files = cs.read_table(spark, tables_dir, "corpus_files")
    return cs.document_names(files).select("file_id", "doc", "hidden", "current")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every distinct line, any file: (line_id, pos, token)."""
    lines = cs.distinct_lines(cs.read_table(spark, tables_dir, "corpus_lines").select("line_id", "line"))
    return ix.line_tokens(lines)


def normalize_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct token of the corpus with its index word: (token, word).

    Redelivered lines hold the same tokens, so lines are not deduplicated here; the distinct
    aggregation removes repeats map-side before its shuffle.
    """
    lines = cs.read_table(spark, tables_dir, "corpus_lines").select("line")
    distinct_tokens = lines.select(F.explode(ix.tokens("line")).alias("token")).distinct()
    return distinct_tokens.select("token", ix.index_word("token").alias("word"))


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_postings(spark, tables_dir)


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ix.document_frequency(corpus_postings(spark, tables_dir))


def sorted_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ix.sorted_postings(corpus_postings(spark, tables_dir))


def posting_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ix.posting_lists(corpus_postings(spark, tables_dir))


def shard_index(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    words = corpus_postings(spark, tables_dir).select("word").distinct()
    return ix.with_shard(words, n)


def index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The structured index as ``(word, df, line)`` without writing it."""
    return ix.index_lines(ix.posting_lists(corpus_postings(spark, tables_dir)))


def inverted_index(spark: SparkSession, tables_dir: str, output: str | None = None, n: int = 1) -> DataFrame:
    """Whole job: corpus tables in, index text out, and its rows ``(word, df, line)``.

    Writes to ``output`` (a fresh folder under the work root when not given); an existing
    output folder is an error.
    """
    return export_index(index(spark, tables_dir), output or new_work_dir(spark, "inverted-index"), n)


def export_index(built: DataFrame, output: str, n: int) -> DataFrame:
    """Write ``(word, df, line)`` rows as index text and return them from a saved copy.

    The copy keeps the index from being built a second time to sort it, and keeps a leading
    U+FEFF, which text readers take for a byte order mark.
    """
    spark = built.sparkSession
    table = new_work_dir(spark, "index-table")
    built.write.parquet(table)
    saved = spark.read.schema(built.schema).parquet(table)
    write_index_text(saved, output, n)
    return saved


def write_index(spark: SparkSession, tables_dir: str, n: int = 3, output: str | None = None) -> DataFrame:
    """Export the index in ``n`` shards and return the written ``(shard, line)``."""
    saved = export_index(index(spark, tables_dir), output or new_work_dir(spark, "index-shards"), n)
    return ix.with_shard(saved, n).select("shard", "line")


def table_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index a document table; the decimal ``doc_id`` is the document name.

    The table is read with only its two needed columns. Where few large row groups would leave most
    cores without work, rows are spread before tokenizing; otherwise texts are never shuffled.
    """
    docs = cs.read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("string").alias("doc"), F.col("text").alias("line")
    )
    return ix.index_lines(ix.posting_lists(ix.term_frequency(spread(docs))))
