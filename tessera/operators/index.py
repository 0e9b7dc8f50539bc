"""Index operators: tokens, postings, document counts, posting lists, index lines and shards.

The flat postings table ``(word, doc, tf)`` is the form that scales: it is built with one
partially aggregated shuffle on ``(word, doc)``, so a word that occurs everywhere costs one
row per map partition before the shuffle. Posting lists and index lines hold a word's whole
list in one row, which is what the index format asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import work_root
from tessera.functions.text import index_line, index_word, java_string_hash_shard, tokens, utf16_key


def line_tokens(lines: DataFrame, *, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token of each line: ``keep`` columns, ``pos`` (0-based) and ``token``.

    Case and Unicode form are unchanged; null, empty and blank lines give no rows.
    """
    return lines.select(*keep, F.posexplode(tokens("line")).alias("pos", "token"))


def line_words(lines: DataFrame, *, keep: tuple[str, ...] = ("doc",)) -> DataFrame:
    """One row per token occurrence, lower-cased: ``keep`` columns and ``word``.

    The line is lower-cased once and then split; the delimiters are not case-ignorable, so
    this equals lower-casing every token.
    """
    return lines.select(*keep, F.explode(tokens(index_word("line"))).alias("word"))


def term_frequency(lines: DataFrame) -> DataFrame:
    """Postings ``(word, doc, tf)``: occurrences of each word in each document.

    ``lines`` carries ``doc`` and ``line``, each line counted once.
    """
    return line_words(lines).groupBy("word", "doc").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(postings: DataFrame) -> DataFrame:
    """``(word, df)``: documents holding each word, from the postings."""
    return postings.groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def collection_frequency(postings: DataFrame) -> DataFrame:
    """``(word, cf, df)``: total occurrences and documents holding each word."""
    return postings.groupBy("word").agg(
        F.sum("tf").cast("bigint").alias("cf"), F.count(F.lit(1)).alias("df")
    )


def posting_lists(postings: DataFrame) -> DataFrame:
    """``(word, df, postings array<struct<doc, tf>>)`` with documents in UTF-16 order.

    ``collect_list`` has no order, so the list is sorted on a UTF-16 key carried beside each
    posting and the key is dropped afterwards.
    """
    keyed = F.struct(utf16_key("doc").alias("k"), F.col("doc"), F.col("tf"))
    ordered = F.sort_array(F.collect_list(keyed))
    return postings.groupBy("word").agg(
        F.count(F.lit(1)).alias("df"),
        F.transform(ordered, lambda p: F.struct(p["doc"].alias("doc"), p["tf"].alias("tf"))).alias("postings"),
    )


def index_lines(lists: DataFrame) -> DataFrame:
    """``(word, df, line)`` from posting lists: ``word<TAB>: df : (doc, tf) ...``."""
    return lists.select("word", "df", index_line("word", "df", "postings").alias("line"))


def with_shard(df: DataFrame, n: int, word: str = "word") -> DataFrame:
    """Adds ``shard``: the word's Java string hash with the sign bit cleared, modulo ``n``."""
    return df.withColumn("shard", java_string_hash_shard(word, n))


def word_share_vectors(postings: DataFrame, dim: int) -> DataFrame:
    """``(doc, n_tokens, v)``: coordinate i is the share of a document's tokens whose word has shard i."""
    shares = with_shard(postings, dim).groupBy("doc", "shard").agg(F.sum("tf").alias("c"))
    docs = shares.groupBy("doc").agg(
        F.sum("c").cast("bigint").alias("n_tokens"),
        F.map_from_entries(F.collect_list(F.struct("shard", "c"))).alias("counts"),
    )
    share = lambda i: F.coalesce(F.try_element_at("counts", i), F.lit(0)) / F.col("n_tokens")
    return docs.select("doc", "n_tokens", F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), share).alias("v"))


def sorted_postings(postings: DataFrame) -> DataFrame:
    """Postings in index order with ``word_rank`` (place of the word) and ``pos`` (place of
    the document within the word), both 1-based and in UTF-16 order.

    The postings are range partitioned and sorted once, so a word held by most documents lies
    in several partitions. Places are counted inside each partition and shifted by what the
    partitions before it hold, known from one small row per partition. ``checkpoint`` keeps
    the partition boundaries fixed.
    """
    spark = postings.sparkSession
    work_root(spark)  # makes sure the session has a checkpoint folder
    order = ["_word", "_doc"]
    part = (
        postings.select("word", "doc", "tf", utf16_key("word").alias("_word"), utf16_key("doc").alias("_doc"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = part.groupBy("_part", "_word").agg(F.count(F.lit(1)).alias("n"))
    summary = counts.groupBy("_part").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.min("_word").alias("first"),
        F.max("_word").alias("last"),
        F.max_by("n", "_word").alias("n_last"),
    )
    shifts, words, last, n_last = [], 0, None, 0
    for p in sorted(summary.collect(), key=lambda p: p["_part"]):
        goes_on = p["first"] == last  # the word began in an earlier partition
        held = n_last if goes_on else 0
        words -= goes_on
        shifts.append((p["_part"], words, p["first"], held))
        words += p["n_words"]
        last, n_last = p["last"], p["n_last"] + (held if p["n_words"] == 1 else 0)
    shift = spark.createDataFrame(shifts, "_part int, _words bigint, _first binary, _held bigint")
    word_place = F.dense_rank().over(Window.partitionBy("_part").orderBy("_word"))
    doc_place = F.row_number().over(Window.partitionBy("_part", "_word").orderBy("_doc"))
    held = F.when(F.col("_word") == F.col("_first"), F.col("_held")).otherwise(0)
    return part.join(F.broadcast(shift), "_part").select(
        "word",
        "doc",
        "tf",
        (F.col("_words") + word_place).cast("bigint").alias("word_rank"),
        (held + doc_place).cast("int").alias("pos"),
    )
