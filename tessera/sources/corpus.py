"""The corpus as loaded tables: lines delivered by a line reader, and the file listing.

``corpus_lines(line_id, file_id, line_offset, line, read_at)`` holds one row per line read
(redeliveries are exact copies with the same ``line_id``); ``corpus_files(file_id, path,
version, ...)`` lists every file version. The indexer reads a line only when its file is
listed, is the newest version of its path and is not hidden (base name starting with ``_`` or
``.``). A document is named by the file's base name, so same-named files in different folders
form one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.runtime import BROADCAST_ROW_LIMIT, broadcast_if_small, row_count_at_most, saved, spread


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def base_name(path: F.Column) -> F.Column:
    """Text after the last '/', or the whole path when it has none; nothing is decoded."""
    return F.substring_index(path, "/", -1)


def document_names(files: DataFrame) -> DataFrame:
    """Every listing row with its document name and whether the indexer reads it.

    Columns: file_id, path, version, listed_at, doc, hidden, current. ``current`` marks the
    highest version of each path; ``hidden`` a base name starting with '_' or '.'.
    """
    doc = base_name(F.col("path"))
    newest = F.max("version").over(Window.partitionBy("path"))
    return files.select(
        "file_id",
        "path",
        "version",
        "listed_at",
        doc.alias("doc"),
        F.coalesce(F.substring(doc, 1, 1).isin("_", "."), F.lit(False)).alias("hidden"),
        (F.col("version") == newest).alias("current"),
    )


def visible_files(files: DataFrame) -> DataFrame:
    """(file_id, doc) of the files the indexer reads: current and not hidden."""
    return document_names(files).filter(F.col("current") & ~F.col("hidden")).select("file_id", "doc")


def delivered_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the files the indexer reads, redelivered copies included, without a shuffle.

    :func:`lines_once` removes the copies.
    """
    visible = broadcast_if_small(visible_files(files))
    return lines.select("line_id", "file_id", "line", "read_at").join(visible, "file_id")


def indexed_lines(lines: DataFrame, files: DataFrame, *, earliest_read: bool = False) -> DataFrame:
    """Lines the index counts, each ``line_id`` once: (line_id, file_id, doc, line, read_at).

    The listing is joined first so hidden, superseded and unlisted lines are dropped before
    any shuffle; it is broadcast only when its row count is provably small, otherwise the join
    is a shuffle join. Redeliveries are then removed with one shuffle on ``line_id``, which
    spreads evenly however skewed files or words are. With ``earliest_read`` the kept
    ``read_at`` is the earliest of the copies.
    """
    return distinct_lines(delivered_lines(lines, files), earliest_read=earliest_read)


def distinct_lines(lines: DataFrame, *, earliest_read: bool = False) -> DataFrame:
    """One row per ``line_id``. Copies are identical, so any row of a ``line_id`` serves."""
    if not earliest_read:
        return lines.dropDuplicates(["line_id"])
    cols = [c for c in lines.columns if c not in ("line_id", "read_at")]
    return lines.groupBy("line_id").agg(
        *[F.first(c).alias(c) for c in cols], F.min("read_at").alias("read_at")
    )


def lines_once(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``, like :func:`distinct_lines`, without a shuffle of the text.

    Copies are found by their ids alone, and only lines that have copies are shuffled. Where these
    are too many to ship their ids to every task, all lines are shuffled.
    """
    ids = lines.groupBy(F.col("line_id").alias("copied")).agg(F.count(F.lit(1)).alias("n"))
    copied = saved(ids.filter(F.col("n") > 1).select("copied"), "copied-lines")
    if row_count_at_most(copied, BROADCAST_ROW_LIMIT) is None:
        return distinct_lines(lines)
    same = F.col("line_id").eqNullSafe(F.col("copied"))
    copies = lines.join(F.broadcast(copied), same, "left_semi")
    return lines.join(F.broadcast(copied), same, "left_anti").unionByName(distinct_lines(copies))


def load_delivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, files = (read_table(spark, tables_dir, t) for t in ("corpus_lines", "corpus_files"))
    return delivered_lines(spread(lines.select("line_id", "file_id", "line", "read_at")), files)


def load_indexed_lines(spark: SparkSession, tables_dir: str, *, earliest_read: bool = False) -> DataFrame:
    return indexed_lines(
        read_table(spark, tables_dir, "corpus_lines"),
        read_table(spark, tables_dir, "corpus_files"),
        earliest_read=earliest_read,
    )


def scan_pieces(lines: DataFrame) -> DataFrame:
    """Split line texts at CR into pieces, as a reader ending lines at LF, CR or CRLF would.

    A text ending in CR does not give an empty last piece; empty and blank texts are kept as
    one empty or blank piece; null texts give no rows. Output: the input columns without
    ``line`` plus ``piece`` (0-based) and ``text``.
    """
    parts = F.split(F.col("line"), "\r", -1)
    parts = F.when(F.col("line").endswith("\r"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    keep = [c for c in lines.columns if c != "line"]
    return lines.filter(F.col("line").isNotNull()).select(
        *keep, F.posexplode(parts).alias("piece", "text")
    )
