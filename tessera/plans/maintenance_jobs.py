"""Index maintenance jobs over a folder of corpus tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import index as ix
from tessera.plans.indexing import export_index, index
from tessera.operators.maintenance import IncrementalIndex, parse_index_text, refresh_by_file_version
from tessera.runtime import new_work_dir, saved
from tessera.sinks.index_text import read_index_text, write_index_text
from tessera.sources import corpus as cs


def incremental_index(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bring the index under ``state_dir`` up to date with the lines loaded since, day by day.

    Running it again with the same ``state_dir`` indexes only lines it has not seen, also those that
    were added to days loaded before.
    """
    lines, files = (cs.read_table(spark, tables_dir, t) for t in ("corpus_lines", "corpus_files"))
    maintained = IncrementalIndex(spark, state_dir or new_work_dir(spark, "incremental-index"), files)
    maintained.load(lines)
    return ix.index_lines(ix.posting_lists(maintained.postings()))


def index_refresh_by_file_version(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    lines = cs.read_table(spark, tables_dir, "corpus_lines")
    files = cs.read_table(spark, tables_dir, "corpus_files")
    state = state_dir or new_work_dir(spark, "postings-by-version")
    return refresh_by_file_version(spark, lines, files, state)


def parse_index_lines(spark: SparkSession, tables_dir: str, n: int = 3, work: str | None = None) -> DataFrame:
    """Export the index in ``n`` shards, read every shard back and parse it into postings.

    Lines that do not check out are written with their reason to ``<work>/quarantine``.
    """
    work = work or new_work_dir(spark, "parse-index")
    write_index_text(index(spark, tables_dir), f"{work}/text", n)
    parsed = parse_index_text(read_index_text(spark, f"{work}/text"))
    parsed.filter(F.col("reason").isNotNull()).select("line", "reason").write.parquet(f"{work}/quarantine")
    good = parsed.filter(F.col("reason").isNull())
    return good.select("word", F.posexplode("postings").alias("i", "p")).select(
        "word", (F.col("i") + 1).cast("int").alias("pos"), F.col("p.doc").alias("doc"), F.col("p.tf").alias("tf")
    )


def merge_index_exports(spark: SparkSession, exports: str, output: str, n: int = 1) -> DataFrame:
    """Merge all index texts under ``exports``, at any depth, into one index of ``n`` shards.

    Counts of a word in a document that several exports hold are added up; the original lines are not
    needed. Writes the merged text to ``output``, which must not exist, and returns ``(word, df,
    line)``. An export with a line that does not check out raises an error, as leaving it out would
    lose words silently.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(exports).withColumnRenamed("value", "line")
    parsed = saved(parse_index_text(text).select("word", "postings", "line", "reason"), "parsed-exports")
    wrong = parsed.filter(F.col("reason").isNotNull()).first()
    if wrong:
        raise ValueError(f"{exports} holds an index line with {wrong['reason']}: {wrong['line'][:100]!r}")
    each = parsed.select("word", F.explode("postings").alias("p")).select("word", "p.doc", "p.tf")
    postings = each.groupBy("word", "doc").agg(F.sum("tf").alias("tf"))
    return export_index(ix.index_lines(ix.posting_lists(postings)), output, n)
