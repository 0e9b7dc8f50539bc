"""Documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on; the last one
returns where each document's token ids lie. ``run`` writes every stage's result to the shared
work folder and hands the next stage the table read back, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import jobs, passage_removal, simhash_dedup, source_mix, toxicity
from tessera.llm.common import save
from tessera.sources.corpus import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not call toxic."""
    model = jobs.toxicity_model(spark, tables_dir)
    scored = toxicity.score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_dedup.keep_one_per_group(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items."""
    return passage_removal.remove_passages(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn, and repeated, so that sources have their target weights."""
    return source_mix.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mix in the order in which it was written, and each document's place in them.

    ``docs`` is a stored table whose files follow each other by name, so a row's file and its place
    there keep the mix's shards and its shuffle.
    """
    placed = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    return jobs.encode_documents(placed, order=("file", "row"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
