"""Index text export: one folder per shard, each shard's files in word order.

The layout is ``<output>/shard=<k>/part-*.txt``. Rows are range partitioned on
``(shard, UTF-16 word key)`` and sorted, so every file is sorted by word and a shard's files,
taken in part-number order, form one sorted sequence; no task has to hold a whole shard.
Lines are written with the plain text writer (the CSV writer would quote words holding '"').
The default save mode fails when the output folder already exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import utf16_key
from tessera.operators.index import with_shard


def write_index_text(index: DataFrame, output: str, n: int = 1) -> None:
    """Write ``(word, line)`` rows as sharded, word-sorted text under ``output``."""
    rows = with_shard(index.select("word", "line"), n)
    (
        rows.withColumn("_k", utf16_key("word"))
        .orderBy("shard", "_k")
        .select("shard", "line")
        .write.partitionBy("shard")
        .text(output)
    )


def read_index_text(spark: SparkSession, path: str) -> DataFrame:
    """Read exported index text back as ``(shard, line)``; shard comes from the folder name."""
    df = spark.read.text(path)
    if "shard" not in df.columns:
        df = df.withColumn("shard", F.lit(0))
    return df.select(F.col("shard").cast("int").alias("shard"), F.col("value").alias("line"))
