"""Command-line index job: a folder of text files in, sharded index text out.

    spark-submit --py-files tessera.zip tessera/index_job.py <input> <output> [--shards N] [--recursive]
    python -m tessera.index_job <input> <output> [--shards N] [--recursive]

For every lower-cased word of the input files the output holds one line
``word<TAB>: df : (doc, tf) (doc, tf) ...`` with documents in UTF-16 order, split into N
shard folders (default 1) and sorted by word within each. An existing output folder is an
error.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import index as ix
from tessera.plans.indexing import export_index
from tessera.sources.text_files import read_text_files


def index_of_files(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """``(word, df, line)`` for the text files in ``path``, with ``recursive`` also in subfolders."""
    corpus = read_text_files(spark, path, recursive=recursive)
    return ix.index_lines(ix.posting_lists(ix.term_frequency(corpus)))


def run(spark: SparkSession, input_path: str, output_path: str, shards: int = 1, recursive: bool = False) -> DataFrame:
    """Write the index of the files and return its rows ``(word, df, line)``."""
    return export_index(index_of_files(spark, input_path, recursive), output_path, shards)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Build an inverted index of a folder of text files.")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--shards", type=int, default=1)
    parser.add_argument("--recursive", action="store_true", help="also read files in subfolders")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tessera-index").getOrCreate()
    run(spark, args.input, args.output, args.shards, args.recursive)
    return 0


if __name__ == "__main__":
    sys.exit(main())
