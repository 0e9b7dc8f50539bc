"""Shared steps of the corpus operators: saved tables, bounded batches, words and components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.runtime import new_work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def save(df: DataFrame, name: str, **options: int) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back; ``options`` are the writer's.

    Cuts the lineage on storage that outlives executors. The schema is handed to the reader,
    so an empty table comes back empty.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, UPPER, UPPER.lower())


def slices(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs ``(start, end)`` whose sizes add up to about ``limit``.

    A run holds at least one item, so a single item above the limit has a run of its own.
    """
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def different_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """(text, word, words, count): each text's different words, as places in ``words``, in order.

    Words are those of ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+`` after lower-casing A-Z.
    """
    lower = pc.ascii_lower(pc.fill_null(texts, ""))
    lists = pc.split_pattern_regex(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    coded = lists.flatten().dictionary_encode()
    words, size = coded.dictionary, max(1, len(coded.dictionary))
    of = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    keys = np.sort(of * size + coded.indices.to_numpy())
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(first, append=len(keys))
    text, word = np.divmod(keys[first], size)
    real = pc.binary_length(words).to_numpy()[word] > 0  # splits leave empty words at the edges
    return text[real], word[real], words, counts[real]


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's decimal text falls in ``fold``; a null id is in no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def _nearest(pairs: DataFrame) -> DataFrame:
    """(u, v, m): every pair with the smallest of ``u`` and its partners.

    The minimum is saved before it is joined back: both join sides are then plain shuffles,
    which adaptive execution splits when one node has a large share of all pairs.
    """
    least = save(pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "least")
    return pairs.join(least, "u")


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(u, v)``; a component is its smallest node.

    Alternates the large-star and small-star steps, so each round only rewires links towards
    smaller nodes and the number of links never grows. Self-links and nulls are ignored.
    """
    links = edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    links = save(links.distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _nearest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = save(large.distinct(), "links")
        small = _nearest(large)
        rewired = small.select("v", "m").unionByName(small.select(F.col("u").alias("v"), "m"))
        links = rewired.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = save(links.distinct(), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
