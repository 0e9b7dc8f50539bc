"""Mixing sources to target weights with a splitting tree.

Every source's documents lie in a fixed random order, cut into blocks of about ``BLOCK_WORDS``
words, or more where that would make over ``MAX_BLOCKS``. A source's target becomes an exact quota of blocks: whole passes over the source, then
its first blocks, the last of them in part. A binary tree over the output shards divides the
quotas: at each node a multivariate hypergeometric draw decides how many blocks of each source
go to the left half. Draws depend on the node alone, so each shard finds its own quota by
walking down from the root, and neighbours take disjoint runs of blocks. Documents are then
shuffled inside their shard.

Defined cases: a null source is a source of its own, last in order; null and empty texts have
size 0 and come and go with their block; rows that repeat an id are drawn together; an empty
table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import save

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 20_000
MAX_BLOCKS = 100_000_000  # of all sources; larger inputs have larger blocks
SHARD_WORDS = 1_000_000
SEED = 42
SPAN = 1 << 53  # places in a source's random order


def targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> list[float]:
    """Words to take of each source: shares of all words by weight, at most ``repeats`` passes.

    What a full source cannot take is shared again among the others by weight.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    out = [0.0] * len(sizes)
    free, left = set(range(len(sizes))), float(sum(sizes))
    while free:
        rate = left / sum(weight[i] for i in free)
        full = {i for i in free if rate * weight[i] > repeats * sizes[i]}
        for i in full or free:
            out[i] = float(repeats * sizes[i]) if full else rate * weight[i]
        left -= sum(out[i] for i in full)
        free -= full or free
    return out


@dataclass
class Split:
    """Exact division of block quotas among ``shards`` output shards."""

    quotas: list[int]
    shards: int
    seed: int = SEED

    def _size(self, first: int, last: int) -> int:
        total = sum(self.quotas)
        return total * last // self.shards - total * first // self.shards

    def shard(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First block and number of blocks of each source in shard ``k``."""
        first, last = 0, self.shards
        start, count = np.zeros(len(self.quotas), np.int64), np.array(self.quotas, np.int64)
        while last - first > 1:
            middle = (first + last) // 2
            draw = np.random.default_rng([self.seed, first, last])
            left = draw.multivariate_hypergeometric(count, self._size(first, middle), method="marginals")
            if k < middle:
                last, count = middle, left
            else:
                first, start, count = middle, start + left, count - left
        return start, count


def _in_source_order(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    place = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(SPAN))
    return docs.select(size.alias("size"), place.alias("place"), "source", F.struct("*").alias("row"))


def _cuts(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """(s, cut_block, cut_place, fill_place): where the last, partial pass over each source ends."""
    placed = sized.join(F.broadcast(plan), sized.source.eqNullSafe(plan.name)).filter("rest > 0")
    placed = placed.select("s", "rest", "size", "place", _block().alias("block"))
    blocks = placed.groupBy("s", "rest", "block").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("s").orderBy("block")) - F.col("words")
    last = blocks.withColumn("before", before).filter("before < rest").groupBy("s").agg(
        F.max(F.struct("block", "before")).alias("last")
    )
    last = last.select("s", F.col("last.block").alias("block"), F.col("last.before").alias("before"))
    inside = placed.join(save(last, "last-blocks"), ["s", "block"])
    done = F.col("before") + F.sum("size").over(Window.partitionBy("s").orderBy("place"))
    inside = save(inside.withColumn("done", done), "last-documents")
    fits = F.when(F.col("done") <= F.col("rest"), F.struct("place", "done"))
    cut = inside.groupBy("s", "block", "rest").agg(F.max(fits).alias("cut"), F.max("before").alias("before")).select(
        "s",
        F.col("block").alias("cut_block"),
        F.coalesce("cut.place", F.lit(-1)).alias("cut_place"),
        (F.col("rest") - F.coalesce("cut.done", "before")).alias("gap"),
    )
    # One more document of the block, the one that fills the gap best, brings the sum near the target.
    miss = F.abs(F.col("size") - F.col("gap"))
    fill = inside.join(F.broadcast(cut), "s").filter((F.col("place") > F.col("cut_place")) & (miss < F.col("gap")))
    fill = fill.groupBy("s").agg(F.min(F.struct(miss, "place")).alias("fill")).select("s", F.col("fill.place").alias("fill_place"))
    return cut.join(fill, "s", "left").select("s", "cut_block", "cut_place", F.coalesce("fill_place", F.lit(-1)).alias("fill_place"))


def _block():
    return F.floor(F.col("place") / F.lit(SPAN) * F.col("blocks"))


def mix(docs: DataFrame, shard_words: int = SHARD_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(row, size, source_size, target, shards) for every row of ``docs(doc_id, text, source)``.

    ``shards`` names the output shard of each copy that the mix takes; it is empty for rows that
    are not drawn. Only one row per source, with its sums and quotas, passes the driver.
    """
    spark = docs.sparkSession
    rows = _in_source_order(docs)
    sized = save(rows.select("source", "size", "place"), "document-sizes")
    sums = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sums.sort(key=lambda r: (r.source is None, r.source or ""))
    goals = targets([r.size for r in sums])
    passes = [min(MAX_REPEATS, int(g // r.size)) if r.size else 0 for g, r in zip(goals, sums)]
    rest = [max(0.0, g - p * r.size) for g, p, r in zip(goals, passes, sums)]
    block_words = max(block_words, ceil(sum(r.size for r in sums) / MAX_BLOCKS))
    blocks = [max(1, ceil(r.size / block_words)) for r in sums]
    plan_rows = [(i, r.source, r.size, g, p, x, b) for i, (r, g, p, x, b) in enumerate(zip(sums, goals, passes, rest, blocks))]
    plan = spark.createDataFrame(
        plan_rows, "s int, name string, source_size long, target double, passes int, rest double, blocks long"
    )
    cuts = {r.s: r for r in _cuts(sized, plan).collect()}
    quotas = [p * b + (cuts[i].cut_block + 1 if i in cuts else 0) for i, (p, b) in enumerate(zip(passes, blocks))]
    split = Split(quotas, max(1, ceil(sum(goals) / shard_words)))

    def own(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for k in frame["id"]:
                start, count = split.shard(int(k))
                yield pd.DataFrame({"s": np.arange(len(start)), "shard": int(k), "first": start, "n": count})

    runs = spark.range(split.shards).mapInPandas(own, "s int, shard int, first long, n long").filter("n > 0")
    slots = runs.select("s", "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("slot"))
    slots = slots.join(F.broadcast(plan.select("s", "blocks", "passes")), "s").select(
        "s", F.expr("slot % blocks").alias("block"), F.expr("slot div blocks = passes").alias("last"), "shard"
    )
    drawn = slots.groupBy("s", "block").agg(  # at most MAX_REPEATS shards a block
        F.sort_array(F.collect_list(F.when(~F.col("last"), F.col("shard")))).alias("full"),
        F.max(F.when(F.col("last"), F.col("shard"))).alias("extra"),
    )
    ends = spark.createDataFrame(list(cuts.values()), "s int, cut_block long, cut_place long, fill_place long")
    placed = (
        rows.join(F.broadcast(plan), rows.source.eqNullSafe(plan.name))
        .withColumn("block", _block())
        .join(F.broadcast(ends), "s", "left")
        .join(save(drawn, "drawn-blocks"), ["s", "block"], "left")
    )
    left_out = (
        (F.col("block") == F.col("cut_block"))
        & (F.col("place") > F.col("cut_place"))
        & (F.col("place") != F.col("fill_place"))
    )
    extra = F.when(F.col("extra").isNotNull() & ~F.coalesce(left_out, F.lit(False)), F.array("extra"))
    none = F.array().cast("array<int>")
    shards = F.concat(F.coalesce("full", none), F.coalesce(extra, none))
    return placed.select("row", "size", "source_size", "target", shards.alias("shards"))


def mixed_documents(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The mix itself: rows of ``docs``, one per copy, gathered by shard and shuffled inside it."""
    copies = mix(docs, shard_words).select("row", F.posexplode("shards").alias("copy", "shard"))
    place = F.xxhash64("row.doc_id", "copy", F.lit(SEED + 1))
    return (
        copies.withColumn("place", place)
        .repartition("shard")
        .sortWithinPartitions("shard", "place")
        .select("row.*")
    )
