"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Vectors become integers, and a pair's score is their inner product. Every vector is rotated and
stored as a few one-bit codes: the signs of its coordinates, then the signs of what the codes so
far leave over, each with its alignment, the inner product of code and vector. Differing bits of
two codes, counted by popcount, then estimate a score, and by Cauchy and Schwarz the lengths of
what both codes leave over bound the error. Only pairs whose interval reaches the best ones are
scored in integers, so results are exact.

Rows are packed into shards; anchors lie in files that each shard's task reads one after the
other, so neither the driver nor a task ever holds all rows or all anchors.

Defined cases: rows with a null id, label or vector, or with a null or non-finite component, take
no part. A shorter vector counts as if zeros followed. Of rows that repeat an id the one with the
smallest label and vector counts. Anchors without positives, and positives without negatives in
the range, give no rows. Scores that don't fit 64 bits raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import save

LEVELS = 4  # codes of a vector; each takes about two fifths off what is left over
SHARD_ROWS = 16_384
ANCHOR_ROWS = 2_048
SEED = 42

FIELDS = {
    "ids": np.int64,
    "labels": np.int64,
    "values": np.int64,
    "partners": np.int64,
    "codes": np.uint64,
    "steps": np.float64,
    "rest": np.float64,
    "size": np.float64,
}


@lru_cache(maxsize=2)
def rotation(dim: int) -> np.ndarray:
    """A fixed random rotation of ``dim`` coordinates."""
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(dim, dim)))[0]


class Codes:
    """Integer vectors with their one-bit codes.

    ``codes[k, w]`` holds word ``w`` of every row's code ``k``, ``steps[k]`` how far each row goes
    along it, ``rest`` the length of what all codes leave over and ``size`` the vector's length.
    ``partners`` may hold (id, score) pairs of each row, filled up with negative ids.
    """

    def __init__(self, ids, labels, values, partners, codes, steps, rest, size):
        self.ids, self.labels, self.values, self.partners = ids, labels, values, partners
        self.codes, self.steps, self.rest, self.size = codes, steps, rest, size

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, partners: np.ndarray) -> Codes:
        size = np.sqrt((values.astype(np.float64) ** 2).sum(1))
        return cls(ids, labels, values, partners, *cls._coded(values), size)

    @staticmethod
    def _coded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n, dim = values.shape
        width = -(-dim // 64)
        left = values @ rotation(dim)
        codes = np.zeros((LEVELS, width, n), np.uint64)
        steps = np.zeros((LEVELS, n))
        for k in range(LEVELS):
            up = left >= 0
            bits = np.zeros((n, width * 64), bool)
            bits[:, :dim] = up
            codes[k] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64).T
            signs = np.where(up, 1.0, -1.0)
            steps[k] = (left * signs).sum(1) / dim  # alignment with a code of length sqrt(dim)
            left = left - steps[k][:, None] * signs
        return codes, steps, np.sqrt((left**2).sum(1))

    def pack(self) -> list[bytes]:
        return [getattr(self, name).astype(kind).tobytes() for name, kind in FIELDS.items()]

    @classmethod
    def unpack(cls, row: list[bytes]) -> Codes:
        ids, labels, values, partners, codes, *lengths = (np.frombuffer(b, k) for b, k in zip(row, FIELDS.values()))
        n = len(ids)
        steps, rest, size = lengths
        return cls(
            ids,
            labels,
            values.reshape(n, -1),
            partners.reshape(n, -1, 2),
            codes.reshape(LEVELS, -1, n),
            steps.reshape(LEVELS, n),
            rest,
            size,
        )

    def take(self, at: np.ndarray) -> Codes:
        rows = (self.ids, self.labels, self.values, self.partners)
        return Codes(*(a[at] for a in rows), self.codes[..., at], self.steps[:, at], self.rest[at], self.size[at])

    def bounds(self, other: Codes, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that each row can have with row ``i`` of ``other``.

        With vectors x = c + r and y = d + s, codes c and d and rests r and s, the score is
        cd + cs + ry. The codes give cd; |cs| <= |c||s| and |ry| <= |r||y| bound the others.
        """
        dim = self.values.shape[1]
        near = np.zeros(len(self.ids))
        for k in range(LEVELS):
            inner = np.zeros(len(self.ids))
            for m in range(LEVELS):
                differ = np.bitwise_count(self.codes[k] ^ other.codes[m, :, i][:, None])
                differ = differ[0] if len(differ) == 1 else differ.sum(0, dtype=np.int64)
                inner += other.steps[m, i] * (dim - 2.0 * differ)
            near += self.steps[k] * inner
        slack = (self.size + self.rest) * other.rest[i] + self.rest * other.size[i]
        slack += 1e-9 * (1 + self.size * other.size[i])  # rounding
        return near - slack, near + slack


def packed_codes(rows: DataFrame, dim: int, rows_each: int) -> DataFrame:
    """Rows of ``(id, label, values, partners)`` as blocks of codes, one block a row."""

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        ids, labels = (table.column(c).to_numpy().astype(np.int64) for c in ("id", "label"))
        values, partners = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("values", "partners"))
        packed = Codes.of(ids, labels, values.reshape(-1, dim), partners).pack()
        return pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in packed], list(FIELDS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                piece = batch.slice(start, rows_each - sum(b.num_rows for b in held))
                held.append(piece)
                start += piece.num_rows
                if sum(b.num_rows for b in held) == rows_each:
                    yield block(held)
                    held = []
        if held:
            yield block(held)

    return rows.mapInArrow(pack, ", ".join(f"{name} binary" for name in FIELDS))


def _stored(files: list[str]) -> Iterator[Codes]:
    """The anchors of all files, a block at a time."""
    for uri in files:
        store, path = FileSystem.from_uri(uri)
        with store.open_input_file(path) as source:
            for batch in pq.ParquetFile(source).iter_batches(batch_size=1):
                yield Codes.unpack([c[0].as_py() for c in batch.columns])


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _floor(values: np.ndarray, k: int) -> float:
    """The ``k``-th largest value, minus infinity if there are fewer."""
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def _usable(rows: DataFrame, scale: float) -> tuple[DataFrame, int]:
    """(id, label, values) with integer components, each id once and all of one width."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    values = F.transform("vector", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    sound = rows.filter("id is not null and label is not null and vector is not null").filter(F.forall("vector", finite))
    one = sound.select("id", F.struct("label", values.alias("values")).alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    one = save(one.select("id", "row.label", "row.values"), "vectors")
    largest = F.max(F.greatest(F.abs(F.array_max("values")), F.abs(F.array_min("values"))))
    dim, top = one.agg(F.max(F.size("values")), largest).first()
    if dim and top and dim * top**2 >= 2**63:
        raise ValueError(f"scores of components up to {top / scale} don't fit 64 bits")
    dim = dim or 0
    filled = F.concat("values", F.array_repeat(F.lit(0).cast("long"), F.lit(dim) - F.size("values")))
    return one.select("id", "label", filled.alias("values"), F.array().cast("array<long>").alias("partners")), dim


def hard_negatives(
    rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, lowest: tuple[int, int] = (80, 100), scale: float = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows(id, label, vector)`` are searched for every row that fits ``anchors``, a condition on
    ``id``. An anchor's positives are the best other rows of its label. For each of them the best
    rows of other labels follow whose score is at most the positive's and at least the share
    ``lowest`` of it. Higher scores come first, ties by smaller id.
    """
    spark = rows.sparkSession
    usable, dim = _usable(rows, scale)
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not dim:
        return spark.createDataFrame([], empty)
    shards = save(packed_codes(usable, dim, SHARD_ROWS), "vector-codes")
    asked = save(packed_codes(usable.filter(anchors), dim, ANCHOR_ROWS), "anchor-codes")
    asked_files = sorted(asked.inputFiles())
    part, whole = lowest

    def same_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            labels = {label: shard.take(np.flatnonzero(shard.labels == label)) for label in np.unique(shard.labels)}
            for block in _stored(asked_files):
                out = []
                for i in range(len(block.ids)):
                    rows = labels.get(block.labels[i])
                    if rows is None:
                        continue
                    low, high = rows.bounds(block, i)
                    low[rows.ids == block.ids[i]] = high[rows.ids == block.ids[i]] = -np.inf
                    near = np.flatnonzero((high >= _floor(low, positives)) & (high > -np.inf))
                    scores = rows.values[near] @ block.values[i]
                    best = _best(rows.ids[near], scores, positives)
                    out.append((np.full(len(best), block.ids[i]), rows.ids[near[best]], scores[best]))
                yield from _batch(out, ["anchor_id", "positive_id", "positive_score"])

    found = shards.mapInArrow(same_label, "anchor_id long, positive_id long, positive_score long")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    kept = found.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= positives)
    pair = F.array("positive_id", "positive_score")
    chosen = kept.groupBy(F.col("anchor_id").alias("id")).agg(F.flatten(F.collect_list(pair)).alias("pairs"))
    padding = F.array_repeat(F.lit(-1).cast("long"), 2 * positives - F.size("pairs"))
    known = usable.filter(anchors).join(chosen, "id").withColumn("partners", F.concat("pairs", padding))
    known = save(packed_codes(known.select("id", "label", "values", "partners"), dim, ANCHOR_ROWS), "anchor-codes")
    known_files = sorted(known.inputFiles())

    def other_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            for block in _stored(known_files):
                out = []
                for i in range(len(block.ids)):
                    wanted = [(p, s) for p, s in block.partners[i].tolist() if s >= 0]  # none reach below 0
                    if not wanted:
                        continue
                    low, high = shard.bounds(block, i)
                    other = shard.labels != block.labels[i]
                    reach = np.zeros(len(other), bool)
                    for _, score in wanted:
                        below = other & (low <= score) & (high >= score * part / whole)
                        sure = below & (high <= score)
                        reach |= below & (high >= _floor(low[sure], negatives))
                    near = np.flatnonzero(reach)
                    scores = shard.values[near] @ block.values[i]
                    for positive, score in wanted:
                        fits = np.flatnonzero((scores <= score) & (whole * scores >= part * score))
                        best = fits[_best(shard.ids[near[fits]], scores[fits], negatives)]
                        same = np.ones(len(best), np.int64)
                        out.append((same * block.ids[i], same * positive, same * score, shard.ids[near[best]], scores[best]))
                yield from _batch(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    columns = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    mined = shards.mapInArrow(other_labels, columns)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = mined.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Codes]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield Codes.unpack([c[row].as_py() for c in batch.columns])


def _batch(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*parts)], names)
