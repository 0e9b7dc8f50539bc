"""Exact top-k BM25 search over an inverted index in shards, with block-max pruning.

A shard holds the postings of the documents that a task reads: for every word, by its 64-bit
hash, the documents and counts. Document frequencies, the number of documents and their mean
length are taken over all shards, so a score does not depend on the shard, and merging the
shards' best documents gives exactly the best of all.

Inside a shard the pruning is that of block-max WAND, done for many queries at once. Documents lie
in blocks, and each block keeps the largest contribution of every frequent word. The rare words'
lists are summed first; k documents that they favour get their full scores, whose least is a
threshold that the result must reach, as is the k-th best score of the shards before. A block is
scored for those queries only whose rare scores and maxima together can reach it, so no document
of the result is lost.

A query is a text; each of its different words counts once. Defined cases: null and empty texts
find nothing and are never found; equal scores are ordered by document id; repeated documents
are found each for itself, and a document finds itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import different_words, save, slices

K1, B = 1.2, 0.75
SHARD_POSTINGS = 8_000_000
SHARD_DOCS = 32_768
LEAST_DOCS = 4096  # of a task that builds shards
FREQUENT = 256  # words of a shard whose contributions stand in a table by document
BLOCK = 128  # documents
EXAMPLES = 32  # documents that the others of a shard are compared with to order them
CHUNK_BYTES = 8_000_000
GROUP_FILES = 64  # files of shards that a task goes through
TASK_QUERIES = 4096
LEAST_QUERIES = 256  # least number of queries worth a task
ROWS_HELD = 1024  # rows of the table that are copied at once
SCORES_HELD = 2_000_000  # scores of a batch of queries that a task holds at once
TINY = 1e-12  # below any score but none
DIGITS = 6  # sums in another order differ far below this
SLACK = 1e-4  # share of a score, more than single precision loses in a sum

# A row group for each shard, so that a task can read one without its neighbours.
ROW_GROUPS = {"parquet.block.size": 1 << 20, "parquet.page.size.row.check.min": 1}
SHARD_SCHEMA = (
    "doc_ids array<bigint>, lengths binary, words binary, offsets binary, docs binary, counts binary, n_words long"
)


def _hashes(words: pa.Array) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64, len(words))


def build_index(docs: DataFrame, shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """One row per shard of ``docs(doc_id, text)``; a task closes a shard at ``shard_postings`` or ``SHARD_DOCS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []
        lengths, docs_, words, counts = [], [], [], []
        held = 0

        def close() -> pa.RecordBatch:
            word, count, doc = np.concatenate(words), np.concatenate(counts), np.concatenate(docs_)
            order = np.argsort(word, kind="stable")
            word = word[order]
            first = np.flatnonzero(np.diff(word, prepend=~word[:1]))
            offsets = np.append(first, len(word)).astype(np.int64)
            values = [np.concatenate(lengths), word[first], offsets, doc[order], count[order]]
            arrays = [pa.array([ids], pa.list_(pa.int64())), *[pa.array([v.tobytes()], pa.binary()) for v in values]]
            names = ["doc_ids", "lengths", "words", "offsets", "docs", "counts", "n_words"]
            return pa.RecordBatch.from_arrays([*arrays, pa.array([int(sum(n.sum() for n in lengths))], pa.int64())], names)

        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist()
            for a, b in slices(sizes, CHUNK_BYTES):
                of, word, known, count = different_words(batch.column(1).slice(a, b - a))
                filled, of = np.unique(of, return_inverse=True)
                docs_.append((of + len(ids)).astype(np.int32))
                lengths.append(np.bincount(of, count, len(filled)).astype(np.int32))
                ids += batch.column(0).slice(a, b - a).take(pa.array(filled)).to_pylist()
                words.append(_hashes(known)[word])
                counts.append(count.astype(np.int32))
                held += len(word)
                if held >= shard_postings or len(ids) >= SHARD_DOCS:
                    yield close()
                    held, ids = 0, []
                    lengths, docs_, words, counts = [], [], [], []
        if ids:
            yield close()

    # Many small files would make many small shards, which every part of the queries has to open.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    docs = docs.select("doc_id", "text").coalesce(max(2 * cores, docs.count() // LEAST_DOCS + 1))
    return save(docs.mapInArrow(run, SHARD_SCHEMA), "search-index", **ROW_GROUPS)


def _document_frequencies(index: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, offsets in zip(batch.column(0), batch.column(1)):
                found = np.frombuffer(words.as_py(), np.int64)
                sizes = np.diff(np.frombuffer(offsets.as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sizes)], ["word", "n"])

    held = index.select("words", "offsets").mapInArrow(run, "word long, n long")
    return held.groupBy("word").agg(F.sum("n").alias("df"))


def _weighted_queries(queries: DataFrame, index: DataFrame, n_docs: int) -> DataFrame:
    """(query_id, words, weights): every query's word hashes and inverse document frequencies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, word, known, _ = different_words(batch.column(1))
            flat = pa.array(_hashes(known).view(np.int64)[word])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of)), flat], ["query_id", "word"])

    asked = queries.select("query_id", "text").mapInArrow(run, "query_id long, word long").distinct()
    weight = F.log(1 + (F.lit(n_docs) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighted = asked.join(_document_frequencies(index), "word").select("query_id", F.struct("word", weight.alias("weight")).alias("w"))
    lists = weighted.groupBy("query_id").agg(F.sort_array(F.collect_list("w")).alias("w"))  # one text's words
    return lists.select("query_id", F.col("w.word").alias("words"), F.col("w.weight").alias("weights"))


@dataclass
class Queries:
    """A batch of queries: word hashes and weights of all, those of query ``i`` ending at ``ends[i]``."""

    ids: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Queries:
        words = batch.column("words")
        return cls(
            batch.column("query_id").to_numpy(zero_copy_only=False),
            np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False)),
            words.flatten().to_numpy().view(np.uint64),
            batch.column("weights").flatten().to_numpy(),
        )


def _ranked(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, doc, score, rank) of each query's k best, equal scores by document id."""
    order = np.lexsort((doc, -score, query))
    query, doc, score = query[order], doc[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    best = (rank < k) & (score > 0)
    return query[best], doc[best], score[best], rank[best]


class Shard:
    """Postings of a shard with their score contributions, still without the words' weights.

    The contributions of frequent words also stand in a table of documents by words. Documents
    are put in an order that brings those with the same frequent words together, so that the
    maxima of a block stay close to what its documents reach.
    """

    def __init__(self, row: pa.RecordBatch, mean_length: float):
        ids = row.column("doc_ids").flatten().to_numpy()
        self.n = len(ids)
        self.words, self.offsets = (
            np.frombuffer(row.column(c)[0].as_buffer(), t) for c, t in (("words", np.uint64), ("offsets", np.int64))
        )
        docs, counts, lengths = (
            np.frombuffer(row.column(c)[0].as_buffer(), np.int32) for c in ("docs", "counts", "lengths")
        )
        norm = (K1 * (1 - B + B * lengths / mean_length)).astype(np.float32)
        # In place, as a copy of the postings is most of what a task holds.
        self.parts = norm[docs]
        self.parts /= counts
        self.parts += 1
        np.divide(np.float32(K1 + 1), self.parts, out=self.parts)
        sizes = np.diff(self.offsets)
        frequent = np.argsort(-sizes, kind="stable")[:FREQUENT]
        self.column = np.full(len(sizes), -1, np.int32)
        self.column[frequent] = np.arange(len(frequent))
        table = np.zeros((self.n, len(frequent)), np.float32)
        for i, word in enumerate(frequent):
            a, b = self.offsets[word : word + 2]
            table[docs[a:b], i] = self.parts[a:b]
        order = self._order(table, np.log(1 + self.n / sizes[frequent]).astype(np.float32), lengths)
        self.doc_ids = ids[order]
        self.blocks = -(-self.n // BLOCK)
        self.table = np.zeros((self.blocks * BLOCK, len(frequent)), np.float32)
        np.take(table, order, axis=0, out=self.table[: self.n], mode="clip")
        del table
        self.block_most = self.table.reshape(self.blocks, BLOCK, -1).max(axis=1)
        # Lists are kept of rare words only; those of frequent ones are empty.
        rare = np.repeat(self.column < 0, sizes)
        self.parts = self.parts[rare]
        self.docs = np.argsort(order).astype(np.int32)[docs[rare]]
        self.offsets = np.append(0, np.cumsum(np.where(self.column < 0, sizes, 0)))

    @staticmethod
    def _order(table: np.ndarray, weights: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Documents by the one of a few spread examples that they are most like, then by length."""
        examples = table[np.linspace(0, len(table) - 1, EXAMPLES).astype(int)] * weights**2
        examples /= np.linalg.norm(examples, axis=1, keepdims=True) + 1e-9
        return np.lexsort((lengths, (table @ examples.T).argmax(axis=1)))

    def find(self, words: np.ndarray) -> np.ndarray:
        """Places of word hashes, -1 for words that the shard does not hold."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def _sum(self, places: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Scores of all documents from the given words' lists, whose contributions are ``parts``."""
        if not len(places):
            return np.zeros(len(self.table))
        lists = [slice(*ends) for ends in zip(self.offsets[places].tolist(), self.offsets[places + 1].tolist())]
        docs, parts = (np.concatenate([values[at] for at in lists]) for values in (self.docs, parts))
        return np.bincount(docs, parts, len(self.table))

    def top(self, queries: Queries, floor: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(query, document id, score) by parts: each query's k best documents that reach its ``floor``."""
        places = self.find(queries.words)
        # A word weighs the same in all queries, so its list is weighted once.
        held, weight = places >= 0, np.zeros(len(self.words))
        weight[places[held]] = queries.weights[held]
        parts = np.repeat(weight, np.diff(self.offsets))
        parts *= self.parts
        step = max(1, SCORES_HELD // len(self.table))
        for a in range(0, len(queries.ids), step):
            ends = queries.ends[a : a + step]
            rare = np.empty((len(ends), len(self.table)))
            spread = np.zeros((len(ends), self.table.shape[1]))  # weights of the frequent words
            start = queries.ends[a - 1] if a else 0
            for i, end in enumerate(ends):
                at, weights = places[start:end], queries.weights[start:end]
                at, weights = at[at >= 0], weights[at >= 0]
                columns = self.column[at]
                spread[i, columns[columns >= 0]] = weights[columns >= 0]
                rare[i] = self._sum(at[columns < 0], parts)
                start = end
            query, doc, score = self._best(rare, spread, floor[a : a + step], k)
            yield a + query, doc, score

    def _best(
        self, rare: np.ndarray, spread: np.ndarray, floor: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best documents by ``rare`` scores and the frequent words' weights, skipping blocks."""
        every, light = np.arange(len(rare))[:, None], spread.astype(np.float32)
        by_block = rare.reshape(len(rare), self.blocks, BLOCK)
        most = by_block.max(axis=2)
        if self.blocks >= k:
            # k documents of different blocks: the k-th best of all scores at least as much as the least.
            blocks = np.argpartition(most, -k, axis=1)[:, -k:]
            first = blocks * BLOCK + by_block[every, blocks].argmax(axis=2)
            least = (rare[every, first] + np.einsum("qkf,qf->qk", self.table[first], light)).min(axis=1)
            floor = np.maximum(floor, least)
        floor = floor - SLACK * (1 + floor)
        bound = most + light @ self.block_most.T
        reached = (bound >= floor[:, None]) & (bound > 0)
        found, best = [], np.zeros((len(rare), self.blocks))
        for block in range(self.blocks):
            asked = np.flatnonzero(reached[:, block])
            if len(asked):
                scores = by_block[asked, block] + light[asked] @ self.table[block * BLOCK : (block + 1) * BLOCK].T
                best[asked, block] = scores.max(axis=1)
                row, doc = np.nonzero(scores >= np.maximum(floor[asked, None], TINY))
                found.append((asked[row], block * BLOCK + doc, scores[row, doc]))
        if not found:
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        query, doc, score = map(np.concatenate, zip(*found))
        if self.blocks >= k:  # now with all scores known
            floor = np.partition(best, -k, axis=1)[:, -k]
            near = score >= (floor - SLACK * (1 + floor))[query]
            query, doc, score = query[near], doc[near], score[near]
        order = np.lexsort((-score, query))
        query, doc, score = query[order], doc[order], score[order]
        last = np.minimum(np.searchsorted(query, query) + k, np.searchsorted(query, query, "right")) - 1
        near = score >= score[last] - SLACK * (1 + score[last])
        query, doc = query[near], doc[near]
        # The few that remain are summed again in full precision.
        score = np.empty(len(query))
        for a in range(0, len(query), ROWS_HELD):
            q, d = query[a : a + ROWS_HELD], doc[a : a + ROWS_HELD]
            score[a : a + ROWS_HELD] = np.round(rare[q, d] + np.einsum("rf,rf->r", self.table[d], spread[q]), DIGITS)
        return _ranked(query, self.doc_ids[doc], score, k)[:3]


def _shards(files: list[str], mean_length: float) -> Iterator[Shard]:
    """The saved shards one after another; tasks read them from the shared folder themselves."""
    for uri in files:
        store, path = FileSystem.from_uri(uri)
        with store.open_input_file(path) as f:
            file = pq.ParquetFile(f, pre_buffer=False)
            for group in range(file.num_row_groups):
                rows = file.read_row_group(group, use_threads=False).to_batches(1)
                while rows:
                    shard = Shard(rows.pop(), mean_length)  # most columns of the row are freed here
                    pa.default_memory_pool().release_unused()
                    yield shard
                    del shard


def _search_shards(index: DataFrame, queries: DataFrame, mean_length: float, k: int) -> DataFrame:
    """(query_id, doc_id, score): the k best of every group of shards for each query.

    A task holds a part of the queries and goes through one group. It carries each query's k-th
    best score from shard to shard, so that later shards are pruned by what earlier ones gave.
    """
    files = sorted(index.inputFiles())
    groups = [files[i : i + GROUP_FILES] for i in range(0, len(files), GROUP_FILES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in pc.unique(batch.column("part")).to_pylist():
                asked = Queries.of(batch.filter(pc.equal(batch.column("part"), group)))
                best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
                floor = np.zeros(len(asked.ids))
                for shard in _shards(groups[group], mean_length):
                    found = map(np.concatenate, zip(best, *shard.top(asked, floor, k)))
                    *best, rank = _ranked(*found, k)
                    floor[best[0][rank == k - 1]] = best[2][rank == k - 1]
                    del shard  # before the next one is read
                columns = [pa.array(c) for c in (asked.ids[best[0]], *best[1:])]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "doc_id", "score"])

    n, cores = queries.count(), queries.sparkSession.sparkContext.defaultParallelism
    # Every task prepares every shard of its group, so there are no more tasks than cores ask for.
    tasks = max(1, -(-n // TASK_QUERIES), min(cores, n // LEAST_QUERIES))
    dealt = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(len(groups) - 1))))
    dealt = dealt.repartitionByRange(tasks * max(1, len(groups)), "part", F.xxhash64("query_id"))
    return dealt.mapInArrow(run, "query_id long, doc_id long, score double")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, doc_id, score): the k best of ``docs(doc_id, text)`` for each query.

    ``queries(query_id, text)`` may be a large table: tasks hold parts of it, and read the shards
    one after another from the shared work folder.
    """
    docs = docs.filter("doc_id is not null")
    index = build_index(docs)
    totals = index.agg(F.sum(F.size("doc_ids")).alias("docs"), F.sum("n_words").alias("words")).first()
    n_docs, n_words = totals.docs or 0, totals.words or 0
    asked = save(_weighted_queries(queries, index, n_docs), "search-queries")
    found = save(_search_shards(index, asked, n_words / max(1, n_docs), k), "shard-results")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
