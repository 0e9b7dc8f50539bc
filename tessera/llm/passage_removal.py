"""Benchmark decontamination with an FM-index over each shard of the training text.

A task indexes the rows that it holds at once. Words outside the test phrases cannot be part of
an occurrence, so they act as separators, and stretches shorter than the shortest phrase are
left out: the index answers every phrase search exactly and holds a small part of the text.
All phrases are searched together, backwards, with wavelet-matrix ranks; occurrences are
located from sampled suffix positions and merged to removal spans.

A phrase is ``window`` consecutive words of an item; an item of fewer words is one phrase.
Defined cases: null and empty texts have no words; repeated items and rows count as themselves;
an item without words is never found; passages of an item with a null id are found and cut like
others, but the list of items found leaves the null out.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.llm.common import UPPER, slices
from tessera.llm.wavelet import WaveletMatrix
from tessera.runtime import new_work_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(UPPER, UPPER.lower())
WINDOW = 10
SAMPLE_STEP = 16
CHUNK_CHARS = 8_000_000
BLOCK_BYTES = 4 << 20  # of test items that a task holds at once; more are searched in turns


def words_of(text: str | None) -> list[str]:
    """Words with A-Z lower-cased. Capitals are no word characters, so lower-casing is first."""
    return WORD.findall(_lower(text)) if text else []


def _lower(text: str) -> str:
    return text.lower() if text.isascii() else text.translate(LOWER)


class FMIndex:
    """Suffix-sorted index over integer text in which 1 separates stretches of symbols from 2."""

    def __init__(self, text: np.ndarray):
        self.n = len(text)
        stops = text == 1
        order = self._sorted_suffixes(text, stops)
        self.matrix = WaveletMatrix.build(text[order - 1])
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text))])
        # A walk back ends at the start of its stretch at the latest: separators have no order.
        sampled = (order % SAMPLE_STEP == 0) | stops[order - 1] | stops[order]
        self.slot = np.where(sampled, np.cumsum(sampled) - 1, -1)
        self.samples = order[sampled]

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Prefix doubling; every separator is different, so no comparison passes one."""
        n = len(text)
        rank = np.where(stops, np.cumsum(stops), text.astype(np.int64) + np.count_nonzero(stops))
        step = 1
        while True:
            after = np.zeros(n, np.int64)
            after[: max(0, n - step)] = rank[step:] + 1
            key = rank * (int(after.max(initial=0)) + 1) + after
            order = np.argsort(key, kind="stable")
            new = np.diff(key[order], prepend=-1) != 0
            if new.all():
                return order
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(new) - 1
            step *= 2

    def _back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.below[symbols] + self.matrix.rank(symbols, rows)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix rows [first, last) that start with each phrase; phrases have equal lengths."""
        first = np.zeros(len(phrases), np.int64)
        last = np.full(len(phrases), self.n, np.int64)
        for symbols in phrases.T[::-1]:
            known = symbols < len(self.below) - 1
            symbols = np.where(known, symbols, 0)
            first = self._back(symbols, first)
            last = np.where(known, self._back(symbols, last), first)
        return first, last

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows."""
        rows, walked = rows.copy(), np.zeros(len(rows), np.int64)
        while len(open_ := np.flatnonzero(self.slot[rows] < 0)):
            rows[open_] = self._back(self.matrix.access(rows[open_]), rows[open_])
            walked[open_] += 1
        return self.samples[self.slot[rows]] + walked


class PhraseSet:
    """The phrases of a block of test items, as rows of word codes, and the items of each."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        self.codes: dict[str, int] = {}
        rows: dict[int, list[np.ndarray]] = {}
        owners: dict[int, list[tuple[int | None, int]]] = {}
        for item, text in items:
            codes = [self.codes.setdefault(w, len(self.codes) + 2) for w in words_of(text)]
            if codes:
                size = min(len(codes), window)
                rows.setdefault(size, []).append(sliding_window_view(np.array(codes, np.int32), size))
                owners.setdefault(size, []).append((item, len(codes) - size + 1))
        self.phrases: dict[int, np.ndarray] = {}
        self.owners: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in sorted(rows):
            every = np.ascontiguousarray(np.concatenate(rows[size]))
            keys = every.view(f"V{every.itemsize * size}").ravel()
            _, first, phrase = np.unique(keys, return_index=True, return_inverse=True)
            self.phrases[size] = every[first]
            known = np.repeat([i is not None for i, _ in owners[size]], [n for _, n in owners[size]])
            ids = np.repeat(np.array([i or 0 for i, _ in owners[size]], np.int64), [n for _, n in owners[size]])
            order = np.lexsort((ids[known], phrase[known]))
            starts = np.searchsorted(phrase[known][order], np.arange(len(first) + 1))
            self.owners[size] = (starts, ids[known][order])

    def occurrences(self, docs: list[list[str]]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(size, documents, first words, phrases) of all occurrences in a shard of documents."""
        if not self.phrases:
            return
        sizes = np.fromiter(map(len, docs), np.int64, len(docs)) + 1  # a separator before each
        starts = np.cumsum(sizes) - sizes
        flat = chain.from_iterable(chain(("",), words) for words in docs)
        stream = np.fromiter(map(self.codes.get, flat, repeat(1)), np.int64, int(sizes.sum()))
        edges = np.flatnonzero(np.diff(stream > 1, prepend=False, append=False))
        begins, ends = edges[::2], edges[1::2]
        fits = ends - begins >= min(self.phrases)
        begins, ends = begins[fits] - 1, ends[fits]
        if not len(begins):
            return
        lengths = ends - begins
        offsets = np.cumsum(lengths) - lengths
        at = np.repeat(begins - offsets, lengths) + np.arange(lengths.sum())
        at = np.append(at, 0)  # closes the last stretch
        index = FMIndex(stream[at])
        for size, phrases in self.phrases.items():
            first, last = index.search(phrases)
            found = np.repeat(np.arange(len(phrases)), last - first)
            if not len(found):
                continue
            within = np.arange(len(found)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
            words = at[index.locate(first[found] + within)]
            of = np.searchsorted(starts, words, side="right") - 1
            yield size, of, words - starts[of] - 1, found

    def items(self, size: int, phrase: int) -> np.ndarray:
        """Ids of the items that hold a phrase."""
        starts, ids = self.owners[size]
        return ids[starts[phrase] : starts[phrase + 1]]


class StoredPhrases:
    """The phrases of all test items, in blocks of bounded size in the shared folder.

    Only the files' names go to the tasks with their code. A task holds one block at a time and
    keeps the last one, so where there is only one it is read once.
    """

    def __init__(self, items: DataFrame, window: int):
        rows = items.select("item_id", "text").filter("text is not null").distinct()
        total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        block = F.pmod(F.xxhash64("item_id", "text"), F.lit(total // BLOCK_BYTES + 1))
        blocks = rows.groupBy(block.alias("block")).agg(F.collect_list(F.struct("item_id", "text")).alias("items"))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.column(0):
                    phrases = PhraseSet([(i["item_id"], i["text"]) for i in row.as_py()], window)
                    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(phrases)], pa.binary())], ["phrases"])

        path = new_work_dir(items.sparkSession, "phrases")
        blocks.select("items").mapInArrow(pack, "phrases binary").write.option("maxRecordsPerFile", 1).parquet(path)
        self.files = sorted(items.sparkSession.read.schema("phrases binary").parquet(path).inputFiles())

    def __iter__(self) -> Iterator[PhraseSet]:
        return chain.from_iterable(map(_stored_block, self.files))


@lru_cache(maxsize=1)
def _stored_block(uri: str) -> list[PhraseSet]:
    """The block in a file; there is none in that of an empty table."""
    store, path = FileSystem.from_uri(uri)
    with store.open_input_file(path) as source:
        return [pickle.loads(b.as_py()) for b in pq.read_table(source).column(0)]


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def _search(texts: list[str | None], blocks: Iterable[PhraseSet]) -> Iterator[tuple[int, list, set]]:
    """(number of words, merged word spans, items) of each text."""
    for a, b in slices([len(t or "") for t in texts], CHUNK_CHARS):
        docs = [words_of(t) for t in texts[a:b]]
        spans: dict[int, list] = {}
        items: dict[int, set] = {}
        for phrases in blocks:
            for size, of, at, found in phrases.occurrences(docs):
                for doc, word, phrase in zip(of.tolist(), at.tolist(), found.tolist()):
                    spans.setdefault(doc, []).append((word, word + size))
                    items.setdefault(doc, set()).update(phrases.items(size, phrase).tolist())
        for i, words in enumerate(docs):
            yield len(words), _merge(spans.get(i, [])), items.get(i, set())


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, spans, items): merged word spans of occurrences and the items found."""
    schema = "doc_id long, n_words long, spans array<struct<a:long,b:long>>, items array<long>"
    span = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    kinds = [pa.int64(), pa.int64(), pa.list_(span), pa.list_(pa.int64())]
    blocks = StoredPhrases(items, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_search(batch.column(1).to_pylist(), blocks))
            columns = [
                batch.column(0).to_pylist(),
                [n for n, _, _ in found],
                [[{"a": a, "b": b} for a, b in spans] for _, spans, _ in found],
                [sorted(own) for _, _, own in found],
            ]
            names = ["doc_id", "n_words", "spans", "items"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def cut_passages(texts: list[str | None], blocks: Iterable[PhraseSet]) -> list[str | None]:
    """New texts without any occurrence, None for texts that have none.

    A cut brings words together, so changed texts are searched again until nothing is found.
    """
    cut: list[str | None] = [None] * len(texts)
    left = list(range(len(texts)))
    while left:
        changed = []
        current = [texts[i] if cut[i] is None else cut[i] for i in left]
        for i, text, (_, spans, _) in zip(left, current, _search(current, blocks)):
            if spans:
                cut[i] = _without(text, spans)
                changed.append(i)
        left = changed
    return cut


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    places = [m.span() for m in WORD.finditer(_lower(text))]
    kept, at = [], 0
    for a, b in spans:
        kept.append(text[at : places[a][0]])
        at = places[b - 1][1]
    return "".join([*kept, text[at:]])


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every occurrence cut out of its text; ``n_chars`` follows the new text.

    Only documents with an occurrence change. Those left without a word go.
    """
    columns = docs.columns
    blocks = StoredPhrases(items, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = cut_passages(batch.column(0).to_pylist(), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(cut, pa.string()), batch.column(1)], ["cut", "row"])

    rows = docs.select("text", F.struct("*").alias("row"))
    found = rows.mapInArrow(run, StructType([StructField("cut", StringType()), rows.schema["row"]]))
    has_word = F.regexp_like("cut", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"))
    found = found.filter(F.col("cut").isNull() | has_word)
    new = {"text": F.coalesce("cut", "row.text")}
    if "n_chars" in columns:
        new["n_chars"] = F.when(F.col("cut").isNull(), F.col("row.n_chars")).otherwise(F.length("cut"))
    return found.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in columns])
