"""Token-id output: documents as subword ids in one wavelet matrix per shard.

A shard is one row of a Parquet file: the document ids and lengths, and the bit-planes of the
shard's token sequence. A plane stack answers token access, counting and occurrence lookup
(see ``wavelet``) without a second copy of the ids. Documents lie in ascending id order over
shards and inside them, or in any other order asked for.

Defined cases: a null or empty text is a document of the end id alone; null ids come first;
repeated ids are kept as separate documents, next to each other; an empty table gives no shard.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from unicodedata import category, is_normalized, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import slices
from tessera.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 8_000_000
CHUNK_BYTES = 16_000_000
ENDINGS = ".,;:!?*#$%&)"  # splits off any letter or digit, and no special token ends so

SHARD_SCHEMA = (
    "part int, seq int, n_tokens long, doc_ids array<bigint>, lengths array<bigint>, planes array<binary>"
)


@lru_cache(maxsize=1)
def letters_with_marks() -> str:
    """Letters that end in a mark once they are composed and lower-cased, such as dotted capital I.

    A tokenizer may join that mark with the punctuation behind it.
    """
    letters = (c for c in map(chr, range(0x80, 0x30000)) if category(c)[0] in "LN")
    return "".join(c for c in letters if category(normalize("NFC", c).lower()[-1])[0] not in "LN")


class WordEncoder:
    """Encodes whole batches with a tokenizer that drops white space and lower-cases.

    Such a tokenizer takes a run of letters as one piece and never joins characters across a
    blank, so a batch's different words are encoded once each, without the punctuation that
    ends them, and their ids are put in the places where the words stand.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is the only one it has
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # The character that stands for each byte in the model's vocabulary.
        sample = "".join(map(chr, [*range(0x80, 0x800), *range(0x800, 0xD800, 64), *range(0xE000, 0x110000, 64)]))
        shown = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(sample)[0][0]
        self.shown = dict(zip(sample.encode(), shown))

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, and where those of each piece start and how many they are.

        Runs of small letters need no preparation and go straight to the model.
        """
        small = pc.and_(pc.utf8_is_alpha(pieces), pc.utf8_is_lower(pieces)).to_numpy(zero_copy_only=False)
        small &= [is_normalized("NFC", p) for p in _strings(pieces)]
        groups = [np.flatnonzero(small), np.flatnonzero(~small)]
        letters, others = (_strings(pieces.take(pa.array(g))) for g in groups)
        tokenize, shown = self.tokenizer.model.tokenize, self.shown
        letters = [p if p.isascii() else p.encode().decode("latin-1").translate(shown) for p in letters]
        found = [[t.id for t in tokenize(p)] for p in letters]
        found += [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        order = np.concatenate(groups)
        lengths = np.fromiter(map(len, found), np.int32, len(found))
        starts, sizes = np.zeros(len(pieces), np.int32), np.zeros(len(pieces), np.int32)
        starts[order], sizes[order] = np.cumsum(lengths) - lengths, lengths
        return np.fromiter(chain.from_iterable(found), np.uint32), starts, sizes

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text with its end id."""
        lists = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        core = pc.ascii_rtrim(words.dictionary, ENDINGS)
        whole = pc.match_substring_regex(core, r"[\pL\pN]$")
        whole = pc.and_not(whole, pc.match_substring_regex(core, f"[{letters_with_marks()}]$"))
        core = pc.if_else(whole, core, words.dictionary)
        ended = np.flatnonzero(pc.not_equal(core, words.dictionary).to_numpy(zero_copy_only=False))
        tail = pc.extract_regex(words.dictionary.take(pa.array(ended)), f"(?P<end>[{re.escape(ENDINGS)}]+)$")
        tail = pc.struct_field(tail, 0).dictionary_encode()
        core = pc.if_else(pc.utf8_is_alpha(core), pc.ascii_lower(core), core).dictionary_encode()
        pool, starts, sizes = self._pieces(pa.concat_arrays([core.dictionary, pa.array([""]), tail.dictionary]))

        parts = np.full((len(words.dictionary), 2), len(core.dictionary), np.int32)  # a word, and its ending if any
        parts[:, 0] = core.indices.to_numpy()
        parts[ended, 1] = tail.indices.to_numpy() + len(core.dictionary) + 1
        pool, ends = _gather(pool, starts, sizes, parts.ravel())
        starts, sizes = ends[:-1:2], ends[2::2] - ends[:-1:2]
        flat, done = _gather(pool, starts, sizes, words.indices.to_numpy())
        stops = done[np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64)].astype(np.int64)
        return np.insert(flat, stops, end_id), np.diff(stops, prepend=0) + 1


def _gather(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``at`` of the pool one after the other, and where each begins and the last ends."""
    sizes = sizes[at]
    done = np.zeros(len(at) + 1, np.int32)
    np.cumsum(sizes, out=done[1:])
    return pool[np.repeat(starts[at] - done[:-1], sizes) + np.arange(done[-1], dtype=np.int32)], done


def _strings(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    order: Sequence[str | Column] = ("doc_id",),
) -> None:
    """Encode ``docs(doc_id, text)`` and write the shards as Parquet under ``path``.

    Texts are range-partitioned by ``order`` before they are encoded, so the encoder runs once. A
    task closes a shard at ``shard_tokens``, which bounds its memory whatever a range holds.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        part, seq = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        lengths: list[np.ndarray] = []
        tokens: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            symbols = np.concatenate(tokens)
            narrow = symbols.astype(np.uint16) if symbols.max() < 1 << 16 else symbols
            matrix = WaveletMatrix.build(narrow)
            planes = [p.tobytes() for p in matrix.packed]
            columns = [[part], [seq], [matrix.n], [doc_ids], [np.concatenate(lengths)], [planes]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            names = ["part", "seq", "n_tokens", "doc_ids", "lengths", "planes"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
            for a, b in slices(sizes, CHUNK_BYTES):
                flat, counts = encoder.encode(texts.slice(a, b - a), end_id)
                doc_ids += ids[a:b]
                lengths.append(counts)
                tokens.append(flat)
                held += len(flat)
                if held >= shard_tokens:
                    yield close()
                    seq, held, doc_ids, lengths, tokens = seq + 1, 0, [], [], []
        if tokens:
            yield close()

    keys = [*order, F.xxhash64("text")]
    ordered = docs.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files alone.

    ``start`` counts the ids of all documents before this one; ``ids_crc32`` is over the ids as
    little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, seq, n, doc_ids, lengths, planes = (c[row].as_py() for c in batch.columns)
                ids = WaveletMatrix(n, planes).decode().astype("<u4")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part] * len(ends), pa.int32()),
                        pa.array([seq] * len(ends), pa.int32()),
                        pa.array(doc_ids, pa.int64()),
                        pa.array(starts),
                        pa.array(lengths, pa.int64()),
                        pa.array(crcs, pa.int64()),
                    ],
                    ["part", "seq", "doc_id", "inner", "n_tokens", "ids_crc32"],
                )

    schema = "part int, seq int, doc_id long, inner long, n_tokens long, ids_crc32 long"
    found = shards.mapInArrow(documents, schema)
    return found.join(_shard_starts(shards), ["part", "seq"]).select(
        "doc_id", (F.col("first") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_occurrences(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """(doc_id, token, place): where each of ``tokens`` stands in the documents, counted from 0.

    The places come from select queries on the stored bit-planes; no shard is decoded.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, doc_ids, lengths, planes in zip(*(c.to_pylist() for c in batch.columns)):
                matrix, ends = WaveletMatrix(n, planes), np.cumsum(lengths)
                for token in tokens:
                    at = matrix.locate(token)
                    doc = np.searchsorted(ends, at, side="right")
                    places = at - (ends - lengths)[doc]
                    ids = pa.array(doc_ids, pa.int64()).take(pa.array(doc))
                    columns = [ids, pa.array(np.full(len(at), token)), pa.array(places)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token", "place"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).select("n_tokens", "doc_ids", "lengths", "planes")
    return shards.mapInArrow(find, "doc_id long, token long, place long")


def token_counts(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """(token, n): how often each of ``tokens`` occurs, by ranks on the stored bit-planes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, planes in zip(*(c.to_pylist() for c in batch.columns)):
                matrix = WaveletMatrix(n, planes)
                found = [matrix.count(t) for t in tokens]
                yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array(found, pa.int64())], ["token", "n"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).select("n_tokens", "planes")
    return shards.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _shard_starts(shards: DataFrame) -> DataFrame:
    """(part, seq, first): ids before each shard, summed inside groups of parts and over them."""
    sizes = shards.select("part", "seq", "n_tokens", (F.col("part") / 1000).cast("int").alias("span"))
    spans = sizes.groupBy("span").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("span")) - F.col("total")
    inside = F.sum("n_tokens").over(Window.partitionBy("span").orderBy("part", "seq")) - F.col("n_tokens")
    return sizes.join(spans.select("span", before.alias("before")), "span").select(
        "part", "seq", (F.col("before") + inside).alias("first")
    )
