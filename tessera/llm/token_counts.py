"""Token counts without token ids: most words are one token, and only the rest is merged.

A byte-level tokenizer cuts a text into pieces and merges the letters of each piece. Before any
text is read, every string of the vocabulary is encoded alone; those that stay one token are
known to count 1 wherever they are a whole piece. Pieces never run past the end of a word into
the blank after it, so texts are cut there, equal words are counted once a batch, and the
tokenizer's merges only see pieces that are not in that list.

Defined cases: a null or empty text has no bytes and no tokens; repeated and null ids are kept as
rows of their own; other columns are ignored; an empty table gives an empty result. Special
strings inside a text count as the tokenizer takes them by default.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tessera.llm.common import slices

CHUNK_BYTES = 16_000_000
MERGED_HELD = 100_000  # pieces whose count a task remembers
LONG_PIECE = 100  # longer ones are hardly seen twice


def whole_tokens(tokenizer_json: str) -> list[str]:
    """The vocabulary strings that the tokenizer encodes alone as one token."""
    from tokenizers import Tokenizer

    definition = json.loads(tokenizer_json)
    cutter = definition["pre_tokenizer"] or {}
    plain = cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True) and not cutter["add_prefix_space"]
    if not plain or definition["normalizer"] or definition["truncation"]:
        raise ValueError("needs a byte-level tokenizer that takes texts as they are")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    ids = sorted(definition["model"]["vocab"].values())
    texts = tokenizer.decode_batch([[i] for i in ids])
    found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [t for i, t, e in zip(ids, texts, found) if e.ids == [i]]


class TokenCounter:
    """Counts the tokens of whole batches of texts."""

    def __init__(self, tokenizer_json: str, whole: list[str]):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is the only one it has
        tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        cut, merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        known = frozenset(whole)
        merged = lru_cache(MERGED_HELD)(lambda piece: len(merge(piece)))

        def rest(text: str) -> int:
            if any(s in text for s in special):
                return len(tokenizer.encode(text, add_special_tokens=False).ids)
            total = 0
            for piece, (a, b) in cut(text):
                if text[a:b] in known:
                    total += 1
                else:
                    total += merged(piece) if len(piece) <= LONG_PIECE else len(merge(piece))
            return total

        self.rest = rest
        self.whole = pa.array(whole, pa.string())

    def _each(self, texts: pa.Array) -> np.ndarray:
        """Tokens of different strings: one for a whole token, else merged."""
        out = np.ones(len(texts), np.int64)
        others = np.flatnonzero(~pc.is_in(texts, self.whole).to_numpy(zero_copy_only=False))
        out[others] = [self.rest(t) for t in texts.take(pa.array(others)).to_pylist()]
        return out

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text.

        Texts are split at blanks. A blank after a letter, digit or sign starts a new piece and
        goes with the word behind it; words apart by other white space stay together.
        """
        if not len(texts):
            return np.zeros(0, np.int64)
        lists = pc.split_pattern(pc.fill_null(texts, ""), " ")
        coded = lists.flatten().dictionary_encode()
        words, at = coded.dictionary, coded.indices.to_numpy()
        sizes = pc.list_value_length(lists).to_numpy()
        heads = np.cumsum(sizes) - sizes
        first = np.zeros(len(at), bool)
        first[heads] = True
        closed = pc.match_substring_regex(words, r"[\pL\pN\pP\pS]$").to_numpy(zero_copy_only=False)
        starts = first.copy()
        starts[1:] |= closed[at[:-1]]
        begin = np.flatnonzero(starts)
        length = np.diff(begin, append=len(at))

        counts = np.zeros(len(begin), np.int64)
        single = length == 1
        keys = 2 * at[begin[single]].astype(np.int64) + first[begin[single]]
        used = np.zeros(2 * len(words), bool)
        used[keys] = True
        used = np.flatnonzero(used)
        strings = words.take(pa.array(used // 2))
        strings = pc.if_else(pa.array(used % 2 == 1), strings, pc.binary_join_element_wise("", strings, " "))
        each = np.zeros(2 * len(words), np.int64)
        each[used] = self._each(strings)
        counts[single] = each[keys]

        several = np.flatnonzero(~single)
        joined = [
            ("" if first[a] else " ") + " ".join(words.take(pa.array(at[a : a + n])).to_pylist())
            for a, n in zip(begin[several], length[several])
        ]
        strings = pa.array(joined, pa.string()).dictionary_encode()
        counts[several] = self._each(strings.dictionary)[strings.indices.to_numpy()]
        return np.add.reduceat(counts, np.searchsorted(begin, heads))


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs(doc_id, text)``."""
    whole = whole_tokens(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_json, whole)
        for batch in batches:
            ids, texts = batch.columns
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            runs = slices(n_bytes.to_pylist(), CHUNK_BYTES)
            n_tokens = [counter.count(texts.slice(a, b - a)) for a, b in runs]
            n_tokens = pa.array(np.concatenate([*n_tokens, np.zeros(0, np.int64)]), pa.int64())
            yield pa.RecordBatch.from_arrays([ids, n_bytes, n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
