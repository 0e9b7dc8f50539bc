"""Token counts against the tokenizer itself."""

from __future__ import annotations

import os
import random

import pytest

from tessera.llm import token_counts

PARTS = (
    *("  ", " ", "\n", "\t", " ", "　", "\x0b", "\x85", "﻿", "​", "\x00"),
    *("'s", "'", "don't", "word", "hello", " the", "a", "B", "1", "23", ".", "...", "<|", "|>", "<|endoftext|>"),
    *("é", "é", "İ", "漢字", "😀", "क़", "\U00030000", "՘"),
)


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_counts_are_those_of_the_tokenizer(documents, odd_rows, definition):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    rows = odd_rows + [(100 + i, "".join(rng.choices(PARTS, k=rng.randint(0, 12)))) for i in range(3000)]
    rows += [(9, "x" * 50_000), (10, " " * 50_000), (11, " a" * 50_000)]
    plain = Tokenizer.from_str(definition)
    want = [(i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    got = token_counts.count_tokens(documents(rows), definition).collect()
    order = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


def test_whole_tokens_are_encoded_alone_as_one(definition):
    whole = token_counts.whole_tokens(definition)
    assert " the" in whole and "<|endoftext|>" not in whole and len(whole) > 49_000


def test_no_documents_and_an_unsuited_tokenizer(documents, definition):
    assert token_counts.count_tokens(documents([]), definition).count() == 0
    with pytest.raises(ValueError):
        token_counts.whole_tokens(definition.replace('"add_prefix_space":false', '"add_prefix_space":true').replace('"add_prefix_space": false', '"add_prefix_space": true'))
