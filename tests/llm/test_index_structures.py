"""Wavelet matrix and FM-index against plain array operations."""

from __future__ import annotations

import numpy as np

from tessera.llm.passage_removal import FMIndex
from tessera.llm.wavelet import WaveletMatrix


def test_wavelet_matrix_answers_like_the_array():
    rng = np.random.default_rng(3)
    for n in (0, 1, 64, 1000):
        values = rng.integers(0, 37, n).astype(np.uint16)
        matrix = WaveletMatrix.build(values, 6)
        assert (matrix.decode() == values).all()
        at = np.arange(n)
        assert (matrix.access(at) == values).all()
        for symbol in (0, 5, 36, 63):
            assert matrix.count(symbol) == (values == symbol).sum()
            assert matrix.locate(symbol).tolist() == np.flatnonzero(values == symbol).tolist()


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(4)
    for _ in range(30):
        text = rng.integers(1, 5, 200)
        text[0] = text[-1] = 1
        index = FMIndex(text)
        phrases = np.array([text[i : i + 3] for i in range(190) if (text[i : i + 3] > 1).all()])
        first, last = index.search(phrases)
        for phrase, a, b in zip(phrases, first, last):
            want = [i for i in range(198) if (text[i : i + 3] == phrase).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == want
