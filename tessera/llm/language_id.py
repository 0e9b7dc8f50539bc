"""Language identification with character models of interpolated Kneser-Ney smoothing.

Spark counts the 5-letter sequences of every training text by language, and derives from the
different sequences how many letters each shorter one follows. All counts are kept: they lie in
the shared work folder, split by order and a hash of the sequence into parts of about
``PART_ROWS`` rows. Tasks look up the different sequences of many texts at once and hold up to
``PARTS_HELD`` parts, so neither they nor the driver need memory for the whole model. A text gets
the language whose model needs the fewest bits a letter.

Every training text is counted, and every one then sets how sharply scores follow the differences
in bits, and from how many bits on a text is taken for none of the languages (``accepted`` is then
false). For that, a text's own sequences are taken off all counts of its language, so that it is
judged like a new text.

Defined cases: null texts and texts without a letter are ``und`` with score 0; equally likely
languages are decided by name; texts of null language are not learned from.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import save, slices
from tessera.runtime import new_work_dir

ORDER = 5
BITS = 12  # a letter; five of them fit a long
LETTERS = 1 << BITS
PART_ROWS = 1_000_000
PARTS_HELD = 12
HASH_PRIME = 1_000_003  # spreads sequences with the same last letter
CHUNK_CHARS = 2_000_000
UNKNOWN = "und"
SHARPNESS = [2.0**i for i in range(-2, 7)]


def _letter_codes() -> np.ndarray:
    """Code of every character of the first plane: 0 for all but letters, which are lower-cased.

    Letters from U+0FFF on share codes, which only merges rare sequences.
    """
    codes = np.zeros(1 << 16, np.int64)
    for i in range(1 << 16):
        char = chr(i)
        if unicodedata.category(char)[0] == "L":
            low = ord(char.lower()[0])
            codes[i] = low if low < LETTERS - 1 else 1 + low % (LETTERS - 2)
    return codes


class Sequences:
    """Turns texts into sequences of ``ORDER`` letters, one for each letter and word end."""

    def __init__(self):
        self.codes = _letter_codes()

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All sequences, and the number of them in each text; 0 if it has no letter."""
        parts = []
        for text in texts:
            points = np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")
            codes = self.codes[np.minimum(points, 0xFFFF)]
            high = points > 0xFFFF
            if high.any():
                letter = [unicodedata.category(chr(p))[0] == "L" for p in points[high]]
                codes[high] = np.where(letter, 1 + points[high] % (LETTERS - 2), 0)
            codes = codes[(codes > 0) | (np.concatenate([[0], codes[:-1]]) > 0)]  # one gap between words
            parts += [np.zeros(ORDER - 1, np.int64), codes]
        sizes = np.array([len(p) for p in parts[1::2]], np.int64)
        stream = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        grams = np.zeros(len(stream), np.int64)
        for back in range(ORDER):
            grams[back:] |= stream[: len(stream) - back] << (BITS * back)
        own = np.ones(len(stream), bool)
        gaps = np.cumsum(sizes + ORDER - 1) - sizes - (ORDER - 1)
        own[(gaps[:, None] + np.arange(ORDER - 1)).ravel()] = False
        return grams[own], sizes


class Part:
    """Saved counts of some sequences, sorted by language and sequence."""

    def __init__(self, files: tuple[str, ...], languages: int):
        tables = []
        for uri in files:
            store, path = FileSystem.from_uri(uri)
            tables.append(pq.read_table(path, filesystem=store, partitioning=None))
        table = pa.concat_tables(tables)
        lang, gram, n, kinds = (table.column(c).to_numpy() for c in ("lang", "gram", "n", "kinds"))
        order = np.lexsort((gram, lang))
        self.ends = np.searchsorted(lang[order], np.arange(languages + 1))
        self.grams = gram[order]
        self.counts = np.column_stack([n[order], kinds[order]])

    def find(self, grams: np.ndarray) -> np.ndarray:
        """(n, kinds) of each sequence in each language, 0 where it was not seen."""
        out = np.zeros((len(grams), len(self.ends) - 1, 2), np.int64)
        for i, (a, b) in enumerate(zip(self.ends, self.ends[1:])):
            if b > a:
                at = a + np.minimum(np.searchsorted(self.grams[a:b], grams), b - a - 1)
                hit = self.grams[at] == grams
                out[hit, i] = self.counts[at[hit]]
        return out


@lru_cache(maxsize=PARTS_HELD)
def _part(files: tuple[str, ...], languages: int) -> Part:
    return Part(files, languages)


@dataclass
class Level:
    """Where the counts of one order lie: files of each part, and what counts are lowered by."""

    parts: int
    sequences: dict[int, tuple[str, ...]]
    contexts: dict[int, tuple[str, ...]]
    discounts: np.ndarray


def _chance(n: np.ndarray, total: np.ndarray, kinds: np.ndarray, below: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Probability of a letter seen ``n`` times in a context of ``total`` letters of ``kinds`` kinds."""
    total = np.maximum(total, 1)
    # What the discount takes from a context goes to the shorter sequences; unseen contexts leave all.
    left = np.where(kinds > 0, discounts * kinds / total, 1)
    return np.where(n > 0, (n - discounts) / total, 0) + left * below


def _different(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and the place of each value among them."""
    codes, found = pd.factorize(values)  # most values repeat, so only the different ones are sorted
    order = np.argsort(found)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return found[order], place[codes]


def _by_text(text: np.ndarray, gram: np.ndarray, grams: int) -> tuple[np.ndarray, ...]:
    """Rows in order of text and sequence, where each different pair begins there, and the pairs."""
    # Numbers that hold the row too sort several times faster than rows are sorted by key.
    keys, rows = np.divmod(np.sort((text * grams + gram) * len(text) + np.arange(len(text))), len(text))
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return rows, first, *np.divmod(keys[first], grams)


@dataclass
class LanguageModel:
    languages: list[str]
    levels: list[Level]
    sharpness: float = 1.0
    limit: float = 1e9

    def _counts(self, files: dict[int, tuple[str, ...]], parts: int, grams: np.ndarray) -> np.ndarray:
        out = np.zeros((len(grams), len(self.languages), 2), np.int64)
        part = grams % HASH_PRIME % parts
        for i in sorted(files):
            own = np.flatnonzero(part == i)
            if len(own):
                out[own] = _part(files[i], len(self.languages)).find(grams[own])
        return out

    def chances(self, grams: np.ndarray, order: int = ORDER, kept: dict[int, tuple] | None = None) -> np.ndarray:
        """Probability of each sequence's last letter, a column for each language.

        These and the counts they come from are added to ``kept`` by order.
        """
        if order == 0:
            chances = np.full((len(grams), len(self.languages)), 1 / LETTERS)
            if kept is not None:
                kept[0] = (chances,)
            return chances
        level = self.levels[order - 1]
        shorter, suffix = _different(grams & ((1 << BITS * (order - 1)) - 1))
        below = self.chances(shorter, order - 1, kept)[suffix]
        contexts, place = _different(grams >> BITS)
        context = self._counts(level.contexts, level.parts, contexts)[place]
        n = self._counts(level.sequences, level.parts, grams)[..., 0]
        chances = _chance(n, context[..., 0], context[..., 1], below, level.discounts)
        if kept is not None:
            kept[order] = grams >> BITS, suffix, n, context, chances
        return chances

    def entropies(self, texts: list[str | None], sequences: Sequences, learned: np.ndarray | None = None) -> np.ndarray:
        """Cross-entropy a letter of each text under each language; NaN without letters.

        ``learned`` has the place of the language that each text was counted for, if it was; that
        language then judges the text without the text's own sequences.
        """
        out = np.full((len(texts), len(self.languages)), np.nan)
        for a, b in slices([len(t or "") for t in texts], CHUNK_CHARS if learned is None else CHUNK_CHARS // 2):
            grams, sizes = sequences.of(texts[a:b])
            full = np.flatnonzero(sizes)
            if len(full) and self.languages:
                different, place = _different(grams)
                kept = None if learned is None else {}
                logs = np.log(self.chances(different, kept=kept)).astype(np.float32)
                starts = (np.cumsum(sizes) - sizes)[full]
                sums = np.column_stack([np.add.reduceat(column[place], starts, dtype=np.float64) for column in logs.T.copy()])
                if learned is not None:
                    own, text = learned[a:b], np.repeat(np.arange(b - a), sizes)
                    _, first, text, gram = _by_text(text, place, len(different))
                    times = np.diff(first, append=len(place))
                    new = np.log(self._without(text, gram, times, own, kept))
                    sums[np.arange(len(full)), own[full]] = np.bincount(text, times * new, b - a)[full]
                out[a + full] = -sums / sizes[full, None]
        return out

    def _without(self, text: np.ndarray, gram: np.ndarray, own: np.ndarray, learned: np.ndarray, kept: dict, order: int = ORDER) -> np.ndarray:
        """Chance of each text's different sequences in its language, less the ``own`` counts of the text."""
        contexts, suffix, n, context, _ = kept[order]
        lang = learned[text]
        at = gram * len(self.languages) + lang
        n, total, kinds = n.ravel()[at] - own, context[..., 0].ravel()[at], context[..., 1].ravel()[at]
        gone = (n == 0).astype(np.int64)
        # Sequences are in order, so those of one text and context stand together.
        edge = (np.diff(text, prepend=-1) != 0) | (np.diff(contexts[gram], prepend=-1) != 0)
        starts, of = np.flatnonzero(edge), np.cumsum(edge) - 1
        total, kinds = total - np.add.reduceat(own, starts)[of], kinds - np.add.reduceat(gone, starts)[of]
        # A shorter sequence counts the different letters before it, so it loses those that are gone.
        # Texts without any leave the shorter ones as they are.
        suffix = suffix[gram]
        below = kept[order - 1][-1][suffix, lang]
        changed = np.flatnonzero(np.bincount(text, gone)[text]) if order > 1 else []
        if len(changed):
            rows, first, texts, shorter = _by_text(text[changed], suffix[changed], int(suffix.max()) + 1)
            chances = self._without(texts, shorter, np.add.reduceat(gone[changed][rows], first), learned, kept, order - 1)
            below[changed[rows]] = np.repeat(chances, np.diff(first, append=len(rows)))
        return _chance(n, total, kinds, below, self.levels[order - 1].discounts[lang])

    def predict(self, entropies: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether any language is accepted, for rows of entropies."""
        known = ~np.isnan(entropies[:, 0]) if self.languages else np.zeros(len(entropies), bool)
        names, scores = [UNKNOWN] * len(entropies), np.zeros(len(entropies))
        if known.any():
            best = entropies[known].argmin(axis=1)
            least = entropies[known].min(axis=1)
            rivals = np.column_stack([entropies[known], np.full(known.sum(), self.limit)])
            scores[known] = 1 / np.exp(-self.sharpness * (rivals - least[:, None])).sum(axis=1)
            for row, language in zip(np.flatnonzero(known), best):
                names[row] = self.languages[language]
            known[known] = least <= self.limit
        return names, scores, known


def count_sequences(docs: DataFrame) -> DataFrame:
    """(lang, gram, n) over all of ``docs(lang, text)``, counted in each task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences()
        for batch in batches:
            langs, texts = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_pylist()
            for lang in sorted(set(langs)):
                own = [texts[i] for i in np.flatnonzero(langs == lang)]
                found, counts = [], []
                for a, b in slices([len(t or "") for t in own], 4 * CHUNK_CHARS):
                    grams = np.sort(sequences.of(own[a:b])[0])
                    edges = np.flatnonzero(np.diff(grams, prepend=-1))
                    found.append(grams[edges])
                    counts.append(np.diff(edges, append=len(grams)))
                grams, place = np.unique(np.concatenate(found), return_inverse=True)
                sums = np.bincount(place, np.concatenate(counts), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(sums)], ["lang", "gram", "n"]
                )

    counted = docs.select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _levels(counts: DataFrame) -> list[DataFrame]:
    """Counts of each order from 1 up: below the longest, of different letters before."""
    tables = [counts]
    for order in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1))
        longer = tables[0].select("lang", suffix.alias("gram"))
        tables.insert(0, save(longer.groupBy("lang", "gram").agg(F.count("*").alias("n")), "letter-counts"))
    return tables


def train_languages(docs: DataFrame) -> LanguageModel:
    """Model of ``docs(doc_id, lang, text)``; every row is learned from and used to calibrate."""
    docs = docs.filter("lang is not null and text is not null")
    counts = save(count_sequences(docs), "sequence-counts")
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    model = LanguageModel(languages, [])
    if languages:
        model.levels = [_level(model, table) for table in _levels(counts)]
    return _calibrated(model, docs) if languages else model


def _level(model: LanguageModel, table: DataFrame) -> Level:
    """Saves all counts of an order, and of the contexts: their letters in all and different ones."""
    seen = [F.count_if(F.col("n") == k).alias(name) for k, name in ((1, "once"), (2, "twice"))]
    sizes = {r.lang: r for r in table.groupBy("lang").agg(F.count("*").alias("all"), *seen).collect()}
    discounts = []
    for lang in model.languages:
        once, twice = sizes[lang].once, sizes[lang].twice
        discounts.append(min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5)
    parts = 1 + sum(r["all"] for r in sizes.values()) // PART_ROWS

    place = F.array_position(F.array(*[F.lit(x) for x in model.languages]), F.col("lang")) - 1
    context = F.shiftright("gram", BITS).alias("gram")
    contexts = table.groupBy("lang", context).agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    rows = table.select(F.lit(0).alias("context"), "lang", "gram", "n", F.lit(0).cast("long").alias("kinds"))
    rows = rows.unionByName(contexts.select(F.lit(1).alias("context"), "lang", "gram", "n", "kinds"))
    rows = rows.withColumn("lang", place).withColumn("part", F.col("gram") % HASH_PRIME % parts)
    path = new_work_dir(table.sparkSession, "language-model")
    rows = rows.repartition(2 * parts, "context", "part").sortWithinPartitions("context", "part", "lang", "gram")
    rows.write.partitionBy("context", "part").parquet(path)
    files: tuple[dict, dict] = ({}, {})
    for uri in sorted(table.sparkSession.read.parquet(path).inputFiles()):
        kind, part = map(int, re.search(r"/context=(\d+)/part=(\d+)/[^/]*$", uri).groups())
        files[kind][part] = (*files[kind].get(part, ()), uri)
    return Level(parts, *files, np.array(discounts))


def _calibrated(model: LanguageModel, docs: DataFrame) -> LanguageModel:
    """Sharpness by the likelihood of the right languages, limit by their usual entropy."""
    place = {lang: i for i, lang in enumerate(model.languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences()
        for batch in batches:
            # A language without a place has no letters in any text, so its texts are left out below.
            learned = np.array([place.get(lang, 0) for lang in batch.column(0).to_pylist()], np.int64)
            entropies = model.entropies(batch.column(1).to_pylist(), sequences, learned)
            known = ~np.isnan(entropies[:, 0])
            entropies, learned = entropies[known], learned[known]
            right = entropies[np.arange(len(learned)), learned]
            apart = right[:, None] - entropies
            fits = [pa.array(np.logaddexp.reduce(s * apart, axis=1)) for s in SHARPNESS]
            thousandths = pa.array(np.ceil(right * 1000).astype(np.int64))
            yield pa.RecordBatch.from_arrays([thousandths, *fits], ["entropy", *names])

    names = [f"fit{i}" for i in range(len(SHARPNESS))]
    fits = docs.select("lang", "text").mapInArrow(run, "entropy long, " + ", ".join(f"{c} double" for c in names))
    rows = fits.groupBy("entropy").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in names]).orderBy("entropy").collect()
    if rows:
        below = np.cumsum([r.n for r in rows])
        model.limit = rows[int(np.searchsorted(below, 0.99 * below[-1]))].entropy / 1000 + 0.5
        model.sharpness = SHARPNESS[int(np.argmin([sum(r[c] for r in rows) for c in names]))]
    return model


def score_languages(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` with lang_pred, score, accepted and the entropies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences()
        for batch in batches:
            entropies = model.entropies(batch.column(0).to_pylist(), sequences)
            names, scores, accepted = model.predict(entropies)
            values = pa.array([[None if v != v else v for v in row] for row in entropies.tolist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(names, pa.string()), pa.array(scores), pa.array(accepted), values],
                ["row", "lang_pred", "score", "accepted", "entropies"],
            )

    rows = docs.select("text", F.struct(*keep).alias("row"))
    result = rows.select(
        "row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("accepted"),
        F.array(F.lit(None).cast("double")).alias("entropies"),
    ).schema
    return rows.mapInArrow(run, result).select("row.*", "lang_pred", "score", "accepted", "entropies")
