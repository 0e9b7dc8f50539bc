"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

A logistic model over the presence of words is fitted with numpy by minimising the
non-negative positive-unlabelled risk: the loss of unlabelled texts taken as clean, minus the
share of it that toxic ones among them cause, which never counts below zero. Spark picks the
words: those whose presence differs between the two samples beyond chance.

Only the fit works on samples (``POSITIVES`` toxic and ``UNLABELLED`` other training texts,
taken in the order of a hash of the id); every text is scored in full.

Defined cases: null and empty texts have no words and get the model's base score; without a
confirmed toxic text every score is the class prior, or 0 if there is no label at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import ascii_lower, save
from tessera.llm.passage_removal import words_of

POSITIVES = 4_000
UNLABELLED = 8_000
MAX_WORDS = 4_096
MIN_TEXTS = 5
CHANCE = 0.01
NEAR = 0.8
ROUNDS = 300
WORD_SQL = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass
class ToxicityModel:
    bias: float
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & set(words_of(text)) if text else ()
        logit = self.bias + sum(self.weights[w] for w in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(logit, -500, 500))))


def fit_nonnegative_pu(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = ROUNDS, decay: float = 1e-3
) -> np.ndarray:
    """Weights and, last, the bias of a logistic model; rows are texts, columns features.

    Follows the gradient of ``prior * loss(P as toxic) + (loss(U as clean) - prior * loss(P as
    clean))``. Whenever the bracket falls below zero the model has begun to fit the sample, and
    the step goes up the bracket's gradient instead.
    """
    x = np.vstack([positive, unlabelled])
    n = len(positive)
    w, mean, square = (np.zeros(x.shape[1] + 1) for _ in range(3))
    for step in range(1, rounds + 1):
        logit = x @ w[:-1] + w[-1]
        toxic = 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
        loss = np.logaddexp(0, logit)
        slope = np.concatenate([-prior * toxic[:n] / n, toxic[n:] / len(unlabelled)])
        if loss[n:].mean() >= prior * loss[:n].mean():
            slope[:n] += prior * (toxic[:n] - 1) / n
        else:
            slope = -slope
        gradient = np.append(x.T @ slope + decay * w[:-1], slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def _sample(ids: DataFrame, size: int) -> DataFrame:
    return ids.filter("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def _significance(words: DataFrame, positives: int, unlabelled: int) -> DataFrame:
    """Log-likelihood ratio of a word's presence against the sample that a text comes from."""
    total = positives + unlabelled

    def term(seen, of_word: str, size: int):
        expected = F.col(of_word) * F.lit(size / total)
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    p, u = F.col("p").cast("double"), F.col("u").cast("double")
    words = words.withColumn("with", F.col("p") + F.col("u")).withColumn("without", F.lit(total) - F.col("with"))
    ratio = (
        term(p, "with", positives)
        + term(u, "with", unlabelled)
        + term(F.lit(positives) - p, "without", positives)
        + term(F.lit(unlabelled) - u, "without", unlabelled)
    )
    return words.select("word", (2 * ratio).alias("ratio"))


def _without_near_copies(texts: DataFrame) -> DataFrame:
    """``texts(toxic, words)`` without near copies, which would make chance words look telling.

    Texts with the same three lowest word hashes are compared; one goes if it shares ``NEAR`` of
    all words with a text that stays.
    """
    texts = texts.select("toxic", F.array_sort("words").alias("words")).distinct()
    sketch = F.slice(F.array_sort(F.transform("words", lambda w: F.xxhash64(w))), 1, 3)
    groups = texts.groupBy("toxic", sketch.alias("sketch")).agg(F.array_sort(F.collect_list("words")).alias("texts"))

    def near(a, b):
        return F.size(F.array_intersect(a, b)) >= NEAR * F.size(F.array_union(a, b))

    def add(kept, words):
        return F.when(F.exists(kept, lambda k: near(k, words)), kept).otherwise(F.concat(kept, F.array(words)))

    kept = F.aggregate("texts", F.array().cast("array<array<string>>"), add)
    return groups.select("toxic", F.explode(kept).alias("words"))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``, both of the training fold."""
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    base = ToxicityModel(float(np.log(max(prior, 1e-9) / max(1 - prior, 1e-9))))
    confirmed = _sample(labels.filter("toxic = 1").select("doc_id"), POSITIVES).withColumn("toxic", F.lit(1))
    others = _sample(docs.select("doc_id"), UNLABELLED).withColumn("toxic", F.lit(0))
    chosen = save(confirmed.unionByName(others), "training-ids")  # at most POSITIVES + UNLABELLED ids
    words = F.array_distinct(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD_SQL), 0))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = texts.select("toxic", F.coalesce(words, F.array()).cast("array<string>").alias("words"))
    texts = save(_without_near_copies(texts), "training-texts")
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return base
    counts = (
        texts.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("p"), F.sum(1 - F.col("toxic")).alias("u"))
        .filter(F.col("p") + F.col("u") >= MIN_TEXTS)
    )
    counts = save(counts, "training-words")
    threshold = 2 * np.log(max(1, counts.count()) / CHANCE)
    ranked = _significance(counts, sizes[1], sizes[0]).filter(F.col("ratio") >= float(threshold))
    telling = [r.word for r in ranked.orderBy(F.desc("ratio"), "word").limit(MAX_WORDS).collect()]
    if not telling:
        return base
    place = {w: i for i, w in enumerate(telling)}
    known = F.array_intersect("words", F.array(*[F.lit(w) for w in telling]))
    rows = sorted(texts.select("toxic", F.array_sort(known).alias("words")).collect())  # one order for every run
    x = np.zeros((len(rows), len(telling)), np.float32)
    for i, row in enumerate(rows):
        x[i, [place[w] for w in row.words]] = 1
    toxic = np.array([r.toxic for r in rows]) == 1
    w = fit_nonnegative_pu(x[toxic], x[~toxic], float(prior))
    return ToxicityModel(float(w[-1]), dict(zip(telling, w[:-1].tolist())))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 of each whole text, as (row, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(scores, pa.float64())], ["row", "score"])

    return docs.mapInArrow(run, docs.select("row", F.lit(0.0).alias("score")).schema)
