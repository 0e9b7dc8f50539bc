"""The whole pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
import numpy as np
from made_up import made_up_text
from tessera.llm.common import save


def _tables(spark, documents, folder):
    rng = random.Random(20)
    passage = made_up_text(rng, 15)
    rows = []
    for i in range(400):
        text = made_up_text(rng, 30)
        if i % 6 == 0:
            text += " zzbad zzworse"  # words made up for the test
        if i == 1:
            text = f"{text} {passage} {made_up_text(rng, 30)}"
        rows.append((i, text))
    rows += [(1000 + i, rows[2][1]) for i in range(5)]  # copies of document 2
    docs = documents(rows, source="a").withColumnRenamed("score", "crawl-date")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 6 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(7, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, passage


def test_every_stage_takes_effect_and_the_mix_stays_mixed(spark, documents, scratch):
    docs, passage = _tables(spark, documents, scratch)
    stored = {}
    for name, stage in corpus_pipeline.STAGES:
        stored[name] = save(stage(spark, stored[last] if stored else docs, scratch), "stage")
        last = name
    kept = {name: [r.doc_id for r in df.collect()] for name, df in stored.items()}
    assert all(df.columns == docs.columns for df in list(stored.values())[:-1])
    assert not any(i % 6 == 0 for i in kept["toxicity"] if i < 400) and len(kept["toxicity"]) > 300
    assert sum(i == 2 or i >= 1000 for i in kept["near duplicates"]) == 1
    assert passage not in stored["benchmark passages"].filter("doc_id = 1").first().text
    order = [r.doc_id for r in stored["token files"].orderBy("start").collect()]
    assert sorted(order) == sorted(kept["source mix"])
    steps = np.diff(order)
    assert 0.3 < (steps > 0).mean() < 0.7  # neighbours in the files come in no order of ids
    placed = stored["source mix"].selectExpr("doc_id", "_metadata.file_name f", "_metadata.row_index r").orderBy("f", "r")
    assert order == [r.doc_id for r in placed.collect()]


def test_run_gives_places_without_gaps(spark, documents, scratch):
    _tables(spark, documents, scratch)
    rows = sorted(corpus_pipeline.run(spark, scratch).collect(), key=lambda r: r.start)
    assert rows[0].start == 0 and all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
