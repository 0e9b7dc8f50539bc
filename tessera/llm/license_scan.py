"""License notices in documents: fixed phrases, and passages that contain most of a known notice.

The second search is an exact set-similarity join between windows of consecutive words and notice
templates. Windows run across line breaks, as notices are usually wrapped, and overlap so far that
every passage a template can match lies whole in one of them. Words are ordered by how many
documents hold them, rarest first. A window that holds enough of a template must share one of the
template's first words in that order, so only windows with such a word are looked at (prefix
filter); windows with too few known words cannot hold enough (length filter); and the places of
the shared word in both orders bound what can still be shared (positional filter). In windows that
remain, every passage of ``SPREAD`` times the template's length is compared in full.

Only built-in functions run here. Defined cases: null and empty texts have no words and no
label; repeated rows get equal results; repeated words of a passage count once.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import ascii_lower, save

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Openings of the notices that the licenses ask for, and their usual one-line forms.
NOTICES = (
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
     " provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu"
     " general public license as published by the free software foundation either version 3 of the license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and"
     " associated documentation files"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)
CONTAINMENT = 0.95  # one missing word changes the license in a short notice
SPREAD = 2  # markup, links and comment marks may stand between a notice's words


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), 0)


def _array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _places(words: Column, joined: Column, label: str, phrase: str) -> Column:
    """Array of (place, label) where the phrase's words stand in a row."""
    parts = phrase.split()
    starts = F.filter(
        F.sequence(F.lit(0), F.size(words) - len(parts)),
        lambda i: F.slice(words, i + 1, F.lit(len(parts))) == _array(parts),
    )
    found = F.transform(starts, lambda i: F.struct(i.cast("long").alias("place"), F.lit(label).alias("label")))
    none = F.array().cast("array<struct<place:bigint,label:string>>")
    return F.when(F.contains(joined, F.lit(f" {phrase} ")), found).otherwise(none)


def word_order(docs: DataFrame, notices=NOTICES) -> list[str]:
    """The notices' words, those that the fewest documents hold first."""
    known = sorted({w for _, text in notices for w in text.split()})
    held = docs.select(F.explode(F.array_intersect(_words(F.col("text")), _array(known))).alias("word"))
    counts = {r.word: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(known, key=lambda w: (counts.get(w, 0), w))


def _prefixes(spark, order: list[str], notices, containment: float) -> DataFrame:
    """A row per template and word of its prefix: (word, place, label, words, needed, span)."""
    rank = {w: i for i, w in enumerate(order)}
    rows = []
    for label, text in notices:
        words = sorted(set(text.split()), key=rank.__getitem__)
        needed = ceil(containment * len(words) - 1e-9)
        span = SPREAD * len(text.split())
        rows += [(w, i, label, words, needed, span) for i, w in enumerate(words[: len(words) - needed + 1])]
    return spark.createDataFrame(
        rows, "word string, place int, label string, words array<string>, needed int, span int"
    )


def _windows(words: Column, reach: int) -> Column:
    """Overlapping windows of ``words``: each run of up to ``reach`` words lies whole in one."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - reach - 1, F.lit(0)), F.lit(reach))
    return F.transform(starts, lambda i: F.slice(words, i + 1, F.lit(2 * reach)))


def _most_shared(window: Column, words: Column, span: Column) -> Column:
    """The most of ``words`` that a run of ``span`` words of the window holds."""
    starts = F.filter(F.sequence(F.lit(1), F.size(window)), lambda i: F.array_contains(words, F.get(window, i - 1)))
    return F.array_max(F.transform(starts, lambda i: F.size(F.array_intersect(words, F.slice(window, i, span)))))


def scan_licenses(
    docs: DataFrame, phrases=PHRASES, notices=NOTICES, containment: float = CONTAINMENT
) -> DataFrame:
    """(doc_id, n_words, places, found, score) of every row of ``docs(doc_id, text)``.

    ``places`` are the phrases' (place, label); ``found`` the labels of notices that a
    passage contains, ``score`` the largest share of a notice it holds, 1 for a phrase.
    """
    order = word_order(docs, notices)
    prefixes = _prefixes(docs.sparkSession, order, notices, containment)
    telling = _array(sorted({r.word for r in prefixes.select("word").collect()}))
    fewest, reach = prefixes.agg(F.min("needed"), F.max("span")).first()

    words = docs.select("doc_id", "text", _words(F.col("text")).alias("words"))
    words = words.withColumn("joined", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")))
    places = F.concat(*[_places(F.col("words"), F.col("joined"), *p) for p in phrases])
    windows = F.when(F.arrays_overlap("words", telling), _windows(F.col("words"), reach))
    held = F.transform(windows, lambda w: F.struct(w.alias("window"), F.array_intersect(_array(order), w).alias("known")))
    scanned = words.select(
        "doc_id",
        F.xxhash64("text").alias("content"),
        F.coalesce(F.size("words"), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(places, F.array().cast("array<struct<place:bigint,label:string>>")).alias("places"),
        F.filter(held, lambda b: (F.size(b["known"]) >= fewest) & F.arrays_overlap(b["known"], telling)).alias("blocks"),
    )
    scanned = save(scanned, "scanned-documents")

    # array_intersect keeps the order of its first argument: known words come rarest first.
    blocks = scanned.select("doc_id", "content", F.inline("blocks"))
    shared = blocks.select("*", F.posexplode("known").alias("at", "word"))
    pairs = shared.join(F.broadcast(prefixes), "word").filter(
        (F.size("known") >= F.col("needed"))
        & (F.least(F.size("known") - F.col("at"), F.size("words") - F.col("place")) + F.least("at", "place") >= F.col("needed"))
        & (F.size(F.array_intersect("known", "words")) >= F.col("needed"))
    )
    overlap = _most_shared(F.col("window"), F.col("words"), F.col("span"))
    matches = (
        pairs.withColumn("overlap", overlap)
        .filter("overlap >= needed")
        .groupBy("doc_id", "content")
        .agg(F.collect_set("label").alias("found"), F.max(F.col("overlap") / F.size("words")).alias("share"))
    )
    matches = save(matches, "license-matches").withColumnsRenamed({"doc_id": "of_id", "content": "of_content"})
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("content") == F.col("of_content"))
    return scanned.join(matches, same, "left").select(
        "doc_id",
        "n_words",
        "places",
        F.coalesce("found", F.array().cast("array<string>")).alias("found"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
