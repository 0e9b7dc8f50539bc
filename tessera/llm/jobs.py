"""Corpus jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    bm25_search,
    language_id,
    license_scan,
    passage_removal,
    personal_data_spans,
    simhash_dedup,
    source_mix,
    token_counts,
    token_files,
    toxicity,
    url_rules,
)
from tessera.llm.common import held_out
from tessera.runtime import new_work_dir
from tessera.sources.corpus import read_table

END_ID = 2


def tokenizer_json(name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's definition, read once here and sent to the tasks with their code."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_totals(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than ``limit``."""
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_json("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, write the token files and report each document from them."""
    return encode_documents(read_table(spark, tables_dir, "documents"))


def encode_documents(docs: DataFrame, order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Token files of ``docs`` in the given order, and each document's place in them."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(docs, path, tokenizer_json(), END_ID, order=order)
    return token_files.read_token_files(spark, path)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark items, and of which items."""
    docs, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = passage_removal.find_passages(docs, items)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["b"] - s["a"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash_dedup.duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by target weight takes."""
    drawn = source_mix.mix(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    taken = F.col("size") * F.size("shards")
    return drawn.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """Fitted on four fifths of the documents and their labels."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    training = ~held_out(F.col("doc_id"), 5, 0)
    return toxicity.train_toxicity(docs.filter(training), labels.filter(training))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen a fifth of them."""
    docs = read_table(spark, tables_dir, "documents")
    rows = docs.select("text", F.struct("doc_id").alias("row"))
    scored = toxicity.score_toxicity(rows, toxicity_model(spark, tables_dir))
    return scored.select(
        "row.doc_id",
        held_out(F.col("row.doc_id"), 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the url rules or by what holds for its aliases."""
    judged = url_rules.judge_pages(read_table(spark, tables_dir, "pages"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))
    starts = F.transform("places", lambda p: p["place"])
    base = F.array_distinct(F.transform("places", lambda p: p["label"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, "found")), ",").alias("labels"),
        "score",
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document, as counts by kind and as places."""
    found = personal_data_spans.find_personal_data(read_table(spark, tables_dir, "documents"))
    names = F.array(*[F.lit(k) for k in personal_data_spans.KINDS])

    def places(spans: str) -> Column:
        text = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"]))
        return F.array_join(text, ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[number(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data_spans.KINDS)],
        F.sha2(places("base"), 256).alias("base_sha256"),
        places("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by models that have not seen a quarter of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train_languages(docs.filter(~held_out(F.col("doc_id"), 4, 2)))
    scored = language_id.score_languages(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents by BM25 for each document whose id is divisible by 20."""
    docs = read_table(spark, tables_dir, "documents")
    queries = docs.filter("doc_id % 20 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return bm25_search.search(docs, queries)
