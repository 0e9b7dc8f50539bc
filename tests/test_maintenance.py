"""Incremental loads, restarts, file-version refresh and parsing exported index text."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tessera.operators.maintenance import IncrementalIndex, merged_postings, parse_index_text, refresh_by_file_version
from tessera.plans import corpus_analysis, indexing, maintenance_jobs
from tessera.sinks.index_text import write_index_text


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


LINES = "line_id long, file_id long, line string, read_at timestamp"


def _at(day, hour=0):
    return datetime(2026, 1, day, hour)


def test_loads_redeliveries_and_restart(spark, scratch):
    files = spark.createDataFrame(
        [(1, "a/d1.txt", 1), (2, "b/d1.txt", 1), (3, "c/.hidden", 1)], "file_id long, path string, version int"
    ).withColumn("listed_at", F.current_timestamp())
    lines = spark.createDataFrame(
        [(10, 1, "x y", _at(1)), (11, 2, "y", _at(2)), (12, 3, "x", _at(2)), (10, 1, "x y", _at(3))], LINES
    )
    state = os.path.join(scratch, "state")
    idx = IncrementalIndex(spark, state, files, compact_every=2)
    assert idx.load(lines.filter("line_id = 10")) == 1
    # a new run over the same state picks up where the first stopped
    idx2 = IncrementalIndex(spark, state, files, compact_every=2)
    assert idx2.load(lines.filter("line_id = 10")) == 0
    assert idx2.load(lines) == 1  # redelivers line 10, adds 11 and a hidden line
    assert idx2.load(lines.filter("line_id = 11")) == 0
    assert len(idx2.bases) == 2
    assert _rows(idx2.postings()) == [("x", "d1.txt", 1), ("y", "d1.txt", 2)]


def test_late_lines_of_loaded_and_of_earlier_days_are_indexed(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/corpus_lines.parquet")
    spark.read.parquet(f"{sf0001}/corpus_files.parquet").write.parquet(f"{scratch}/corpus_files.parquet")
    state, table = f"{scratch}/state", f"{scratch}/corpus_lines.parquet"
    late = (F.col("line_id") % 3 == 0) | (F.col("read_at") < lines.agg(F.expr("min(read_at) + INTERVAL 9 DAYS")).first()[0])
    lines.filter(~late).write.parquet(table)
    early = _rows(maintenance_jobs.incremental_index(spark, scratch, state))
    lines.filter(late).write.mode("append").parquet(table)
    got = _rows(maintenance_jobs.incremental_index(spark, scratch, state))
    assert got == _rows(indexing.index(spark, sf0001)) and len(early) < len(got)


def test_incremental_equals_full_rebuild(spark, sf0001):
    got = maintenance_jobs.incremental_index(spark, sf0001)
    assert _rows(got) == _rows(indexing.index(spark, sf0001))


def test_refresh_by_version_equals_current_postings(spark, sf001):
    got = maintenance_jobs.index_refresh_by_file_version(spark, sf001)
    assert _rows(got) == _rows(indexing.term_frequency(spark, sf001))


def test_parse_rejects_bad_lines(spark):
    # made-up index lines, some deliberately malformed
    text = spark.createDataFrame(
        [
            ("cat\t: 2 : (d1.txt, 1) (a, b.txt, 3)",),
            ("dog\t: 2 : (d1.txt, 1)",),
            ("eel\t: 1 : (d1.txt, 0)",),
            ("no header",),
        ],
        "line string",
    )
    got = {r.word: (r.reason, r.postings) for r in parse_index_text(text).collect()}
    assert got["cat"][0] is None and [tuple(p) for p in got["cat"][1]] == [("d1.txt", 1), ("a, b.txt", 3)]
    assert got["dog"][0] == "df_mismatch"
    assert got["eel"][0] == "bad_tf"
    assert got["no header"][0] == "bad_header"


def _files(spark):
    return spark.createDataFrame(
        [(1, "a/d1.txt", 1), (2, "b/d2.txt", 1)], "file_id long, path string, version int"
    ).withColumn("listed_at", F.current_timestamp())


def test_empty_load_and_unrecorded_load_are_redone(spark, scratch):
    lines = spark.createDataFrame([(10, 1, "x y", _at(1)), (11, 2, "y", _at(1, 5))], LINES)
    state = os.path.join(scratch, "state")
    idx = IncrementalIndex(spark, state, _files(spark))
    assert idx.load(lines.filter("line_id = 10")) == 1
    assert idx.load(lines.filter("line_id = 10")) == 0  # nothing new
    idx = IncrementalIndex(spark, state, _files(spark))
    assert len(idx.batches) == 2
    # a stopped run left part of a load and no record of its completion
    lines.selectExpr("line_id", "line word", "line doc", "line_id tf").write.parquet(f"{state}/batches/batch=00000003")
    assert IncrementalIndex(spark, state, _files(spark)).load(lines) == 1
    assert _rows(IncrementalIndex(spark, state, _files(spark)).postings()) == [("x", "d1.txt", 1), ("y", "d1.txt", 1), ("y", "d2.txt", 1)]


def test_lower_version_listed_late_does_not_win(spark, scratch):
    files = spark.createDataFrame(
        [(1, "d.txt", 2, "2026-01-01 00:00:00"), (2, "d.txt", 1, "2026-01-02 00:00:00")],
        "file_id long, path string, version int, listed_at string",
    ).withColumn("listed_at", F.col("listed_at").cast("timestamp"))
    lines = spark.createDataFrame([(10, 1, "new"), (11, 2, "old")], "line_id long, file_id long, line string")
    state = os.path.join(scratch, "state")
    for _ in range(2):
        assert _rows(refresh_by_file_version(spark, lines, files, state)) == [("new", "d.txt", 1)]


def test_input_report_of_a_clean_corpus(spark, scratch):
    _files(spark).write.parquet(f"{scratch}/corpus_files.parquet")
    lines = spark.createDataFrame([(10, 1, "x"), (11, 2, "y")], "line_id long, file_id long, line string")
    lines.write.parquet(f"{scratch}/corpus_lines.parquet")
    report = corpus_analysis.index_input_report(spark, scratch, f"{scratch}/quarantine").collect()
    assert len(report) == 6 and {r.n for r in report} == {0}


def test_merged_exports_equal_one_index_over_all_lines(spark, sf0001, scratch):
    postings = indexing.term_frequency(spark, sf0001)
    exports = f"{scratch}/exports"
    for i in range(3):  # every export has a third of each count; the first also has what is left over
        share = F.floor(F.col("tf") / 3) + (F.col("tf") % 3 if i == 0 else 0)
        part = postings.withColumn("tf", share.cast("long")).filter("tf > 0")
        write_index_text(indexing.ix.index_lines(indexing.ix.posting_lists(part)), f"{exports}/run-{i}", i + 1)
    got = maintenance_jobs.merge_index_exports(spark, exports, f"{scratch}/merged", 2)
    assert _rows(got) == _rows(indexing.index(spark, sf0001))
    assert sorted(r.value for r in spark.read.text(f"{scratch}/merged").collect()) == sorted(r.line for r in got.collect())
    with pytest.raises(AnalysisException):
        maintenance_jobs.merge_index_exports(spark, exports, f"{scratch}/merged")


def test_an_export_with_a_bad_line_is_not_merged(spark, scratch):
    # one made-up line is deliberately wrong about its documents
    spark.createDataFrame([("a\t: 1 : (d, 1)",), ("b\t: 2 : (d, 1)",)], "line string").write.text(f"{scratch}/exports")
    with pytest.raises(ValueError, match="df_mismatch"):
        maintenance_jobs.merge_index_exports(spark, f"{scratch}/exports", f"{scratch}/merged")


def test_only_changed_documents_are_merged(spark):
    schema = "word string, doc string, tf bigint"
    # Rows made up for the test: the two of document "b" would become one if they were merged.
    store = spark.createDataFrame([("x", "a", 2), ("y", "a", 1), ("x", None, 1), ("x", "b", 1), ("x", "b", 1)], schema)
    change = spark.createDataFrame([("x", "a", 3), ("y", "a", -1), ("x", None, 1)], schema)
    merged = merged_postings(store, change, change.select("doc"))
    assert sorted(map(str, merged.collect())) == sorted(
        map(str, spark.createDataFrame([("x", "a", 5), ("x", None, 2), ("x", "b", 1), ("x", "b", 1)], schema).collect())
    )
