"""Physical plans: built-in expressions only, partial aggregation, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import io

from tessera.plans import cluster_jobs, indexing, vector_jobs


def _explain(df, **kw) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(**kw)
    return out.getvalue()


def _plan(df) -> str:
    return _explain(df, mode="formatted")


def test_index_plan_is_jvm_only_and_partially_aggregated(spark, sf0001):
    plan = _plan(indexing.index(spark, sf0001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "partial_count" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(indexing.term_frequency(spark, sf0001))
    assert "line_offset" not in plan and "read_at" not in plan


def test_filter_on_word_reaches_below_the_aggregates(spark, sf0001):
    df = indexing.document_frequency(spark, sf0001).filter("word = 'the'")
    text = _explain(df, extended=True)
    optimized = text[text.index("== Optimized Logical Plan ==") : text.index("== Physical Plan ==")]
    agg_pos = optimized.find("Aggregate")
    filter_pos = optimized.rfind("Filter")
    assert filter_pos > agg_pos  # the filter sits under (after, in tree text) the aggregates


def test_vector_sums_aggregate_partially_without_exploding(spark, sf0001):
    plan = _plan(vector_jobs.centroids(spark, sf0001))
    assert "partial_sum" in plan and "Generate" not in plan


def test_nearest_centre_does_not_shuffle_points(spark, sf0001):
    plan = _plan(cluster_jobs.nearest_center(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_per_centre_is_limited_before_the_shuffle(spark, sf0001):
    plan = _plan(cluster_jobs.knn_to_centers(spark, sf0001))
    assert "WindowGroupLimit" in plan
