"""Each job against a DuckDB statement of its result over the same tables."""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb
import pytest

from tessera.plans import cluster_jobs, corpus_analysis, corpus_sql, indexing, stream_jobs, vector_jobs, vector_sql

CASES = [
    (indexing.inverted_index, corpus_sql.INVERTED_INDEX_SQL),
    (indexing.table_inverted_index, corpus_sql.TABLE_INVERTED_INDEX_SQL),
    (vector_jobs.read_vectors, vector_sql.READ_VECTORS_SQL),
    (vector_jobs.vector_line_rejects, vector_sql.VECTOR_LINE_REJECTS_SQL),
    (stream_jobs.streaming_daily_counts, corpus_sql.STREAMING_DAILY_COUNTS_SQL),
    (indexing.term_frequency, corpus_sql.TERM_FREQUENCY_SQL),
    (indexing.document_frequency, corpus_sql.DOCUMENT_FREQUENCY_SQL),
    (indexing.posting_lists, corpus_sql.POSTING_LISTS_SQL),
    (indexing.sorted_postings, corpus_sql.SORTED_POSTINGS_SQL),
    (indexing.shard_index, corpus_sql.SHARD_INDEX_SQL),
    (indexing.write_index, corpus_sql.WRITE_INDEX_SQL),
    (indexing.text_scan, corpus_sql.TEXT_SCAN_SQL),
    (indexing.document_name, corpus_sql.DOCUMENT_NAME_SQL),
    (indexing.tokenize, corpus_sql.TOKENIZE_SQL),
    (indexing.normalize_terms, corpus_sql.NORMALIZE_TERMS_SQL),
    (corpus_analysis.corpus_stats, corpus_sql.CORPUS_STATS_SQL),
    (corpus_analysis.collection_frequency, corpus_sql.COLLECTION_FREQUENCY_SQL),
    (corpus_analysis.document_lengths, corpus_sql.DOCUMENT_LENGTHS_SQL),
    (corpus_analysis.top_terms_by_df, corpus_sql.TOP_TERMS_BY_DF_SQL),
    (corpus_analysis.frequent_terms_by_df_ratio, corpus_sql.FREQUENT_TERMS_BY_DF_RATIO_SQL),
    (corpus_analysis.rare_terms, corpus_sql.RARE_TERMS_SQL),
    (corpus_analysis.index_change_since, corpus_sql.INDEX_CHANGE_SINCE_SQL),
    (corpus_analysis.daily_vocabulary_growth, corpus_sql.DAILY_VOCABULARY_GROWTH_SQL),
    (corpus_analysis.shard_balance, corpus_sql.SHARD_BALANCE_SQL),
    (corpus_analysis.merged_document_names, corpus_sql.MERGED_DOCUMENT_NAMES_SQL),
    (corpus_analysis.index_input_report, corpus_sql.INDEX_INPUT_REPORT_SQL),
    (corpus_analysis.term_lookup, corpus_sql.TERM_LOOKUP_SQL),
    (corpus_analysis.conjunctive_search, corpus_sql.CONJUNCTIVE_SEARCH_SQL),
    (corpus_analysis.disjunctive_search, corpus_sql.DISJUNCTIVE_SEARCH_SQL),
    (corpus_analysis.query_term_coverage, corpus_sql.QUERY_TERM_COVERAGE_SQL),
    (corpus_analysis.phrase_search, corpus_sql.PHRASE_SEARCH_SQL),
    (corpus_analysis.search_result_lines, corpus_sql.SEARCH_RESULT_LINES_SQL),
    (corpus_analysis.document_keywords, corpus_sql.DOCUMENT_KEYWORDS_SQL),
    (corpus_analysis.similar_documents, corpus_sql.SIMILAR_DOCUMENTS_SQL),
    (corpus_analysis.df_when_asked, corpus_sql.DF_WHEN_ASKED_SQL),
    (corpus_analysis.words_used_together, corpus_sql.WORDS_USED_TOGETHER_SQL),
    (corpus_analysis.blocked_postings, corpus_sql.BLOCKED_POSTINGS_SQL),
    (stream_jobs.writing_sessions, corpus_sql.WRITING_SESSIONS_SQL),
    (vector_jobs.vector_columns, vector_sql.VECTOR_COLUMNS_SQL),
    (vector_jobs.vector_validation, vector_sql.VECTOR_VALIDATION_SQL),
    (vector_jobs.distance_to_constant_vector, vector_sql.DISTANCE_TO_CONSTANT_VECTOR_SQL),
    (vector_jobs.scale_vectors, vector_sql.SCALE_VECTORS_SQL),
    (vector_jobs.vector_sum, vector_sql.VECTOR_SUM_SQL),
    (vector_jobs.centroids, vector_sql.CENTROIDS_SQL),
    (vector_jobs.center_by_dataset, vector_sql.CENTER_BY_DATASET_SQL),
    (vector_jobs.dataset_spread, vector_sql.DATASET_SPREAD_SQL),
    (vector_jobs.embedding_centroids_by_label, vector_sql.EMBEDDING_CENTROIDS_BY_LABEL_SQL),
    (cluster_jobs.nearest_center, vector_sql.NEAREST_CENTER_SQL),
    (cluster_jobs.squared_distance, vector_sql.SQUARED_DISTANCE_SQL),
    (cluster_jobs.cluster_cost, vector_sql.CLUSTER_COST_SQL),
    (cluster_jobs.outlier_points, vector_sql.OUTLIER_POINTS_SQL),
    (cluster_jobs.knn_to_centers, vector_sql.KNN_TO_CENTERS_SQL),
    (cluster_jobs.center_separation, vector_sql.CENTER_SEPARATION_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(tables_root):
    con = duckdb.connect()
    folder = os.path.join(tables_root, "sf0.01")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(folder, f)}'")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_equals_sql(spark, sf001, duck, job, sql):
    df = job(spark, sf001)
    got = sorted((_norm(tuple(r)) for r in df.collect()), key=repr)
    res = duck.execute(sql)
    want = sorted((_norm(tuple(r)) for r in res.fetchall()), key=repr)
    assert [d[0] for d in res.description] == df.columns
    assert got == want
