"""Vector parsing, validation, arithmetic and four-decimal text."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import vectors as vx
from tessera.operators import vectors as vo
from tessera.plans import vector_jobs
from tessera.sources import vectors as vs
from tessera.sources.corpus import read_table


def _parse(spark, lines, dim=2):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    return {r.line_id: r for r in vs.parse_vector_lines(df, dim).collect()}


def test_parse_valid_lines(spark):
    got = _parse(spark, ["1 2", "1 2 junk", "1.0000 2.0000 ", "1e3 -2.5d", "NaN Infinity", "0x1.8p1 .5"])
    vals = [got[i].v for i in range(6)]
    assert vals[0] == vals[1] == vals[2] == [1.0, 2.0]
    assert vals[3] == [1000.0, -2.5]
    assert math.isnan(vals[4][0]) and vals[4][1] == math.inf
    assert vals[5] == [3.0, 0.5]


def test_parse_rejects_with_first_failing_field(spark):
    lines = ["", "1", "1 ", " 1 2", "1  2", "1\t2", "1,2", "inf 1", "1 O", "   "]
    got = _parse(spark, lines)
    assert [(got[i].field, got[i].reason) for i in range(len(lines))] == [
        (1, "bad_number"),
        (2, "missing_field"),
        (2, "missing_field"),
        (1, "bad_number"),
        (2, "bad_number"),
        (1, "bad_number"),
        (1, "bad_number"),
        (1, "bad_number"),
        (2, "bad_number"),
        (1, "missing_field"),
    ]
    assert all(got[i].v is None for i in range(len(lines)))


def test_point_reasons_in_order(spark):
    rows = [(1, None), (2, [1.0]), (3, [1.0, None, 3.0]), (4, [1.0, float("nan")]), (5, [1.0, 2.0, 3.0]), (6, [1.0, 2.0]), (7, [])]
    df = spark.createDataFrame(rows, "point_id long, coords array<double>")
    got = {r.point_id: r.reason for r in df.select("point_id", vs.point_reason("coords", 2).alias("reason")).collect()}
    assert got == {1: "null_vector", 2: "short_vector", 3: "null_element", 4: "non_finite", 5: "long_vector", 6: None, 7: "short_vector"}


def test_usable_points_deduplicate_and_truncate(spark):
    rows = [(1, "a", [1.0, 2.0, 3.0]), (1, "a", [1.0, 2.0, 3.0]), (2, None, [float("inf"), 0.0]), (3, "a", [1.0])]
    df = spark.createDataFrame(rows, "point_id long, dataset string, coords array<double>")
    assert sorted((r.point_id, r.v) for r in vs.usable_points(df, 2, finite=True).collect()) == [(1, [1.0, 2.0])]
    assert sorted(r.point_id for r in vs.usable_points(df, 2, finite=False).collect()) == [1, 2]


def test_arithmetic(spark):
    df = spark.createDataFrame([([0.0, 0.0], [3.0, 4.0])], "a array<double>, b array<double>")
    r = df.select(
        vx.fill(1.5, 3).alias("fill"),
        vx.squared_distance("a", "b", 2).alias("d"),
        vx.add("b", F.array(F.lit(1.0), F.lit(2.0)), 2).alias("sum"),
        vx.scale(F.array(F.lit(4.0), F.lit(6.0)), 0.5, 2).alias("half"),
        vx.truncate(F.array(F.lit(1.0), F.lit(2.0), F.lit(3.0)), 2).alias("cut"),
    ).first()
    assert r.fill == [1.5, 1.5, 1.5] and r.d == 25.0 and r.sum == [4.0, 6.0] and r.half == [2.0, 3.0] and r.cut == [1.0, 2.0]


def test_group_sums_and_means_keep_null_group(spark):
    rows = [("g", [1.0, 2.0]), ("g", [3.0, 4.0]), ("g", [5.0, 6.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "k string, v array<double>")
    sums = {r.k: (r.n, r.s) for r in vo.group_sums(df, ["k"], "v", 2).collect()}
    assert sums == {"g": (3, [9.0, 12.0]), None: (1, [1.0, 1.0])}
    means = {r.k: r.center for r in vo.group_means(df, ["k"], "v", 2).collect()}
    assert means["g"] == [9.0 * (1.0 / 3), 12.0 * (1.0 / 3)]
    spread = {r.k: r.n for r in vo.group_spread(df, ["k"], "v", 2).collect()}
    assert spread == {"g": 3, None: 1}


def test_width_must_be_positive():
    with pytest.raises(ValueError):
        vx.fill(1.0, 0)


def test_four_decimal_format(spark):
    rows = [([1.0, 2.5],), ([0.03125, 0.00015],), ([-0.00001, 1234567.5],), ([float("nan"), float("inf")],)]
    df = spark.createDataFrame(rows, "v array<double>")
    got = [r[0] for r in df.select(vx.format_four_decimals("v", 2)).collect()]
    assert got == ["1.0000 2.5000 ", "0.0313 0.0002 ", "-0.0000 1234567.5000 ", "NaN Infinity "]


def test_text_round_trip_keeps_four_decimals(spark, sf0001, scratch):
    import os

    from tessera.plans import vector_jobs

    rows = vector_jobs.vector_export_roundtrip(spark, sf0001, output=os.path.join(scratch, "rt")).collect()
    assert rows
    for r in rows:
        if math.isfinite(r.x):
            assert r.y is not None and abs(r.x - r.y) <= 0.00005 + 1e-12
        else:
            assert (math.isnan(r.x) and math.isnan(r.y)) or r.x == r.y


def test_vector_export_refuses_an_existing_folder(spark, sf0001, scratch):
    import os

    from tessera.plans import vector_jobs

    out = os.path.join(scratch, "vec")
    vector_jobs.write_vectors(spark, sf0001, output=out)
    with pytest.raises(Exception):
        vector_jobs.write_vectors(spark, sf0001, output=out)


def test_fields_ending_in_a_line_terminator_are_rejected(spark):
    lines = spark.createDataFrame([("1 2\r",), ("1 2\u0085",), ("1 2\u2028",), ("1 2 ",)], "line string")
    reasons = [r.reason for r in vs.parse_vector_lines(lines, 2).collect()]
    assert reasons == ["bad_number"] * 3 + [None]


def test_drift_from_all_earlier_days(spark, sf0001):
    sums = [("a", 1, 2, [2.0, 0.0]), ("a", 2, 1, [4.0, 4.0]), ("a", 3, 1, [2.0, 0.0]), (None, 1, 1, [5.0, 5.0])]
    rows = spark.createDataFrame(sums, "dataset string, day int, n long, s array<double>")
    got = {(r.dataset, r.day): (r.n_total, r.total, r["shift"]) for r in vo.running_drift(rows, ["dataset"], "day", 2).collect()}
    assert got[("a", 1)] == (2, [2.0, 0.0], None) and got[(None, 1)] == (1, [5.0, 5.0], None)
    assert got[("a", 2)] == (3, [6.0, 4.0], 25.0)
    assert got[("a", 3)][:2] == (4, [8.0, 4.0]) and math.isclose(got[("a", 3)][2], 16 / 9)
    last = {}
    for r in sorted(vector_jobs.dataset_drift(spark, sf0001).collect(), key=lambda r: r.day):
        last[r.dataset] = r.n_total
    assert sum(last.values()) == vs.usable_points(read_table(spark, sf0001, "points"), 8, finite=True).count()


def test_principal_axes_equal_numpy(spark, sf001):
    points = vs.usable_points(spark.read.parquet(f"{sf001}/points.parquet"), 8, finite=True).select("dataset", "v").collect()
    groups = {}
    for r in points:
        groups.setdefault(r.dataset, []).append(r.v)
    got = {}
    for r in vector_jobs.principal_axes(spark, sf001).collect():
        got.setdefault(r.dataset, {})[r.axis] = r
    assert set(got) == set(groups) and None in groups
    for dataset, vectors in groups.items():
        matrix = np.cov(np.array(vectors).T, bias=True)
        axes = [got[dataset][i] for i in range(1, 9)]
        directions = np.array([a.direction for a in axes])
        variances = np.array([a.variance for a in axes])
        top = max(variances[0], 1)
        assert np.allclose(variances, np.linalg.eigvalsh(matrix)[::-1], atol=1e-6 * top)
        assert np.allclose(matrix @ directions.T, directions.T * variances, atol=1e-6 * top)
        assert np.allclose(directions @ directions.T, np.eye(8))
        assert np.isclose(sum(a.share for a in axes), 1)


def test_axes_of_equal_and_large_vectors(spark):
    rows = [("one", [1e8, 2.0]), ("same", [0.1, 0.2]), ("same", [0.1, 0.2]), ("far", [1e8, 0.0]), ("far", [1e8 + 2, 0.0])]
    got = vo.principal_axes(spark.createDataFrame(rows, "k string, v array<double>"), ["k"], "v", 2).collect()
    assert {(r.k, r.axis): (r.variance, r.share) for r in got if r.k != "far"} == {
        (k, a): (0.0, None) for k in ("one", "same") for a in (1, 2)
    }
