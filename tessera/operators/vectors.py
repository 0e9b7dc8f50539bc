"""Table operators on fixed-width vectors: unpack, sum, mean, shift, spread and distances.

Aggregations are unrolled per coordinate (``sum(v[0])``, ``sum(v[1])``, ...) so they run as
one partially aggregated, code-generated hash aggregate: each task ships one row per group
whatever the group's size. Groups compare keys exactly and keep null keys as a group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tessera.functions import vectors as vx
from tessera.runtime import broadcast_if_small


def unpack(df: DataFrame, id_col: str, v: str, dim: int) -> DataFrame:
    """One row per vector and position: (id, pos, x), pos from 0."""
    return df.select(id_col, F.posexplode(vx.truncate(v, dim)).alias("pos", "x"))


def group_sums(df: DataFrame, keys: Sequence[str], v: str, dim: int) -> DataFrame:
    """Per group: ``n`` and ``s`` (the element-wise sum as ``array<double>``)."""
    sums = [F.sum(x).alias(f"_s{i}") for i, x in enumerate(vx.elements(v, dim))]
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *sums)
    return agg.select(*keys, "n", F.array(*[F.col(f"_s{i}") for i in range(dim)]).alias("s"))


def mean_of_sums(n: str | Column, s: str | Column, dim: int) -> Column:
    """Mean vector as each coordinate sum times 1/n (the form every caller uses)."""
    n = F.col(n) if isinstance(n, str) else n
    return vx.scale(s, F.lit(1.0) / n, dim)


def group_means(df: DataFrame, keys: Sequence[str], v: str, dim: int) -> DataFrame:
    """Per group: ``n`` and ``center`` (sum times 1/n)."""
    sums = group_sums(df, keys, v, dim)
    return sums.select(*keys, "n", mean_of_sums("n", "s", dim).alias("center"))


def sums_by_position(sums: DataFrame, keys: Sequence[str], dim: int) -> DataFrame:
    """Group sums as one row per group and position: (keys, pos, n, s)."""
    return sums.select(*keys, F.posexplode("s").alias("pos", "s"), "n").select(*keys, "pos", "n", "s")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys`` treating null as equal to null; ``right`` is size-checked for broadcast."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(broadcast_if_small(renamed), cond)
    return joined.drop(*[f"_r_{k}" for k in keys])


def center_by_group(df: DataFrame, keys: Sequence[str], id_col: str, v: str, dim: int) -> DataFrame:
    """Each vector minus its group's mean, one row per vector and position: (id, pos, x)."""
    means = group_means(df, keys, v, dim).select(*keys, F.col("center").alias("_mean"))
    shifted = _null_safe_join(df, means, keys).select(id_col, vx.subtract(v, "_mean", dim).alias("_d"))
    return shifted.select(id_col, F.posexplode("_d").alias("pos", "x"))


def group_spread(df: DataFrame, keys: Sequence[str], v: str, dim: int) -> DataFrame:
    """Per group: n, mean and largest squared distance of its vectors to the group mean."""
    means = group_means(df, keys, v, dim).select(*keys, F.col("center").alias("_mean"))
    d = _null_safe_join(df, means, keys).withColumn("_d2", vx.squared_distance(v, "_mean", dim))
    return d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_d2").alias("mean_dist2"), F.max("_d2").alias("max_dist2")
    )


def principal_axes(df: DataFrame, keys: Sequence[str], v: str, dim: int) -> DataFrame:
    """Main directions of each group's vectors: (keys, axis, variance, share, direction).

    Spark computes each group's covariances in one partially aggregated pass; what reaches Python
    is one small matrix a group. Variances that are only rounding, below 1e-10 of the mean squared
    length, are given as 0.
    """
    x = vx.elements(v, dim)
    pairs = [(i, j) for i in range(dim) for j in range(i, dim)]
    length2 = F.avg(sum((c * c for c in x[1:]), x[0] * x[0]))
    covariances = df.groupBy(*keys).agg(length2.alias("_length2"), *[F.covar_pop(x[i], x[j]).alias(f"_{i}_{j}") for i, j in pairs])
    matrices = covariances.select(F.struct(*keys).alias("_key"), "_length2", F.array(*[f"_{i}_{j}" for i, j in pairs]).alias("_m"))
    upper = np.triu_indices(dim)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            full = np.zeros((n, dim, dim))
            full[:, upper[0], upper[1]] = np.array(batch.column(2).to_pylist(), float).reshape(n, -1)
            values, vectors = np.linalg.eigh(full, UPLO="U")
            values, vectors = values[:, ::-1], vectors[:, :, ::-1]
            floor = 1e-10 * batch.column(1).to_numpy()[:, None]
            values = np.where(values < floor, 0, values)
            axes = [
                [{"variance": float(a), "direction": d} for a, d in zip(own, directions.T.tolist())]
                for own, directions in zip(values, vectors)
            ]
            kind = pa.list_(pa.struct([("variance", pa.float64()), ("direction", pa.list_(pa.float64()))]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(axes, kind)], ["_key", "axes"])

    axis = StructType().add("variance", DoubleType()).add("direction", ArrayType(DoubleType()))
    schema = StructType([matrices.schema["_key"]]).add("axes", ArrayType(axis))
    solved = matrices.mapInArrow(solve, schema)
    total = F.aggregate("axes", F.lit(0.0), lambda t, a: t + a["variance"])
    rows = solved.select("_key.*", total.alias("_total"), F.posexplode("axes").alias("_i", "_axis"))
    return rows.select(
        *keys,
        (F.col("_i") + 1).cast("int").alias("axis"),
        "_axis.variance",
        F.when(F.col("_total") > 0, F.col("_axis.variance") / F.col("_total")).alias("share"),
        "_axis.direction",
    )


def running_drift(sums: DataFrame, keys: Sequence[str], order: str, dim: int) -> DataFrame:
    """Running totals of each group's sums ``(keys, order, n, s)``, and how far each one lies off.

    Adds ``n_total`` and ``total``, the count and vector sum up to and including the row, and
    ``shift``, the squared distance from the row's mean to the mean of all earlier rows of its
    group (null on the first).
    """
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.withColumn("_n", F.sum("n").over(earlier)).withColumn(
        "_s", F.array(*[F.coalesce(F.sum(x).over(earlier), F.lit(0.0)) for x in vx.elements("s", dim)])
    )
    return before.select(
        *keys,
        order,
        "n",
        (F.coalesce("_n", F.lit(0)) + F.col("n")).alias("n_total"),
        vx.add("_s", "s", dim).alias("total"),
        vx.squared_distance(mean_of_sums("n", "s", dim), mean_of_sums("_n", "_s", dim), dim).alias("shift"),
    )
