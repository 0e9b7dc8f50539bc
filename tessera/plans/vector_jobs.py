"""Vector jobs over a folder of tables (``points``, ``vector_lines``, ``embeddings``).

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Points are identified by
``point_id`` (redeliveries count once); "usable" means a non-null array with at least ``dim``
elements and no null among the first ``dim``; clustering also needs them finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import vectors as vx
from tessera.operators import vectors as vo
from tessera.operators.neighbours import near_neighbours
from tessera.operators.corpus_stats import utc_day
from tessera.runtime import new_work_dir
from tessera.sinks.vector_text import read_vector_text, write_vector_text
from tessera.sources import vectors as vs
from tessera.sources.corpus import read_table

DIM = 8


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "points")


def read_vectors(spark: SparkSession, tables_dir: str, dim: int = DIM, quarantine: str | None = None) -> DataFrame:
    """Valid vector text lines as (line_id, v); invalid ones go to a quarantine folder."""
    parsed = vs.parse_vector_lines(read_table(spark, tables_dir, "vector_lines"), dim)
    quarantine = quarantine or new_work_dir(spark, "vector-line-quarantine")
    parsed.filter(F.col("field").isNotNull()).select("line_id", "source_file", "line", "field", "reason").write.parquet(
        quarantine
    )
    return parsed.filter(F.col("field").isNull()).select("line_id", "v")


def vector_line_rejects(spark: SparkSession, tables_dir: str, dim: int = DIM) -> DataFrame:
    parsed = vs.parse_vector_lines(read_table(spark, tables_dir, "vector_lines"), dim)
    return parsed.filter(F.col("field").isNotNull()).select("line_id", "field", "reason")


def vector_validation(spark: SparkSession, tables_dir: str, dim: int = DIM) -> DataFrame:
    pts = vs.distinct_points(_points(spark, tables_dir))
    return (
        pts.select("point_id", vs.point_reason("coords", dim).alias("reason"), F.size("coords").alias("n_elements"))
        .filter(F.col("reason").isNotNull())
        .select(
            "point_id",
            "reason",
            F.when(F.col("reason") == "null_vector", F.lit(None)).otherwise(F.col("n_elements")).cast("int").alias("n_elements"),
        )
    )


def vector_columns(spark: SparkSession, tables_dir: str, dim: int = DIM, quarantine: str | None = None) -> DataFrame:
    """Usable points unpacked to (point_id, pos, x); unusable ones quarantined with a reason."""
    pts = vs.distinct_points(_points(spark, tables_dir))
    reason = vs.point_reason("coords", dim)
    quarantine = quarantine or new_work_dir(spark, "point-quarantine")
    pts.select("point_id", reason.alias("reason")).filter(
        F.col("reason").isin("null_vector", "short_vector", "null_element")
    ).write.parquet(quarantine)
    usable = vs.usable_points(_points(spark, tables_dir), dim, finite=False)
    return vo.unpack(usable, "point_id", "v", dim)


def distance_to_constant_vector(spark: SparkSession, tables_dir: str, c: float = 1.5, dim: int = DIM) -> DataFrame:
    usable = vs.usable_points(_points(spark, tables_dir), dim, finite=False)
    return usable.select("point_id", vx.squared_distance("v", vx.fill(c, dim), dim).alias("dist2"))


def scale_vectors(spark: SparkSession, tables_dir: str, factor: float = 0.001, dim: int = DIM) -> DataFrame:
    usable = vs.usable_points(_points(spark, tables_dir), dim, finite=False)
    return usable.select("point_id", vx.scale("v", factor, dim).alias("v"))


def vector_sum(spark: SparkSession, tables_dir: str, dim: int = DIM) -> DataFrame:
    usable = vs.usable_points(_points(spark, tables_dir), dim, finite=False)
    return vo.sums_by_position(vo.group_sums(usable, ["dataset"], "v", dim), ["dataset"], dim)


def centroids(spark: SparkSession, tables_dir: str, dim: int = DIM) -> DataFrame:
    usable = vs.usable_points(_points(spark, tables_dir), dim, finite=True)
    return vo.group_means(usable, ["dataset"], "v", dim)


def center_by_dataset(spark: SparkSession, tables_dir: str, dim: int = DIM) -> DataFrame:
    usable = vs.usable_points(_points(spark, tables_dir), dim, finite=True)
    return vo.center_by_group(usable, ["dataset"], "point_id", "v", dim)


def dataset_spread(spark: SparkSession, tables_dir: str, dim: int = DIM) -> DataFrame:
    usable = vs.usable_points(_points(spark, tables_dir), dim, finite=True)
    return vo.group_spread(usable, ["dataset"], "v", dim)


def embedding_centroids_by_label(spark: SparkSession, tables_dir: str, dim: int = 64) -> DataFrame:
    emb = read_table(spark, tables_dir, "embeddings")
    usable = emb.filter(vx.is_usable("embedding", dim, finite=True)).select(
        "label", vx.truncate("embedding", dim).alias("v")
    )
    return vo.group_means(usable, ["label"], "v", dim)


def write_vectors(spark: SparkSession, tables_dir: str, dim: int = DIM, output: str | None = None) -> DataFrame:
    """Write usable points as four-decimal text, and return (point_id, line)."""
    usable = vs.usable_points(_points(spark, tables_dir), dim, finite=False)
    lines = usable.select("point_id", vx.format_four_decimals("v", dim).alias("line"))
    write_vector_text(lines.select("line"), output or new_work_dir(spark, "vectors-text"))
    return lines


def vector_export_roundtrip(spark: SparkSession, tables_dir: str, dim: int = DIM, output: str | None = None) -> DataFrame:
    """Write usable points as text (the point id as a trailing label field) and read back."""
    usable = vs.usable_points(_points(spark, tables_dir), dim, finite=False)
    labelled = usable.select(
        F.concat(vx.format_four_decimals("v", dim), F.col("point_id").cast("string")).alias("line")
    )
    output = output or new_work_dir(spark, "vectors-roundtrip")
    write_vector_text(labelled, output)
    back = vs.parse_vector_lines(read_vector_text(spark, output), dim)
    back = back.select(
        F.element_at(vs.vector_fields("line"), dim + 1).cast("bigint").alias("point_id"), "v", "field"
    )
    both = usable.select("point_id", F.col("v").alias("x")).join(back.select("point_id", F.col("v").alias("y")), "point_id", "left")
    pairs = both.select("point_id", "y", F.posexplode("x").alias("pos", "x"))
    return pairs.select("point_id", "pos", "x", F.get("y", F.col("pos")).alias("y"))


def dataset_drift(spark: SparkSession, tables_dir: str, dim: int = DIM) -> DataFrame:
    """Per dataset and UTC day of capture: running vector totals, and the day's distance from the past."""
    usable = vs.usable_points(_points(spark, tables_dir), dim, finite=True)
    days = vo.group_sums(usable.withColumn("day", utc_day("captured_at")), ["dataset", "day"], "v", dim)
    return vo.running_drift(days, ["dataset"], "day", dim)


def principal_axes(spark: SparkSession, tables_dir: str, dim: int = DIM) -> DataFrame:
    """The directions in which each dataset's points vary most, and how much each explains."""
    usable = vs.usable_points(_points(spark, tables_dir), dim, finite=True)
    return vo.principal_axes(usable, ["dataset"], "v", dim)


def embedding_neighbours(spark: SparkSession, tables_dir: str, k: int = 10, dim: int = 64) -> DataFrame:
    """``k`` near neighbours of every stored embedding, of which a few may be missed."""
    emb = read_table(spark, tables_dir, "embeddings")
    usable = emb.filter(vx.is_usable("embedding", dim, finite=True))
    return near_neighbours(usable.select("vec_id", vx.truncate("embedding", dim).alias("v")), k, dim)
