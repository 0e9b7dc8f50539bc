"""Vector inputs: point tables with an array column, and vectors as lines of text.

A point table has one row per captured vector (``point_id``, ``dataset``, ``coords``);
redeliveries are exact copies with the same ``point_id``. Vector text has one vector per line,
coordinates separated by single spaces, of which the first ``dim`` fields are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import vectors as vx

# A Java double literal as Double.parseDouble reads it, without surrounding blanks: optional
# sign, then NaN, Infinity, a decimal with optional point, fraction and exponent, or a hex
# float with a binary exponent; decimals and hex floats may end in f, F, d or D.
JAVA_DOUBLE_PATTERN = (
    r"^[+-]?(NaN|Infinity|"
    r"(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)\z"
)

# Reasons a point cannot be used as is, in the order they are checked.
POINT_REASONS = ("null_vector", "short_vector", "null_element", "non_finite", "long_vector")


def distinct_points(points: DataFrame) -> DataFrame:
    """One row per ``point_id``; copies are identical, so any row of an id serves."""
    return points.dropDuplicates(["point_id"])


def point_reason(coords: str, dim: int) -> F.Column:
    """The first reason that applies to a vector, or null when it can be used unchanged."""
    c = F.col(coords)
    return (
        F.when(c.isNull(), F.lit("null_vector"))
        .when(F.size(c) < dim, F.lit("short_vector"))
        .when(~vx.no_null_elements(c, dim), F.lit("null_element"))
        .when(~vx.all_finite(c, dim), F.lit("non_finite"))
        .when(F.size(c) > dim, F.lit("long_vector"))
    )


def usable_points(points: DataFrame, dim: int, *, finite: bool, coords: str = "coords") -> DataFrame:
    """Distinct points whose first ``dim`` coordinates exist and are non-null (and finite
    when ``finite``), with ``v`` the first ``dim`` coordinates as doubles. Other columns pass.
    """
    keep = [c for c in points.columns if c != coords]
    return (
        distinct_points(points)
        .filter(vx.is_usable(coords, dim, finite=finite))
        .select(*keep, vx.truncate(coords, dim).alias("v"))
    )


def vector_fields(line: str = "line") -> F.Column:
    """Fields of a vector line split at every single space, trailing empty fields dropped.

    This is Java's ``String.split(" ")``: a leading or doubled space gives an empty field, an
    empty line is one empty field, and a line of only spaces has no fields.
    """
    c = F.col(line)
    trimmed = F.regexp_replace(c, r" +\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def parse_vector_lines(lines: DataFrame, dim: int, line: str = "line") -> DataFrame:
    """Adds ``v`` (first ``dim`` fields as doubles), ``field`` and ``reason`` to each line.

    ``field`` is the 1-based number of the first field that is missing or not a Java double
    literal, and ``reason`` is 'missing_field' or 'bad_number'; both are null and ``v`` is set
    for a valid line. Fields past ``dim`` are never looked at.
    """
    vx.check_dim(dim)
    fields = F.col("_fields")
    n = F.size(fields)
    field, reason = F.lit(None).cast("int"), F.lit(None).cast("string")
    for i in reversed(range(dim)):
        f = F.get(fields, i)
        missing = n <= i
        bad = ~F.coalesce(f.rlike(JAVA_DOUBLE_PATTERN), F.lit(False))
        field = F.when(missing | bad, F.lit(i + 1)).otherwise(field)
        reason = F.when(missing, F.lit("missing_field")).when(bad, F.lit("bad_number")).otherwise(reason)
    values = F.array(*[F.get(fields, i).try_cast("double") for i in range(dim)])
    return (
        lines.withColumn("_fields", vector_fields(line))
        .withColumn("field", field)
        .withColumn("reason", reason)
        .withColumn("v", F.when(F.col("field").isNull(), values))
        .drop("_fields")
    )
