"""Vector text files: one vector per line, four decimals per coordinate, single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_vector_text(lines: DataFrame, output: str) -> None:
    """Write a one-column DataFrame of lines as plain text; an existing folder is an error."""
    lines.write.text(output)


def read_vector_text(spark: SparkSession, path: str) -> DataFrame:
    """Read vector text back as ``line`` rows."""
    return spark.read.text(path).withColumnRenamed("value", "line")
