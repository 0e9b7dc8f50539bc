"""Redelivered copies of lines are left out without moving the text."""

from __future__ import annotations

from pyspark.sql import functions as F
from tessera.sources.corpus import lines_once


def _lines(spark, copied: list[int]):
    ids = spark.range(0, 40, 1, 4).select(F.col("id").alias("line_id"))
    lines = ids.select("line_id", F.lit("a.txt").alias("doc"), F.concat(F.lit("tea for two tea w"), "line_id").alias("line"))
    return lines.unionByName(lines.filter(F.col("line_id").isin(copied)))


def test_lines_without_copies_stay_where_they_are_read(spark):
    lines = _lines(spark, [3, 17]).withColumn("read_by", F.spark_partition_id())
    once = lines_once(lines).withColumn("held_by", F.spark_partition_id()).collect()
    assert sorted(r.line_id for r in once) == list(range(40))
    assert all(r.read_by == r.held_by for r in once if r.line_id not in (3, 17))


def test_null_ids_are_copies_of_each_other(spark):
    lines = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b")], "line_id long, line string")
    assert sorted(r.line for r in lines_once(lines).collect()) == ["a", "b"]
