"""New row ids are dense, distinct and follow the given order."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.operators.ids import assign_ids


def test_ids_are_dense_and_ordered(spark):
    rows = spark.range(0, 200_000, 1, 7).select(F.xxhash64("id").alias("k"), "id").withColumnRenamed("id", "tag")
    got = assign_ids(rows, ["k", "tag"], 10).toPandas().sort_values(["k", "tag"])
    assert got["id"].tolist() == list(range(11, 200_011))


def test_no_rows_give_no_ids(spark):
    assert assign_ids(spark.range(0).withColumnRenamed("id", "k"), ["k"], 0).count() == 0
