"""Dense row numbers in a given order, over all rows or within groups, without a task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.workspace import materialize


def assign_ids(df: DataFrame, order_cols: list[str | Column], start: int, name: str = "id") -> DataFrame:
    """Add ``name`` = ``start`` + 1, 2, ... following ``order_cols``.

    Rows are range-partitioned and sorted on ``order_cols``; each task numbers its
    rows locally, and per-task offsets come from a table with one row per task
    (bounded by the partition count, so broadcasting it is safe).  Range boundaries are
    sampled anew each time they are computed, so the locally numbered rows are stored
    once and both the counts and the result are read from that copy.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
    numbered = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    local = materialize(numbered, df.sparkSession, "numbered-rows")
    counts = local.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return local.join(F.broadcast(offsets), "_part").select(
        *df.columns,
        (F.lit(start) + F.col("_offset") + F.col("_local") + 1).cast("bigint").alias(name),
    )


def positions(df: DataFrame, by: list[str], order_cols: list[str | Column]) -> DataFrame:
    """Add ``position`` = 1, 2, ... within each ``by`` (not null) following ``order_cols``.

    All rows are numbered together and each group's first number is taken off again, so a
    group of any size is spread over the tasks.
    """
    placed = assign_ids(df, [*by, *order_cols], 0, "_place")
    first = placed.groupBy(*by).agg(F.min("_place").alias("_first"))
    return placed.join(first, by).select(*df.columns, (F.col("_place") - F.col("_first") + 1).cast("int").alias("position"))
