"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.workspace import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Each round hangs every node below the smallest neighbour of its own neighbour, then
    below the smallest of those, until nothing moves; long chains shorten by a constant
    factor each round.  Nulls and links of a node with itself are left out, and no links
    give no rows.  Every round is written, so a lost executor repeats one round at most.
    """
    edges = links.where("a is not null and b is not null").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = materialize(edges.where("high <> low").distinct(), spark, "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        before = state
        lowest = edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("up"))
        large = edges.join(lowest, "low", "left").select("high", F.coalesce("up", "low").alias("low"))
        lowest = large.groupBy("high").agg(F.min("low").alias("up"))
        small = large.join(lowest, "high").select(
            F.explode(F.array(F.struct("high", F.col("up").alias("low")), F.struct(F.col("low").alias("high"), F.col("up").alias("low")))).alias("e")
        )
        edges = materialize(small.select("e.high", "e.low").where("high <> low").distinct(), spark, "links")
