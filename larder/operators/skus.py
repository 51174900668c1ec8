"""Which product an unknown SKU was meant to name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.workspace import materialize

#: Characters to insert, delete or replace between an unknown SKU and a suggested one, at most.
MOST_EDITS = 2
#: Two texts within that many edits have endings of this length that become equal when at
#: most as many characters are removed from each, so longer texts need no more keys.
ENDING = 24


def comparable(sku: Column) -> Column:
    """A SKU without outer spaces, A-Z in lower case."""
    return F.translate(F.trim(sku), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shortened(text: Column, removed: int) -> Column:
    """Hashes of the ending of ``text`` with up to ``removed`` characters taken out."""
    # Each text carries the place from which on characters may still go, so none is made twice.
    level = F.array(F.struct(F.right(text, F.lit(ENDING)).alias("text"), F.lit(1).alias("place")))
    every = [level]
    for _ in range(removed):
        def without_one(t: Column) -> Column:
            size = F.length(t["text"])
            places = F.when(t["place"] <= size, F.sequence(t["place"], size)).otherwise(F.array().cast("array<int>"))
            return F.transform(places, lambda p: F.struct(
                F.concat(F.substring(t["text"], F.lit(1), p - 1), F.substring(t["text"], p + 1, size)).alias("text"), p.alias("place")
            ))
        level = F.flatten(F.transform(level, without_one))
        every.append(level)
    return F.array_distinct(F.transform(F.concat(*every), lambda t: F.xxhash64(t["text"])))


def suggest_skus(rows: DataFrame, products: DataFrame) -> DataFrame:
    """The closest products of the tenant for every SKU in ``rows`` that none of them has.

    ``rows`` holds organization_id and sku once for each affected row.  SKUs are matched by
    equal shortened forms instead of comparing all pairs: first equal ones, then, for what is left,
    those one edit away, then two.  Only an only candidate is suggested.
    """
    by = ["organization_id", "sku"]
    named = products.where("sku is not null").select(*by, "id")
    counted = rows.where("sku is not null").groupBy(*by).agg(F.count("*").alias("affected_rows"))
    unknown = materialize(counted.join(named, by, "left_anti"), rows.sparkSession, "unknown-skus")
    wanted = unknown.select(*by, comparable(F.col("sku")).alias("text"))
    known = named.select("organization_id", "id", comparable(F.col("sku")).alias("known"))
    found = None
    for edits in range(MOST_EDITS + 1):
        keys = wanted.withColumn("key", F.explode(shortened(F.col("text"), edits)))
        pairs = keys.join(known.withColumn("key", F.explode(shortened(F.col("known"), edits))), ["organization_id", "key"])
        near = pairs.where(F.levenshtein("text", "known", edits) >= 0).select(*by, "id").distinct()
        closest = near.groupBy(*by).agg(F.count("*").alias("candidates"), F.min("id").alias("least"))
        closest = materialize(closest.withColumn("distance", F.lit(edits)), rows.sparkSession, "suggested-skus")
        found = closest if found is None else found.unionByName(closest)
        wanted = wanted.join(closest, by, "left_anti")
    return unknown.join(found, by, "left").select(
        *by, "affected_rows", F.coalesce("candidates", F.lit(0)).alias("candidates"), "distance",
        F.when(F.col("candidates") == 1, F.col("least")).alias("product_id"),
    )
