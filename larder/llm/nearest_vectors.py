"""Exact search for the vectors of highest inner product, over a pivot-distance index.

Every vector gets one more component that brings all of them to the same length, and queries
get a zero there.  The highest inner product is then the smallest distance, for which the
triangle inequality holds.

The index keys each vector by its nearest pivot and the distance to it, and cuts the sorted
keys into rings of bounded size.  A query first searches the ring it lies in.  From there it
expands to the other rings, and stops where the distance between query, pivot and ring shows
that no vector inside can beat the scores already found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.integer_vectors import EXACT, NONE, best, extent, integer_vectors, matrix
from larder.llm.words import table_path
from larder.workspace import materialize, task_count

#: Number of pivots, taken from the table by a hash of the vector.
PIVOTS = 48
#: Vectors in a ring at most, and the expected number of queries that meet it in one task.
RING_ROWS = 8_192
QUERY_ROWS = 4_096
#: Queries scored at a time.
SLICE = 256

RING = "ring long, pivot int, low double, high double, ids array<long>, codes array<long>"
FOUND = "query_id long, vec_id long, score long"


class Pivots:
    """Distances between vectors of equalised length and a few of them."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.longest = longest
        self.vectors, self.extra = vectors.astype(np.float64), self.equaliser(vectors)

    def equaliser(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest - (vectors.astype(np.float64) ** 2).sum(axis=1), 0.0))

    def distances(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        values = vectors.astype(np.float64)
        product = values @ self.vectors.T
        squares = np.full(len(values), self.longest)
        if queries:
            squares = (values**2).sum(axis=1)
        else:
            product += self.equaliser(vectors)[:, None] * self.extra
        return np.sqrt(np.maximum(squares[:, None] + self.longest - 2 * product, 0.0))


def build_rings(spark: SparkSession, rows: DataFrame, pivots: Pivots, width: int) -> DataFrame:
    """The index: one row for each ring, with the packed vectors in it."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = pivots.distances(matrix(batch[1], width))
            near = away.argmin(axis=1)
            keys = [pa.array(near, pa.int32()), pa.array(away[np.arange(len(near)), near])]
            yield pa.RecordBatch.from_arrays([*keys, batch[0], batch[1]], ["pivot", "distance", "vec_id", "codes"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ring, held = TaskContext.get().partitionId() << 32, []

        def packed() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            away = rows["distance"].to_numpy()
            values = [[ring], [rows["pivot"][0].as_py()], [away[0]], [away[-1]], [rows["vec_id"].to_numpy()], [matrix(rows["codes"], width).ravel()]]
            kinds = [pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], ["ring", "pivot", "low", "high", "ids", "codes"])

        for batch in batches:
            while batch.num_rows:
                # The run of rows with the held pivot, as far as the ring has room.
                pivot = held[0]["pivot"][0].as_py() if held else batch["pivot"][0].as_py()
                same = int(np.searchsorted(batch["pivot"].to_numpy(), pivot, "right"))
                take = min(same, RING_ROWS - sum(h.num_rows for h in held))
                if take:
                    held.append(batch.slice(0, take))
                batch = batch.slice(take)
                if batch.num_rows:
                    yield packed()
                    ring, held = ring + 1, []
        if held:
            yield packed()

    order = ["pivot", "distance", "vec_id"]
    keyed = rows.select("vec_id", "codes").mapInArrow(key, "pivot int, distance double, vec_id long, codes array<long>")
    keyed = keyed.repartitionByRange(task_count(spark), *order).sortWithinPartitions(*order)
    return materialize(keyed.mapInArrow(cut, RING), spark, "rings")


def highest_products(spark: SparkSession, rows: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` rows of highest score for every query.

    ``rows`` holds vec_id and embedding; ``is_query`` selects the queries among them by
    vec_id.  Rows of another vec_id are a query's candidates, all if fewer than ``count``;
    ties go to the smaller vec_id.  Scores are inner products of the integer vectors.

    Rows without a vector or with a null or non-finite component take no part; rows repeated
    whole count once; vectors of unequal length are compared as if the shorter one went on
    with zeros.  Scores must stay below 2^53 in size.
    """
    rows = materialize(integer_vectors(rows), spark, "integer-vectors")
    width, peak = extent(rows)
    if width * peak * peak >= EXACT:
        raise ValueError("components are too large for exact scores")
    square = F.aggregate("codes", F.lit(0).cast("long"), lambda total, x: total + x * x)
    longest = float(rows.agg(F.max(square)).first()[0] or 0)
    chosen = rows.orderBy(F.xxhash64("codes"), "vec_id").limit(PIVOTS).select("codes").toArrow()
    if not len(chosen):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = Pivots(matrix(chosen["codes"], width), longest)
    rings = build_rings(spark, rows, pivots, width)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch[1], width)
            away = pa.array(list(pivots.distances(vectors, queries=True)), pa.list_(pa.float64()))
            size = pa.array((vectors**2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], size, away], ["query_id", "codes", "size", "away"])

    queries = rows.where(is_query).select("vec_id", "codes")
    queries = queries.mapInArrow(place, "query_id long, codes array<long>, size long, away array<double>")
    queries = materialize(queries, spark, "queries")
    n_parts = max(queries.agg(F.ceil(F.count("*") / QUERY_ROWS)).first()[0], 1)

    # Distance from a query to the nearest point that a ring may hold, and the score there.
    apart = F.greatest(F.col("away") - F.col("high"), F.col("low") - F.col("away"), F.lit(0.0))
    reach = (F.col("size") + longest - apart * apart) / 2 + 1e-6 * (longest + 1)
    by_pivot = queries.select("query_id", "size", F.posexplode("away").alias("pivot", "away"))
    bounds = rings.select(F.col("ring").alias("ring"), "pivot", "low", "high")
    reachable = by_pivot.join(bounds, "pivot").select("query_id", "ring", reach.alias("reach"), "away")
    first = reachable.groupBy("query_id").agg(F.max_by("ring", F.struct("reach", -F.col("away"), "ring")).alias("ring"))

    def score(packed: pa.Table, visitors: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), np.int64)]
        if len(packed):
            ids = packed["ids"].combine_chunks().flatten().to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, vectors = ids[order], matrix(packed["codes"], width * len(ids)).reshape(-1, width)[order].T.astype(np.float64)
            for start in range(0, len(visitors), SLICE):
                part = visitors.slice(start, SLICE)
                mine = part["query_id"].to_numpy()
                scores = (matrix(part["codes"], width).astype(np.float64) @ vectors).astype(np.int64)
                scores[(mine[:, None] == ids) | (scores < part["least"].to_numpy()[:, None])] = NONE
                row, column = best(scores, count)
                found.append(np.stack([mine[row], ids[column], scores[row, column]]))
        return pa.table(list(np.concatenate(found, axis=1)), names=["query_id", "vec_id", "score"])

    def search(visits: DataFrame) -> DataFrame:
        """The best rows of every (query_id, ring, least) in ``visits``, none below ``least``."""
        visitors = visits.join(queries.select("query_id", "codes"), "query_id")
        visitors = visitors.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(n_parts)).cast("int"))
        copies = rings.select("ring", "ids", "codes", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part"))
        return copies.groupBy("ring", "part").cogroup(visitors.groupBy("ring", "part")).applyInArrow(score, FOUND)

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    near = materialize(search(first.withColumn("least", F.lit(NONE))), spark, "first-scores")
    least = near.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    least = least.select("query_id", F.when(F.col("n") >= count, F.col("least")).alias("least"))
    rest = reachable.join(first.withColumnRenamed("ring", "seen"), "query_id").where("ring <> seen").join(least, "query_id", "left")
    rest = rest.where(F.col("least").isNull() | (F.col("reach") >= F.col("least")))
    far = search(rest.select("query_id", "ring", F.coalesce("least", F.lit(NONE)).alias("least")))
    return (
        near.unionByName(far).withColumn("rank", rank).where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def most_similar(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-scoring vectors of every fiftieth one: query_id, rank, vec_id, score."""
    rows = spark.read.parquet(table_path(root, "embeddings"))
    return highest_products(spark, rows, F.col("vec_id") % 50 == 0)
