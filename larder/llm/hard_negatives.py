"""Hard negatives for contrastive training, mined with packed integer products.

An anchor's positives are the rows of its own label that score highest against it; its hard
negatives are rows of other labels that come close to a positive without passing it.

Scores are exact inner products of integer vectors.  Several candidates share one wide
integer: each component is shifted to be non-negative and put into a bit field of its own,
wide enough for the whole sum.  One multiplication for each component of the anchor then
scores all of them, and the fields are read back from the total.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.integer_vectors import EXACT, NONE, best, extent, integer_vectors, matrix
from larder.workspace import materialize

POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this percentage of the positive, and at most as much as it.
CLOSE_PERCENT = 80
#: Expected numbers of candidates and of anchors that meet in one task.
SHARD_ROWS = 16_384
ANCHOR_ROWS = 4_096
#: Anchors scored at a time.
SLICE = 256

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


class PackedCandidates:
    """Integer vectors with components up to ``peak`` in size, several in each wide integer."""

    def __init__(self, vectors: np.ndarray, peak: int):
        self.count, width = vectors.shape
        self.peak = peak
        # A field holds the largest sum of products of two shifted components.
        self.bits = (width * (2 * peak) ** 2).bit_length()
        self.fields = max(1, (EXACT.bit_length() - 1) // self.bits)
        # Sums beyond the exact range of doubles are left to 64-bit integers, one to a field.
        self.kind = np.float64 if self.bits < EXACT.bit_length() else np.int64
        shifted = np.zeros((-(-self.count // self.fields), self.fields, width), np.int64)
        shifted.reshape(-1, width)[: self.count] = vectors + peak
        places = np.int64(1) << np.arange(self.fields, dtype=np.int64) * np.int64(self.bits if self.fields > 1 else 0)
        self.wide = np.einsum("gfw,f->wg", shifted, places).astype(self.kind)
        self.shift = peak * vectors.sum(axis=1) + width * peak * peak

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products of every anchor with every candidate."""
        totals = ((anchors + self.peak).astype(self.kind) @ self.wide).astype(np.int64)
        if self.fields > 1:
            at = np.arange(self.fields, dtype=np.int64) * self.bits
            totals = (totals[:, :, None] >> at) & np.int64((1 << self.bits) - 1)
        totals = totals.reshape(len(anchors), -1)[:, : self.count]
        return totals - self.shift - self.peak * anchors.sum(axis=1)[:, None]


def meet(anchors: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """Call ``compare`` with every block of ``anchors`` and every shard of ``rows`` once."""
    n_parts = anchors.agg(F.ceil(F.count("*") / ANCHOR_ROWS)).first()[0]
    n_shards = rows.agg(F.ceil(F.count("*") / SHARD_ROWS)).first()[0]

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(1), F.lit(max(n, 1))))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "codes"), F.lit(max(n, 1))).cast("int") + 1

    # Both sides stem from one table; new names keep their columns apart.
    anchors = anchors.select([F.col(c).alias(c) for c in anchors.columns])
    left = anchors.withColumn("part", dealt(n_parts)).withColumn("shard", every(n_shards))
    right = rows.withColumn("shard", dealt(n_shards)).withColumn("part", every(n_parts))
    return left.groupBy("part", "shard").cogroup(right.groupBy("part", "shard")).applyInArrow(compare, FOUND)


def hard_negatives(spark: SparkSession, rows: DataFrame, is_anchor: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` holds vec_id, embedding and label; ``is_anchor`` selects the anchors among them
    by vec_id.  Of every anchor, the ``POSITIVES`` other rows of its label with the highest
    scores are its positives.  For each, the ``NEGATIVES`` rows of other labels that score
    highest, but no higher than the positive and at least ``CLOSE_PERCENT`` percent of it,
    are returned, ranked from 1.  Ties go to the smaller vec_id.

    Rows without a label or vector, or with a null or non-finite component, take no part;
    rows repeated whole count once; vectors of unequal length are compared as if the shorter
    one went on with zeros.  A positive of score below 0 has no negatives.  Scores must fit
    into 64 bits.
    """
    rows = materialize(integer_vectors(rows.where("label is not null"), "label"), spark, "labelled-vectors")
    width, peak = extent(rows)
    anchors = rows.where(is_anchor)
    nothing = pa.schema([(c.split()[0], pa.int64()) for c in FOUND.split(", ")]).empty_table()

    def scored(anchor: pa.Table, candidates: pa.Table, choose: Callable) -> pa.Table:
        """Rows that ``choose`` picks from the scores of each slice of anchors."""
        if not len(anchor) or not len(candidates):
            return nothing
        candidates = candidates.sort_by("vec_id")
        ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
        packed = PackedCandidates(matrix(candidates["codes"], width), peak)
        found = []
        for start in range(0, len(anchor), SLICE):
            part = anchor.slice(start, SLICE)
            scores = packed.scores(matrix(part["codes"], width))
            same = part["label"].to_numpy()[:, None] == labels
            mine = part["vec_id"].to_numpy()
            for row, column, positive, level in choose(part, scores, same, mine[:, None] == ids):
                found.append(np.stack([mine[row], positive, level, ids[column], scores[row, column]]))
        return pa.table(list(np.concatenate([*found, np.empty((5, 0), np.int64)], axis=1)), names=nothing.column_names)

    def find_positives(anchor: pa.Table, candidates: pa.Table) -> pa.Table:
        def choose(part, scores, same, itself):
            row, column = best(np.where(same & ~itself, scores, NONE), POSITIVES)
            yield row, column, np.zeros_like(row), np.zeros_like(row)

        return scored(anchor, candidates, choose)

    def find_negatives(anchor: pa.Table, candidates: pa.Table) -> pa.Table:
        def choose(part, scores, same, itself):
            positives = part["positives"].to_pylist()
            for k in range(POSITIVES):
                has = np.array([len(p) > k for p in positives])
                positive, level = (np.array([p[k][x] if len(p) > k else 0 for p in positives]) for x in ("vec_id", "score"))
                top = level[:, None]
                close = ~same & has[:, None] & (CLOSE_PERCENT * top <= 100 * scores) & (scores <= top)
                row, column = best(np.where(close, scores, NONE), NEGATIVES)
                yield row, column, positive[row], level[row]

        return scored(anchor, candidates, choose)

    by_score = [F.desc("score"), F.asc("vec_id")]
    first = F.row_number().over(Window.partitionBy("anchor_id").orderBy(*by_score))
    positives = meet(anchors, rows, find_positives).withColumn("rank", first).where(F.col("rank") <= POSITIVES)
    positives = positives.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    known = anchors.join(positives.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    known = materialize(known, spark, "anchors")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*by_score))
    return (
        meet(known, rows, find_negatives).withColumn("rank", rank).where(F.col("rank") <= NEGATIVES)
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
