"""Document quality classifier: a naive Bayes support vector machine.

Features are indicators of hashed byte n-grams and of one word standing twice, three
times and so on in a row.  Each is scaled by its naive Bayes log-count ratio (how much
likelier good documents hold it than bad ones), each document is scaled to unit length, and
a linear hinge-loss model is fitted on top by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.language_id import held_out
from larder.llm.words import by_slice, table_path, utf8, word_hashes

#: Hashed feature space.
BUCKETS = 1 << 16
NGRAM_SIZES = (1, 2, 3, 4)
#: Longest run of one repeated word that has a feature of its own, less one.
REPEATS = 8
#: Labelled documents of each class that training reads at most.
TRAINING_ROWS = 20_000
#: Expected number of them that the linear model is fitted on.
FIT_ROWS = 3_000
#: Upper bound of each document's dual variable.
PENALTY = 1.0
EPOCHS = 12
#: Steepness of the score around the decision boundary.
SLOPE = 4.0


def features(text: bytes | None, slot: np.ndarray) -> np.ndarray:
    """Distinct feature numbers of a text; ``slot`` is scratch space of ``BUCKETS`` items."""
    if not text:
        return np.empty(0, np.int32)
    a = np.frombuffer(text, np.uint8).astype(np.uint32)
    found = []
    for size in NGRAM_SIZES:
        if len(a) >= size:
            code = np.full(len(a) - size + 1, size, np.uint32)
            for j in range(size):
                code = code * np.uint32(0x01000193) + a[j : len(a) - size + 1 + j]
            code *= np.uint32(0x9E3779B1)
            found.append((code >> np.uint32(16)).astype(np.int32))
    words = word_hashes(text)
    repeated = words[1:] == words[:-1]
    for run in range(REPEATS):
        if not repeated.any():
            break
        found.append(np.array([run], np.int32))
        repeated = repeated[1:] & repeated[:-1]
    ids = np.concatenate(found)
    at = np.arange(len(ids), dtype=np.int32)
    slot[ids] = at
    return ids[slot[ids] == at]


def labelled_counts(labelled: DataFrame) -> DataFrame:
    """(bucket, good, bad): labelled documents of each class that hold the feature."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, total = np.zeros(BUCKETS, np.int32), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, label in zip(utf8(batch[0]), batch[1].to_pylist()):
                total[label][features(text, slot)] += 1
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(total[1][used]), pa.array(total[0][used])], ["bucket", "good", "bad"]
        )

    return (
        labelled.select("text", "quality").mapInArrow(count, "bucket long, good long, bad long")
        .groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )


def dual_coordinate_descent(rows: list[np.ndarray], signs: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Weights and, last, the bias of the hinge-loss model over unit-length rows."""
    weights, alpha = np.zeros(BUCKETS + 1), np.zeros(len(rows))
    values = [np.append(unit_length(ratio[r]), 1.0) for r in rows]
    rows = [np.append(r, BUCKETS) for r in rows]
    order = np.random.default_rng(5)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i]) - 1.0
            new = min(max(alpha[i] - gradient / 2.0, 0.0), PENALTY)
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * signs[i] * values[i]
                alpha[i] = new
    return weights


def unit_length(values: np.ndarray) -> np.ndarray:
    norm = np.sqrt(values @ values)
    return values / norm if norm > 0 else values


def fit_quality(spark: SparkSession, labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-count ratios and weights learned from ``labelled`` (doc_id, text, quality 0 or 1).

    The ratios count every row; the linear model is fitted on about ``FIT_ROWS`` rows of
    each class, chosen by a hash.  Rows with another label or none are left out.  Without
    documents of both classes every score comes out as 0.5.
    """
    rows = labelled.select("doc_id", "text", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    counts = np.ones((2, BUCKETS))
    for r in labelled_counts(rows).collect():
        counts[:, r["bucket"]] += r["bad"], r["good"]
    sizes = {r["quality"]: r["n"] for r in rows.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return np.zeros(BUCKETS), np.zeros(BUCKETS + 1)
    ratio = np.log(counts[1] / (sizes[1] + 2)) - np.log(counts[0] / (sizes[0] + 2))
    million = 1_000_000
    share = F.when(F.col("quality") == 1, FIT_ROWS / sizes[1]).otherwise(FIT_ROWS / sizes[0])
    sample = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(million)) < share * million).select("text", "quality")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, x, y = np.zeros(BUCKETS, np.int32), [], []
        for batch in batches:
            x += [features(t, slot) for t in utf8(batch[0])]
            y += batch[1].to_pylist()
        weights = dual_coordinate_descent(x, 2.0 * np.array(y, np.float64) - 1.0, ratio)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    fitted = sample.repartition(1).mapInArrow(fit, "weights binary").collect()
    return ratio, np.frombuffer(bytes(fitted[0]["weights"])) if fitted else np.zeros(BUCKETS + 1)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs`` (doc_id, text).

    ``score`` runs from 0 to 1, higher for better documents; ``predicted`` is 1 from 0.5
    on.  A null or empty text has no features and is scored by the model's bias alone.
    """
    ratio, weights = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = np.zeros(BUCKETS, np.int32)

        def one(text: bytes | None) -> float:
            ids = features(text, slot)
            margin = weights[ids] @ unit_length(ratio[ids]) + weights[-1]
            return float(1.0 / (1.0 + np.exp(-SLOPE * margin)))

        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            scores = [one(t) for t in utf8(batch[1])]
            return pa.RecordBatch.from_arrays([batch[0], pa.array(scores, pa.float64())], ["doc_id", "score"])

        yield from by_slice(rows)(batches)

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, quality) of labelled documents, ``TRAINING_ROWS`` of each class at most.

    They are chosen by a hash among the ``labels`` (doc_id, quality), so that only a bounded
    list of ids meets the documents and no text is shuffled.
    """
    marks = labels.where("doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    chosen = [marks.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS) for label in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "quality")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones.

    Returns doc_id, held_out (the document was kept from training), score, predicted.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels"))
    model = fit_quality(spark, with_labels(docs, labels.where(~held_out(3, 1))))
    return score_quality(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")
