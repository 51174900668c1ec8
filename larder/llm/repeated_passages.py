"""Removal of word passages that already stand in an earlier document.

A passage counts when 13 consecutive words also occur in a document with a smaller id.
Every such window holds a word sequence with the smallest hash inside it (its anchor).
Only anchors, about one word in five, are compared across the whole corpus; complete
windows are compared only around anchors that at least two documents share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.words import by_slice, sequence_hashes, table_path, utf8, word_hashes
from larder.workspace import materialize

WINDOW_WORDS = 13
ANCHOR_WORDS = 5


def window_anchors(words: np.ndarray) -> np.ndarray:
    """For every window of a text (as word hashes), the smallest sequence hash inside it."""
    if len(words) < WINDOW_WORDS:
        return np.empty(0, np.uint64)
    grams = sequence_hashes(words, ANCHOR_WORDS)
    return np.lib.stride_tricks.sliding_window_view(grams, WINDOW_WORDS - ANCHOR_WORDS + 1).min(axis=1)


def hash_rows(docs: DataFrame, near: bool) -> DataFrame:
    """Distinct (hash, doc_id): the anchors of each text or, if ``near``, the hashes of the
    windows whose anchor is among the row's ``hashes``."""

    def hashes(text: bytes | None, anchors: np.ndarray | None) -> np.ndarray:
        words = word_hashes(text or b"")
        mine = window_anchors(words)
        if anchors is not None:
            mine = sequence_hashes(words, WINDOW_WORDS)[np.isin(mine, anchors)]
        return np.unique(mine).view(np.int64)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = utf8(batch[1])
            known = [np.asarray(x.values).view(np.uint64) for x in batch[2]] if near else [None] * len(texts)
            found = [hashes(t, k) for t, k in zip(texts, known)]
            ids = np.repeat(np.asarray(batch[0]), [len(f) for f in found])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(ids)], ["hash", "doc_id"])

        yield from by_slice(rows)(batches)

    columns = ["doc_id", "text", "hashes"] if near else ["doc_id", "text"]
    return docs.where("doc_id is not null").select(*columns).mapInArrow(emit, "hash long, doc_id long")


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs`` (doc_id, text).

    ``kept`` holds the remaining words joined by single spaces.  Words are runs of
    characters other than space and \\t to \\r, compared unchanged; all windows are judged
    on the input.  Rows that share a doc_id do not repeat each other; a row without
    doc_id, a null text and a text below 13 words lose nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    anchors = hash_rows(docs, near=False)
    owners = anchors.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = anchors.join(owners.where("first < last").select("hash"), "hash")
    around = shared.groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))
    windows = materialize(hash_rows(docs.join(around, "doc_id"), near=True), spark, "windows")
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeats = windows.join(first, "hash").where("first < doc_id").groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(text: bytes | None, hashes: pa.Scalar) -> tuple[int, int, bytes]:
            words = (text or b"").split()
            if not hashes.is_valid:
                return len(words), 0, b" ".join(words)
            again = np.isin(sequence_hashes(word_hashes(text or b""), WINDOW_WORDS), np.asarray(hashes.values).view(np.uint64))
            covered = np.convolve(again, np.ones(WINDOW_WORDS, np.int64)) if len(again) else np.zeros(len(words), np.int64)
            return len(words), int((covered > 0).sum()), b" ".join(w for w, c in zip(words, covered.tolist()) if not c)

        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [one(t, h) for t, h in zip(utf8(batch[1]), batch[2])]
            n, removed, kept = zip(*found)
            return pa.RecordBatch.from_arrays(
                [batch[0], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

        yield from by_slice(rows)(batches)

    return docs.join(repeats, "doc_id", "left").select("doc_id", "text", "hashes").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string"
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of all documents: doc_id, n_words, n_removed, kept_sha256."""
    found = remove_repeats(spark, spark.read.parquet(table_path(root, "documents")))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
