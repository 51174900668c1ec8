"""Exact vector searches against full comparison, on vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import hard_negatives, nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, ring string, score string"


@pytest.fixture(scope="module")
def vectors() -> dict[int, tuple[list[float], int]]:
    """Groups around a few centres, exact copies, zero vectors and one that is longer than all."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12))
    values = centres[rng.integers(6, size=700)] + 0.4 * rng.normal(size=(700, 12))
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    values[300:340] = values[300]
    values[340:345] = 0
    values[345] *= 7
    return {i: (v.tolist(), int(g)) for i, (v, g) in enumerate(zip(values, rng.integers(3, size=700)))}


@pytest.fixture(scope="module")
def table(spark, vectors):
    """The vectors, one of them repeated and one short, with rows that can't be compared."""
    odd = [
        (901, None, 1), (902, [float("nan")] * 12, 1), (903, [None] * 12, 1), (904, [float("inf")] * 12, 1), (None, [1.0] * 12, 1),
    ]
    rows = [*((i, v, g) for i, (v, g) in vectors.items()), (20, *vectors[20]), (905, vectors[0][0][:5], 1), *odd]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)


def all_scores(vectors) -> tuple[np.ndarray, np.ndarray]:
    known = {**vectors, 905: (vectors[0][0][:5] + [0.0] * 7, 1)}
    codes = np.floor(256 * np.array([v for v, _ in known.values()])).astype(np.int64)
    return np.array(list(known)), codes @ codes.T


def test_highest_products(spark, table, vectors, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "RING_ROWS", 20)
    monkeypatch.setattr(nearest_vectors, "QUERY_ROWS", 30)
    monkeypatch.setattr(nearest_vectors, "PIVOTS", 7)
    got = nearest_vectors.highest_products(spark, table, F.col("vec_id") % 10 == 0).collect()
    ids, scores = all_scores(vectors)
    want = set()
    for i in np.flatnonzero(ids % 10 == 0):
        order = [j for j in np.lexsort((ids, -scores[i])) if j != i][:5]
        want |= {(int(ids[i]), k + 1, int(ids[j]), int(scores[i, j])) for k, j in enumerate(order)}
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_few_or_no_vectors(spark, table):
    few = table.where("vec_id < 3")
    assert nearest_vectors.highest_products(spark, few, F.col("vec_id") == 0).count() == 2
    assert hard_negatives.hard_negatives(spark, few.limit(1), F.lit(True)).count() == 0
    for search in (nearest_vectors.highest_products, hard_negatives.hard_negatives):
        assert search(spark, table.limit(0), F.col("vec_id") == 0).count() == 0


def test_far_rings_are_skipped():
    # Two distant groups: a ring around one can't hold anything near the other.
    near, far = np.array([[100, 0], [101, 0]]), np.array([[0, 100]])
    pivots = nearest_vectors.Pivots(np.concatenate([near[:1], far]), 101.0**2)
    assert pivots.distances(near, queries=True)[:, 1].min() > pivots.distances(near)[:, 0].max() + 50


def test_hard_negatives(spark, table, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    got = hard_negatives.hard_negatives(spark, table, F.col("vec_id") % 10 == 0).collect()
    ids, scores = all_scores(vectors)
    labels = np.array([*(g for _, g in vectors.values()), 1])
    want = set()
    for i in np.flatnonzero(ids % 10 == 0):
        order = np.lexsort((ids, -scores[i]))
        for p in order[(labels[order] == labels[i]) & (order != i)][:5]:
            top, level = int(scores[i, p]), scores[i, order]
            close = order[(labels[order] != labels[i]) & (80 * top <= 100 * level) & (level <= top)][:5]
            want |= {(int(ids[i]), int(ids[p]), k + 1, int(ids[j]), top, int(scores[i, j])) for k, j in enumerate(close)}
    assert len(got) == len(want) and set(map(tuple, got)) == want


@pytest.mark.parametrize("peak", [3, 300, 40_000, 60_000_000])
def test_packed_products_are_exact(peak):
    rng = np.random.default_rng(peak)
    rows, anchors = rng.integers(-peak, peak + 1, size=(7, 16)), rng.integers(-peak, peak + 1, size=(3, 16))
    rows[0], anchors[0] = peak, -peak
    packed = hard_negatives.PackedCandidates(rows, peak)
    assert (packed.scores(anchors) == anchors @ rows.T).all()
    assert packed.fields == {3: 5, 300: 2, 40_000: 1, 60_000_000: 1}[peak]
