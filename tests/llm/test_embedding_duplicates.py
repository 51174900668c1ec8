"""Embedding groups against a full comparison, on vectors made up for these tests."""

from __future__ import annotations

import numpy as np

from larder.llm import embedding_duplicates as operator


def test_groups_equal_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(operator, "SHARD_ROWS", 400)
    rng = np.random.default_rng(1)
    spread = rng.normal(size=(700, 16))
    near = spread[0] + 0.03 * rng.normal(size=(300, 16))
    pairs = spread[100:200] + 0.1 * rng.normal(size=(100, 16))
    vectors = np.concatenate([spread, near, pairs, spread[:40], spread[:1]])
    vectors = vectors.astype(np.float32).astype(np.float64)
    labels = np.where(np.arange(len(vectors)) % 700 < 150, 1, 2)
    odd = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, [None] * 16, 1), (9005, vectors[0].tolist(), None), (9006, [], 1)]
    rows = [(i, v.tolist(), int(g)) for i, (v, g) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in operator.embedding_duplicates(spark, table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= operator.SIMILARITY) & (labels[:, None] == labels)
    component = np.arange(len(vectors))
    for _ in range(50):
        component = np.where(linked, component, len(vectors)).min(axis=1)
    wrong = sum(got[i]["component_id"] != c for i, c in enumerate(component.tolist()))
    found = sum(got[i]["n_links"] for i in range(len(vectors)))
    true = linked.sum() - len(vectors)
    assert wrong == 0 and 0.99 * true <= found <= true
    assert all(got[i]["kept"] and got[i]["n_links"] == 0 for i in range(9001, 9007))
    assert operator.embedding_duplicates(spark, table.limit(0)).count() == 0
