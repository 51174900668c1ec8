"""The corpus pipeline, stage by stage, on small documents invented for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import some_words

STAGES = dict(corpus_pipeline.STAGES)
PASSAGE = " ".join(some_words(50, 30))


def prose(seed: int, n: int = 60) -> str:
    """Made-up clean text; each seed gives another one."""
    return " ".join(some_words(100 + seed, n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labels and a benchmark: even documents are good, odd ones repeat a few junk words."""
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, (i + 1) % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def documents(spark, texts: dict):
    """Rows as in ``documents``, with further columns named like those that operators add."""
    columns = "doc_id long, text string, lang string, source string, n_chars long, spans string, checked int, kept boolean, score double"
    return spark.createDataFrame([(i, t, None, "s", len(t or ""), "mine", 7, None, 0.5) for i, t in texts.items()], columns)


def left(stage: str, spark, texts: dict, root: str) -> dict:
    docs = documents(spark, texts)
    got = STAGES[stage](spark, docs, root)
    assert got.columns == docs.columns
    rows = got.collect()
    assert all((r["spans"], r["checked"], r["score"]) == ("mine", 7, 0.5) for r in rows)
    return {r["doc_id"]: r["text"] for r in rows}


def test_quality_stage_drops_junk(spark, tables):
    good = some_words(7, 40)
    texts = {}
    for i in range(120):
        pick = random.Random(i)
        texts[i] = " ".join(pick.choices(good, k=30)) if i % 2 == 0 else " ".join(pick.choices(["buy", "now", "click", "free"], k=30))
    assert set(left("quality", spark, texts, tables)) == set(range(0, 120, 2))


def test_near_duplicate_stage_keeps_one_of_each_group(spark, tables):
    words = prose(1, 200).split()
    near = " ".join([*words[:90], "changed", *words[91:]])
    texts = {1: " ".join(words), 2: " ".join(words), 3: near, 4: prose(2), 5: None, 6: "", 7: None}
    assert set(left("near_duplicates", spark, texts, tables)) == {1, 4, 5, 6, 7}


def test_decontamination_stage_drops_benchmark_text(spark, tables):
    texts = {1: f"{prose(3)} {PASSAGE}", 2: prose(3), 3: f"{prose(4, 2000)} {PASSAGE}", 4: None, 5: ""}
    assert set(left("decontamination", spark, texts, tables)) == {2, 3, 4, 5}


def test_personal_data_stage_redacts_in_place(spark, tables):
    # Invented address.
    texts = {1: "write to a.b@x.example.com now", 2: prose(5), 3: None, 4: ""}
    assert left("personal_data", spark, texts, tables) == {**texts, 1: "write to [EMAIL] now"}


@pytest.mark.parametrize("stage", list(STAGES))
def test_stages_accept_an_empty_table(spark, tables, stage):
    assert STAGES[stage](spark, documents(spark, {1: "x"}).limit(0), tables).count() == 0
