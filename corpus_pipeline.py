"""Preparation of a document table for training, in stages.

Each stage is a function (spark, docs, tables_folder) -> DataFrame that works on all
documents the stage before it kept.  ``run`` writes every stage's result as Parquet and
reads it back, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import byte_bpe, decontamination, near_duplicates, personal_data, quality
from larder.workspace import materialize


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the doc_ids in ``rejected``; rows without a doc_id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = quality.fit_quality(spark, quality.with_labels(docs, labels))
    return without(docs, quality.score_quality(docs, model).where("predicted = 0"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates; repeated rows count once."""
    groups = near_duplicates.near_duplicates(spark, docs)
    return without(docs, groups.where("not kept")).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = decontamination.judged(decontamination.find_passages(spark, docs, benchmark))
    return without(docs, found.where("contaminated"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by marks; n_chars follows the new text."""
    # The row travels as one column, so that its names can't clash with those of the finds.
    rows = docs.select(F.struct("*").alias("row"), "text")
    clean = personal_data.redact(personal_data.find_personal_data(rows, personal_data.sure_kinds(spark, docs)))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return clean.select(row.alias("row")).select("row.*").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, packed as little-endian unsigned 32-bit integers."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    return byte_bpe.encode(spark, docs, ranks).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), spark, f"corpus-{name}")
    return docs
