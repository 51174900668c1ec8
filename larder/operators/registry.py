"""Model registry: versions per product, champions, and rollbacks, kept as append-only tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from larder.schemas import K

REGISTRY_SCHEMA = (
    "organization_id BIGINT, product_id BIGINT, version INT, event_seq BIGINT, "
    "training_rows BIGINT, first_date DATE, last_date DATE, slope DOUBLE, "
    "levels ARRAY<DOUBLE>, sigma DOUBLE, mae DOUBLE, mape_pct DOUBLE"
)
PROMOTION_SCHEMA = "organization_id BIGINT, product_id BIGINT, version INT, event_seq BIGINT"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every registered model version under registry folder ``root``."""
    return _read(spark, f"{root}/versions", REGISTRY_SCHEMA)


def read_promotions(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted rollback under registry folder ``root``."""
    return _read(spark, f"{root}/promotions", PROMOTION_SCHEMA)


def next_seq(versions: DataFrame, promotions: DataFrame) -> int:
    """The number that follows every registration and rollback so far."""
    both = versions.select("event_seq").unionByName(promotions.select("event_seq"))
    return (both.agg(F.max("event_seq")).first()[0] or 0) + 1


def next_versions(models: DataFrame, metrics: DataFrame, versions: DataFrame, seq: int) -> DataFrame:
    """Each fit as its product's next version: the highest one in ``versions`` plus one."""
    prev = versions.groupBy(*K).agg(F.max("version").alias("prev"))
    return (
        models.join(metrics.select(*K, "mae", "mape_pct"), K, "left")
        .join(prev, K, "left")
        .select(
            *K,
            (F.coalesce("prev", F.lit(0)) + 1).cast("int").alias("version"),
            F.lit(seq).cast("bigint").alias("event_seq"),
            "training_rows",
            "first_date",
            "last_date",
            "slope",
            "levels",
            "sigma",
            "mae",
            "mape_pct",
        )
    )


def current_champions(versions: DataFrame, promotions: DataFrame) -> DataFrame:
    """The champion version of each product: the latest registration or accepted rollback."""
    events = versions.select(*K, "version", "event_seq").unionByName(promotions)
    return events.groupBy(*K).agg(F.max_by("version", "event_seq").alias("champion_version"))


def champion_models(versions: DataFrame, promotions: DataFrame) -> DataFrame:
    """The model of every product's champion version, ready for forecasting."""
    champion = current_champions(versions, promotions).withColumnRenamed("champion_version", "version")
    return versions.join(champion, [*K, "version"], "left_semi")


def decide_rollbacks(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Rollback requests (K, requested_version, request_seq) with ``accepted``: the version exists."""
    known = versions.select(*K, F.col("version").alias("requested_version"), F.lit(True).alias("exists"))
    return requests.join(known, [*K, "requested_version"], "left").select(
        *K, "requested_version", "request_seq", F.coalesce("exists", F.lit(False)).alias("accepted")
    )


def new_promotions(decided: DataFrame, seq: int) -> DataFrame:
    """Promotion log rows of accepted rollbacks, numbered from ``seq`` in request order."""
    return decided.where("accepted").select(
        *K, F.col("requested_version").cast("int").alias("version"),
        (F.lit(seq) + F.col("request_seq")).cast("bigint").alias("event_seq"),
    )


def register_models(
    spark: SparkSession, root: str, models: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Append each fit as its product's next version; the new version becomes champion.

    Returns the rows appended.
    """
    versions = read_registry(spark, root)
    seq = next_seq(versions, read_promotions(spark, root))
    next_versions(models, metrics, versions, seq).write.mode("append").parquet(f"{root}/versions")
    return read_registry(spark, root).where(F.col("event_seq") == seq)


def champions(spark: SparkSession, root: str) -> DataFrame:
    """The champion version of each product in registry folder ``root``."""
    return current_champions(read_registry(spark, root), read_promotions(spark, root))


def registry_view(spark: SparkSession, root: str) -> DataFrame:
    """Every version with ``is_champion`` set for the product's champion."""
    champ = champions(spark, root)
    return read_registry(spark, root).join(champ, K).select(
        *K,
        "version",
        (F.col("version") == F.col("champion_version")).alias("is_champion"),
        "training_rows",
        "mae",
        "mape_pct",
    )


def rollback_models(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Apply rollback requests (K, requested_version, request_seq) in ``request_seq`` order.

    Accepted ones are appended to the promotion log, making the version champion.
    """
    versions = read_registry(spark, root)
    seq = next_seq(versions, read_promotions(spark, root))
    decided = decide_rollbacks(requests, versions)
    new_promotions(decided, seq).write.mode("append").parquet(f"{root}/promotions")
    return decided
