"""Daily demand features per product and statistics over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.schemas import K, INFLOW_TYPES, OUTFLOW_TYPES

FEATURE_COLUMNS = [*K, "date", "units_sold", "units_purchased", "net_delta"]


def daily_features(fact: DataFrame) -> DataFrame:
    """Units sold, units purchased and net change per product and UTC day with events.

    Sold counts SALE, DAMAGE and WASTE by absolute quantity; purchased counts
    PURCHASE and RETURN; net counts everything, ADJUSTMENT included.  NULL
    quantities are ignored and a sum with no qualifying row is 0.
    """
    q = F.col("quantity")
    t = F.col("event_type")
    return fact.groupBy(*K, F.to_date("date_id").alias("date")).agg(
        F.sum(F.when(t.isin(*OUTFLOW_TYPES) & q.isNotNull(), F.abs(q)).otherwise(0))
        .cast("bigint")
        .alias("units_sold"),
        F.sum(F.when(t.isin(*INFLOW_TYPES) & q.isNotNull(), q).otherwise(0))
        .cast("bigint")
        .alias("units_purchased"),
        F.coalesce(F.sum(q), F.lit(0)).cast("bigint").alias("net_delta"),
    )


def rolling_demand(features: DataFrame) -> DataFrame:
    """Add the mean units sold over each row and up to six preceding feature rows.

    The frame counts rows, not calendar days; a product's window holds one row per
    day with events, so it stays small whatever the event volume.
    """
    w = Window.partitionBy(*K).orderBy("date").rowsBetween(-6, 0)
    return features.select(
        *FEATURE_COLUMNS, F.avg("units_sold").over(w).cast("double").alias("rolling_avg_7d")
    )


def feature_store(
    spark: SparkSession,
    features: DataFrame,
    organizations: DataFrame,
    store_path: str,
    organization_id: int | None = None,
) -> DataFrame:
    """Store rolling features of the active tenants (or one named tenant) and read them back.

    The store is partitioned by ``organization_id`` and written with dynamic partition
    overwrite, so a rebuild replaces only the tenants it covers and readers that
    filter on a tenant prune to its folder.  Rows are shuffled by (tenant, product), so a
    large tenant is written by several tasks.
    """
    if organization_id is None:
        tenants = organizations.where(F.col("is_active")).select(
            F.col("id").alias("organization_id")
        )
        rows = features.join(tenants, "organization_id", "left_semi")
    else:
        rows = features.where(F.col("organization_id") == organization_id)
    (
        # Spread a large tenant over several tasks (and files in its folder).
        rows.repartition("organization_id", "product_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("organization_id")
        .parquet(store_path)
    )
    return read_feature_store(spark, store_path)


def read_feature_store(
    spark: SparkSession, store_path: str, organization_id: int | None = None
) -> DataFrame:
    """Read the feature store, pruned to one tenant's folder when one is named."""
    schema = (
        "product_id BIGINT, date DATE, units_sold BIGINT, units_purchased BIGINT, "
        "net_delta BIGINT, rolling_avg_7d DOUBLE, organization_id BIGINT"
    )
    df = spark.read.schema(schema).parquet(store_path)
    if organization_id is not None:
        df = df.where(F.col("organization_id") == organization_id)
    return df.select(*FEATURE_COLUMNS, "rolling_avg_7d")


def weekday_demand_profile(features: DataFrame) -> DataFrame:
    """Mean units sold per product and weekday over days with events."""
    return features.groupBy(*K, F.date_format("date", "EEEE").alias("day_of_week")).agg(
        F.count("*").alias("feature_rows"),
        F.avg("units_sold").cast("double").alias("mean_units_sold"),
    )


def demand_quantiles(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile daily units sold per product (mergeable quantile sketch).

    ``percentile_approx`` keeps a bounded sketch per group and task, so rank error
    is at most ``n / accuracy`` and exact for small series.
    """
    agg = features.groupBy(*K).agg(
        F.count("*").alias("feature_rows"),
        F.percentile_approx("units_sold", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        *K,
        "feature_rows",
        F.col("q")[0].cast("bigint").alias("p50_units_sold"),
        F.col("q")[1].cast("bigint").alias("p90_units_sold"),
    )
