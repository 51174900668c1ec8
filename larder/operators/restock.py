"""Restock advice, the fleet view over every product, and fleet KPIs per tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import round_even, round_even_places
from larder.operators.ids import positions
from larder.schemas import K

SAFETY_FACTOR = 0.20
NO_DEMAND_DAYS = 999


def restock(forecast: DataFrame, inventory: DataFrame, days: int = 7) -> DataFrame:
    """Demand, safety stock, order quantity, days of cover and urgency per modelled product.

    ``forecast`` holds each product's daily ``yhat`` over the horizon; ``inventory``
    its stock on hand.  Demand sums ``max(yhat, 0)`` unrounded; rounding is half to
    even.  Negative stock is never STOCKOUT.
    """
    demand = forecast.groupBy(*K).agg(F.sum(F.greatest(F.col("yhat"), F.lit(0.0))).alias("d"))
    s = F.col("current_inventory")
    d = F.col("d")
    safety = round_even(F.lit(SAFETY_FACTOR) * d)
    days_left = F.when(d > 0, round_even(s / (d / F.lit(float(days))))).otherwise(
        F.lit(NO_DEMAND_DAYS)
    )
    joined = demand.join(
        inventory.select(*K, F.col("quantity").alias("current_inventory")), K, "left"
    ).withColumn("current_inventory", F.coalesce(s, F.lit(0)).cast("bigint"))
    out = joined.select(
        *K,
        "current_inventory",
        round_even_places(d, 1).alias("projected_demand_7d"),
        safety.cast("bigint").alias("safety_stock"),
        F.greatest(F.lit(0.0), round_even(d + safety - s)).cast("bigint").alias(
            "recommended_order_qty"
        ),
        days_left.cast("bigint").alias("days_of_stock_remaining"),
    )
    dl = F.col("days_of_stock_remaining")
    urgency = (
        F.when(F.col("current_inventory") == 0, "STOCKOUT")
        .when(dl < 4, "URGENT")
        .when(dl < 7, "LOW")
        .otherwise("OK")
    )
    return out.withColumn("urgency", urgency)


def fleet_status(
    products: DataFrame, inventory: DataFrame, advice: DataFrame, urgency: str | None = None
) -> DataFrame:
    """Every product by name per tenant with stock and restock advice; NO_FORECAST without a model.

    Advice is computed before the left join, so a product without a model keeps NULL
    metrics rather than zeros.  ``urgency`` keeps only products of that urgency; the
    positions stay those of the full listing.
    """
    base = positions(
        products.select("organization_id", F.col("id").alias("product_id"), "name", "sku"), ["organization_id"], ["name", "product_id"]
    )
    stock = inventory.select(*K, F.col("quantity").alias("stock"))
    fleet = (
        base.join(stock, K, "left")
        .join(advice.drop("current_inventory"), K, "left")
        .select(
            "organization_id",
            "position",
            "product_id",
            "name",
            "sku",
            F.coalesce("stock", F.lit(0)).cast("bigint").alias("current_inventory"),
            "projected_demand_7d",
            "safety_stock",
            "recommended_order_qty",
            "days_of_stock_remaining",
            F.coalesce("urgency", F.lit("NO_FORECAST")).alias("urgency"),
        )
    )
    if urgency is not None:
        fleet = fleet.where(F.col("urgency") == urgency)
    return fleet


def fleet_kpis(fleet: DataFrame) -> DataFrame:
    """Per tenant: product count, total stock, products per urgency and those needing attention."""
    u = F.col("urgency")

    def count_of(label):
        return F.count(F.when(u == label, 1)).alias(label.lower())

    agg = fleet.groupBy("organization_id").agg(
        F.count("*").alias("total_products"),
        F.sum("current_inventory").cast("bigint").alias("total_inventory"),
        count_of("STOCKOUT"),
        count_of("URGENT"),
        count_of("LOW"),
        count_of("OK"),
        count_of("NO_FORECAST"),
    )
    return agg.withColumn("needs_attention", F.col("urgent") + F.col("low"))
