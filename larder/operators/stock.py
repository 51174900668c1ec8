"""Stock on hand: the projection rebuilt from the ledger, folded forward, or read at an instant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.schemas import K


def _product_keys(products: DataFrame) -> DataFrame:
    return products.select("organization_id", F.col("id").alias("product_id"))


def replay_state(ledger: DataFrame) -> DataFrame:
    """Sum of signed quantities per (tenant, product) over rows with a tenant; NULL counts 0.

    One hash aggregate with a map-side partial step, so a product that carries a
    large share of the ledger is pre-summed in every task before the shuffle.
    """
    return (
        ledger.where(F.col("organization_id").isNotNull())
        .groupBy(*K)
        .agg(F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("quantity"))
    )


def replay_summary(ledger: DataFrame) -> DataFrame:
    """Per tenant: ledger rows replayed (distinct ids) and products rebuilt.

    ``ledger`` holds each id once, so the row count is the distinct id count.
    """
    per_product = (
        ledger.where(F.col("organization_id").isNotNull())
        .groupBy(*K)
        .agg(F.count("*").alias("n"))
    )
    return per_product.groupBy("organization_id").agg(
        F.sum("n").cast("bigint").alias("events_processed"),
        F.count(F.col("product_id")).cast("bigint").alias("products_rebuilt"),
    )


def current_inventory(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stock on hand of every product; 0 without events.

    Only ledger rows whose (product, tenant) is the product's count.  The ledger is
    aggregated first (partial aggregate per task), so the join sees one row per
    product instead of one per event.
    """
    sums = replay_state(ledger)
    return (
        _product_keys(products)
        .join(sums, K, "left")
        .select(*K, F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"))
    )


def stock_as_of(products: DataFrame, ledger: DataFrame, instant) -> DataFrame:
    """Every product's stock from ledger rows created strictly before ``instant``.

    Late rows count by their ``created_at``.  The time filter is pushed into the scan.
    """
    before = ledger.where(F.col("created_at") < F.lit(instant).cast("timestamp"))
    return current_inventory(products, before)


def negative_stock_products(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Products whose stock on hand is below zero, with name and SKU for review."""
    stock = current_inventory(products, ledger).where(F.col("quantity") < 0)
    return stock.join(
        products.select("organization_id", F.col("id").alias("product_id"), "name", "sku"), K
    ).select(*K, "name", "sku", "quantity")


def update_state(state: DataFrame, deltas: DataFrame) -> DataFrame:
    """Fold a batch of signed deltas into a stock projection; unseen products start at 0.

    Both sides are unioned and summed per product, so the result equals a replay of
    every row that fed either side.
    """
    batch = deltas.where(F.col("organization_id").isNotNull()).select(
        *K, F.coalesce("quantity", F.lit(0)).alias("quantity")
    )
    return (
        state.select(*K, "quantity")
        .unionByName(batch)
        .groupBy(*K)
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )


def backfill_legacy_events(ledger: DataFrame) -> DataFrame:
    """Give keyless rows the key ``backfill_<id>`` and NULL quantities 0, flagging repairs."""
    return ledger.select(
        "id",
        F.coalesce("event_id", F.concat(F.lit("backfill_"), F.col("id").cast("string"))).alias(
            "event_id"
        ),
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
        (F.col("event_id").isNull() | F.col("quantity").isNull()).alias("repaired"),
    )


def backfill_tenant(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Copy the tenant of a row's product onto ledger rows without one; others keep theirs."""
    owners = products.select(
        F.col("id").alias("product_id"), F.col("organization_id").alias("product_org")
    )
    return ledger.join(owners, "product_id", "left").select(
        "id",
        "product_id",
        F.coalesce("organization_id", "product_org").alias("organization_id"),
        (F.col("organization_id").isNull() & F.col("product_org").isNotNull()).alias("repaired"),
    )


def repair_keys(ledger: DataFrame) -> DataFrame:
    """The full ledger with keyless rows given ``backfill_<id>`` and NULL quantities 0."""
    return ledger.withColumn(
        "event_id",
        F.coalesce("event_id", F.concat(F.lit("backfill_"), F.col("id").cast("string"))),
    ).withColumn("quantity", F.coalesce("quantity", F.lit(0)).cast("bigint"))


def repair_tenants(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """The full ledger with missing tenants copied from each row's product."""
    owners = products.select(
        F.col("id").alias("product_id"), F.col("organization_id").alias("product_org")
    )
    return (
        ledger.join(owners, "product_id", "left")
        .withColumn("organization_id", F.coalesce("organization_id", "product_org"))
        .select(*ledger.columns)
    )


def repair_ledger(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """The ledger (each id once) with missing values filled in and a ``problem`` where that can't help.

    Rows get their product's tenant, the key ``backfill_<id>`` and quantity 0 where these are
    missing.  A row has a problem if its product is unknown (``unknown_product``) or another
    tenant's (``wrong_tenant``), or if an earlier sound row has its key (``repeated_key``).  Only
    the few repeated keys are joined back, so a key on very many rows burdens no task.
    """
    owners = products.select(F.col("id").alias("product_id"), F.col("organization_id").alias("owner"))
    owned = ledger.join(owners, "product_id", "left").withColumn("organization_id", F.coalesce("organization_id", "owner"))
    judged = repair_keys(owned).withColumn(
        "problem", F.when(F.col("owner").isNull(), "unknown_product").when(F.col("organization_id") != F.col("owner"), "wrong_tenant")
    )
    key = ["organization_id", "event_id"]
    repeated = judged.where("problem is null").groupBy(*key).agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    again = F.when(F.col("id") > F.col("first_id"), "repeated_key")
    return judged.join(repeated, key, "left").select(*ledger.columns, F.coalesce("problem", again).alias("problem"))
