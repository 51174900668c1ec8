"""Star schema: staged events, the product and date dimensions and the event fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import utc_date_id

# Default calendar of the date dimension, inclusive.
DIM_DATES_START = "2020-01-01"
DIM_DATES_END = "2030-12-31"


def stage_events(ledger: DataFrame) -> DataFrame:
    """Lake events plus ``date_id``, their UTC calendar day as ``yyyy-MM-dd`` text.

    ``ledger`` holds each id once.  A narrow projection: it fuses into the scan's
    whole-stage codegen and prunes every other column.
    """
    return ledger.select(
        "id",
        "event_id",
        "product_id",
        "event_type",
        "quantity",
        "created_at",
        "organization_id",
        utc_date_id("created_at").alias("date_id"),
    )


def dim_products(products: DataFrame) -> DataFrame:
    """The product dimension: every product, ``id`` renamed ``product_id``, ``unit`` dropped."""
    return products.select(
        F.col("id").alias("product_id"), "name", "sku", "created_at", "organization_id"
    )


def dim_dates(
    spark: SparkSession, start: str = DIM_DATES_START, end: str = DIM_DATES_END
) -> DataFrame:
    """An inclusive calendar with parts, the full English day name and a weekend flag.

    Days come from ``spark.range`` so the calendar is generated in parallel rather
    than exploded from one row.
    """
    first = dt.date.fromisoformat(start)
    days = (dt.date.fromisoformat(end) - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return (
        spark.range(days)
        .select(d.alias("d"))
        .select(
            F.date_format("d", "yyyy-MM-dd").alias("date_id"),
            F.year("d").alias("year"),
            F.month("d").alias("month"),
            F.dayofmonth("d").alias("day"),
            F.quarter("d").alias("quarter"),
            F.date_format("d", "EEEE").alias("day_of_week"),
            F.dayofweek("d").isin(1, 7).alias("is_weekend"),
        )
    )


def fact_events(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Staged events joined to their product on (product, tenant); orphans drop out.

    An inner equi-join on both keys: a NULL tenant, an unknown product or another
    tenant's product finds no partner.  Catalyst and AQE pick broadcast or
    sort-merge from the product table's measured size.
    """
    keys = products.select(F.col("id").alias("product_id"), "organization_id")
    return staged.join(keys, ["product_id", "organization_id"], "inner").select(
        "event_id",
        "product_id",
        "date_id",
        "event_type",
        "quantity",
        "created_at",
        "organization_id",
    )


def materialize_warehouse(
    spark: SparkSession, ledger: DataFrame, products: DataFrame, out_root: str
) -> DataFrame:
    """Rebuild both dimensions and the fact under ``out_root`` and report row counts.

    Each table is overwritten in full and exposed to SQL users as a temporary view
    (``stg_inventory_events`` stays a view, as staging is not stored).
    """
    staged = stage_events(ledger)
    staged.createOrReplaceTempView("stg_inventory_events")
    built = {
        "dim_products": dim_products(products),
        "dim_dates": dim_dates(spark),
        "fact_inventory_events": fact_events(staged, products),
    }
    counts = []
    for name, df in built.items():
        path = f"{out_root}/{name}"
        df.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        stored.createOrReplaceTempView(name)
        counts.append(stored.groupBy().agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        ))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
