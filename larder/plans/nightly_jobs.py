"""The nightly run: bring lake, warehouse, features and models up to date, then advise.

Everything lives in one store (see :mod:`larder.sources.store`), and each night goes on from
what the one before left: it exports only ledger rows that are new, adds their facts, and
adds them to the stored daily sums instead of reading old events again.  An event counts on
the day of its ``created_at``, however late it arrives.  Every step commits all its tables at
once, so a night that was stopped goes on after its last step and does nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators import features as feat
from larder.operators import forecast as fc
from larder.operators import quality, registry, reports, restock, stock, warehouse
from larder.schemas import K, LAKE_COLUMNS, LAKE_EVENTS
from larder.sources import lake
from larder.sources.store import TableStore
from larder.workspace import materialize


def stored(store: TableStore, name: str, schema: str) -> DataFrame:
    """Table ``name`` of the store, empty before its first row."""
    return store.read(name) if name in store else store.spark.createDataFrame([], schema)


def export(store: TableStore, batch: str, ledger: DataFrame) -> None:
    """Add the ledger rows above the highest exported id to the lake, one file per tenant and day."""
    mark = stored(store, "export_mark", "last_id BIGINT").agg(F.max("last_id")).first()[0]
    new = ledger if mark is None else ledger.where(F.col("id") > mark)
    folder = f"{store.root}/data/lake/{uuid.uuid4().hex}"
    lake.write_lake(lake.scan_ledger(new), folder, mode="errorifexists")
    rows, last = lake.scan_lake(store.spark, folder).agg(F.count("*"), F.max("id")).first()
    report = store.spark.createDataFrame([(batch, rows)], "batch STRING, rows_exported BIGINT")
    changed = {"exports": report}
    if rows:
        changed["export_mark"] = store.spark.createDataFrame([(last,)], "last_id BIGINT")
    store.commit(batch, append=changed, written={"lake": (folder, LAKE_EVENTS.toDDL())})


def refresh(store: TableStore, batch: str, products: DataFrame, since: int) -> None:
    """Add what the lake gained after version ``since`` to facts, daily features and stock.

    Events whose product is unknown wait in ``unmatched_events`` and are tried again every night.
    """
    new = store.added("lake", since).select(*LAKE_COLUMNS)
    waiting = stored(store, "unmatched_events", LAKE_EVENTS.toDDL()).select(*LAKE_COLUMNS)
    staged = warehouse.stage_events(new.unionByName(waiting))
    # Stored where the commit below leaves them, so that they are written once.
    folder, columns = store.write("fact_inventory_events", warehouse.fact_events(staged, products))
    facts = store.spark.read.schema(columns).parquet(folder)
    known = products.select(F.col("id").alias("product_id"), "organization_id")
    unmatched = staged.join(known, ["product_id", "organization_id"], "left_anti").select(*LAKE_COLUMNS)
    daily = feat.daily_features(facts)
    if "features" in store:
        # All three figures are sums, so a day's late rows simply add to it.
        both = store.features.select(*daily.columns).unionByName(daily)
        figures = [c for c in daily.columns if c not in (*K, "date")]
        daily = both.groupBy(*K, "date").agg(*(F.sum(c).cast("bigint").alias(c) for c in figures))
    before = stored(store, "inventory", "organization_id BIGINT, product_id BIGINT, quantity BIGINT")
    store.commit(
        batch,
        written={"fact_inventory_events": (folder, columns)},
        replace={
            "dim_products": warehouse.dim_products(products), "dim_dates": warehouse.dim_dates(store.spark),
            "features": feat.rolling_demand(daily), "unmatched_events": unmatched, "inventory": stock.update_state(before, new),
        },
    )


def check(store: TableStore, batch: str) -> None:
    """Run the warehouse's data tests and keep their report; failures don't stop the night."""
    report = quality.run_data_tests(store.fact_inventory_events, store.dim_products)
    store.commit(batch, append={"data_tests": report.withColumn("batch", F.lit(batch))})


def train(store: TableStore, batch: str, organizations: DataFrame) -> None:
    """Fit every product of active tenants with enough history and register the fits as champions."""
    active = reports.active_tenants(organizations)
    features = store.features.join(active, "organization_id", "left_semi")
    series = fc.training_series(features)
    models = materialize(fc.fit_models(series), store.spark, "models")
    versions, promotions = model_versions(store)
    fits = registry.next_versions(models, fc.fit_metrics(series, models), versions, registry.next_seq(versions, promotions))
    skipped = fc.skipped_products(features).withColumn("batch", F.lit(batch))
    store.commit(batch, append={"models": fits, "skipped_products": skipped})


def run_night(store: TableStore, night: str, ledger: DataFrame, products: DataFrame, organizations: DataFrame) -> None:
    """Do all steps of ``night`` that are not committed yet; ``ledger`` holds each id once."""
    done = store.version_of
    if done(f"{night}/export") is None:
        export(store, f"{night}/export", ledger)
    if done(f"{night}/refresh") is None:
        refresh(store, f"{night}/refresh", products, done(f"{night}/export") - 1)
    if done(f"{night}/check") is None:
        check(store, f"{night}/check")
    if done(f"{night}/train") is None:
        train(store, f"{night}/train", organizations)


def model_versions(store: TableStore) -> tuple[DataFrame, DataFrame]:
    """All model versions and all rollbacks in the store."""
    return stored(store, "models", registry.REGISTRY_SCHEMA), stored(store, "promotions", registry.PROMOTION_SCHEMA)


def roll_back(store: TableStore, batch: str, requests: DataFrame) -> None:
    """Make requested earlier versions champion (K, requested_version, request_seq); log every request."""
    versions, promotions = model_versions(store)
    decided = materialize(registry.decide_rollbacks(requests, versions), store.spark, "rollbacks")
    accepted = registry.new_promotions(decided, registry.next_seq(versions, promotions))
    store.commit(batch, append={"promotions": accepted, "rollback_requests": decided})


def champion_advice(store: TableStore) -> DataFrame:
    """Restock advice from each product's champion model, with its versions and forecast start."""
    versions, promotions = model_versions(store)
    champions = registry.champion_models(versions, promotions)
    advice = restock.restock(fc.forecast_demand(champions, days=7), store.inventory)
    counts = versions.groupBy(*K).agg(F.count("*").alias("versions"))
    return counts.join(champions, K).join(advice, K).select(
        *K, "versions", F.col("version").alias("champion_version"), F.date_add("last_date", 1).alias("forecast_from"),
        "current_inventory", "recommended_order_qty", "urgency",
    )
