"""Jobs from features to forecasts, restock advice, the fleet view and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import features as feat
from larder.operators import forecast as fc
from larder.operators import changepoint, registry, restock, stock, warehouse
from larder.workspace import materialize, run_dir
from larder.schemas import K
from larder.sources.tables import Tables


def _rolling(t: Tables) -> DataFrame:
    fact = warehouse.fact_events(warehouse.stage_events(t.ledger()), t.products)
    return feat.rolling_demand(feat.daily_features(fact))


def _stored_features(spark: SparkSession, t: Tables) -> DataFrame:
    return feat.feature_store(
        spark, _rolling(t), t.organizations, run_dir(spark, "feature_store")
    )


def series_of(spark: SparkSession, t: Tables) -> DataFrame:
    """Training series of the active tenants' stored features."""
    return fc.training_series(_stored_features(spark, t))


def stored_models(spark: SparkSession, series: DataFrame) -> DataFrame:
    """The models of ``series``, stored first: the steps that join them only read them back."""
    return materialize(fc.fit_models(series), spark, "models")


def feature_store(spark: SparkSession, root: str) -> DataFrame:
    """Store rolling features of active tenants partitioned by tenant and read them back."""
    return _stored_features(spark, Tables(spark, root))


def _report_skipped(spark: SparkSession, features: DataFrame) -> None:
    """Write the products training skips, with their row counts, beside the run."""
    fc.skipped_products(features).write.parquet(f"{run_dir(spark, 'training_report')}/skipped")


def training_series(spark: SparkSession, root: str) -> DataFrame:
    """Training series of products with at least fourteen feature rows; skipped ones are reported."""
    stored = _stored_features(spark, Tables(spark, root))
    _report_skipped(spark, stored)
    return fc.training_series(stored)


def fit_demand_models(spark: SparkSession, root: str) -> DataFrame:
    """One trend-plus-weekday model per qualifying product, parameters as JSON."""
    return fc.model_json(fc.fit_models(series_of(spark, Tables(spark, root))))


def fit_metrics(spark: SparkSession, root: str) -> DataFrame:
    """In-sample MAE and MAPE of every model."""
    series = series_of(spark, Tables(spark, root))
    return fc.fit_metrics(series, fc.fit_models(series))


def forecast_demand(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day forecasts after each product's last training date."""
    return fc.forecast_demand(fc.fit_models(series_of(spark, Tables(spark, root))), days=7)


def forecast_points(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-day forecast points, clipped at zero and rounded to cents."""
    models = fc.fit_models(series_of(spark, Tables(spark, root)))
    return fc.forecast_points(fc.forecast_demand(models, days=14))


def holdout_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Weekly versus trend-only MAE on each product's last seven days."""
    return fc.holdout_backtest(series_of(spark, Tables(spark, root)))


def _advice(spark: SparkSession, t: Tables, models: DataFrame) -> tuple[DataFrame, DataFrame]:
    # Stored as well, since advice and fleet view both join it.
    inventory = materialize(stock.current_inventory(t.products, t.ledger()), spark, "inventory")
    forecast = fc.forecast_demand(models, days=7)
    return inventory, restock.restock(forecast, inventory)


def restock_advice(spark: SparkSession, root: str) -> DataFrame:
    """Demand, safety stock, order quantity, days of cover and urgency per modelled product."""
    t = Tables(spark, root)
    return _advice(spark, t, stored_models(spark, series_of(spark, t)))[1]


def fleet_status(spark: SparkSession, root: str) -> DataFrame:
    """Every product by name with stock and restock advice."""
    t = Tables(spark, root)
    inventory, advice = _advice(spark, t, stored_models(spark, series_of(spark, t)))
    return restock.fleet_status(t.products, inventory, advice)


def fleet_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Fleet counts and stock per tenant."""
    return restock.fleet_kpis(fleet_status(spark, root))


def _train(spark: SparkSession, t: Tables, registry_root: str) -> DataFrame:
    stored = _stored_features(spark, t)
    _report_skipped(spark, stored)
    series = fc.training_series(stored)
    models = stored_models(spark, series)
    metrics = materialize(fc.fit_metrics(series, models), spark, "metrics")
    return registry.register_models(spark, registry_root, models, metrics)


def skipped_training_products(spark: SparkSession, root: str) -> DataFrame:
    """Products that training skips for having fewer than fourteen feature rows."""
    t = Tables(spark, root)
    return fc.skipped_products(_stored_features(spark, t))


def train_demand_models(spark: SparkSession, root: str) -> DataFrame:
    """Daily retraining from an empty registry: features, fit, score, register as champion."""
    t = Tables(spark, root)
    reg = run_dir(spark, "registry")
    _train(spark, t, reg)
    view = registry.registry_view(spark, reg)
    return view.select(*K, "version", "is_champion", "training_rows", "mae", "mape_pct")


def register_models(spark: SparkSession, root: str) -> DataFrame:
    """Run training twice from an empty registry; each run adds a champion version."""
    t = Tables(spark, root)
    reg = run_dir(spark, "registry")
    _train(spark, t, reg)
    _train(spark, t, reg)
    return registry.registry_view(spark, reg).select(
        *K, "version", "is_champion", "training_rows"
    )


def rollback_models(spark: SparkSession, root: str) -> DataFrame:
    """Register two versions, then roll odd products to an unknown version and all to version 1."""
    t = Tables(spark, root)
    reg = run_dir(spark, "registry")
    _train(spark, t, reg)
    _train(spark, t, reg)
    products = registry.read_registry(spark, reg).select(*K).distinct()
    requests = products.where(F.col("product_id") % 2 == 1).select(
        *K, F.lit(99999).alias("requested_version"), F.lit(1).alias("request_seq")
    ).unionByName(
        products.select(*K, F.lit(1).alias("requested_version"), F.lit(2).alias("request_seq"))
    )
    decided = registry.rollback_models(spark, reg, requests)
    return decided.join(registry.champions(spark, reg), K).select(
        *K,
        F.col("requested_version").cast("int").alias("requested_version"),
        "accepted",
        F.col("champion_version").cast("int").alias("champion_version"),
    )


def changepoint_demand_models(spark: SparkSession, root: str) -> DataFrame:
    """Per-product models with an L1-penalised piecewise-linear trend plus weekly terms."""
    return changepoint.changepoint_models(series_of(spark, Tables(spark, root)))


def forecast_accuracy_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Each day's forecast by the model that was champion then, beside the units sold."""
    t = Tables(spark, root)
    fact = warehouse.fact_events(warehouse.stage_events(t.ledger()), t.products)
    return fc.rolling_forecasts(_stored_features(spark, t), fact.agg(F.to_date(F.max("date_id"))))
