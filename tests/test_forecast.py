"""Features, models, forecasts and restock advice on small made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.operators import changepoint
from larder.operators import features as feat
from larder.operators import forecast as fc
from larder.operators import reports
from larder.operators import restock as rs
from larder.plans import forecast_jobs

D0 = dt.date(2026, 1, 5)  # a Monday
K = ["organization_id", "product_id"]


def _fact(spark, rows):
    return spark.createDataFrame(
        [(f"e{i}", 1, d, t, q, dt.datetime(2026, 1, 1), 1) for i, (d, t, q) in enumerate(rows)],
        "event_id STRING, product_id BIGINT, date_id STRING, event_type STRING, quantity BIGINT, "
        "created_at TIMESTAMP, organization_id BIGINT",
    )


def _series(spark, ys, start=D0, product=1):
    return spark.createDataFrame(
        [(1, product, start + dt.timedelta(days=i), float(y)) for i, y in enumerate(ys)],
        "organization_id BIGINT, product_id BIGINT, ds DATE, y DOUBLE",
    )


def test_daily_features_example(spark):
    rows = [("2026-01-05", t, q) for t, q in [("PURCHASE", 20), ("RETURN", 2), ("SALE", -5),
                                                ("DAMAGE", -1), ("WASTE", -3), ("ADJUSTMENT", -4)]]
    r = feat.daily_features(_fact(spark, rows)).first()
    assert (r["units_sold"], r["units_purchased"], r["net_delta"]) == (9, 22, 9)


def test_rolling_average_counts_rows_not_days(spark):
    rows = [("2026-01-01", "SALE", -10), ("2026-01-30", "SALE", -20)]
    got = [r["rolling_avg_7d"] for r in
           feat.rolling_demand(feat.daily_features(_fact(spark, rows))).orderBy("date").collect()]
    assert got == [10.0, 15.0]


def test_running_balance_is_the_closing_balance_of_the_day(spark):
    rows = [("2026-01-05", "PURCHASE", 50), ("2026-01-05", "PURCHASE", 30), ("2026-01-05", "SALE", -10)]
    got = [r["running_balance"] for r in reports.running_balance(_fact(spark, rows)).collect()]
    assert got == [70, 70, 70]


def test_training_needs_fourteen_rows(spark):
    short = _series(spark, [1] * 7, product=1).unionByName(_series(spark, [1] * 14, product=2))
    got = {r["product_id"] for r in fc.training_series(
        short.withColumnRenamed("ds", "date").withColumnRenamed("y", "units_sold")).collect()}
    assert got == {2}


def test_weekly_model_beats_trend_on_weekly_demand(spark):
    # 28 days from a Monday of weekly-shaped demand with noise (seed 7), as a backtest bar.
    shape = [0.8, 0.85, 0.95, 1.0, 1.3, 1.9, 1.4]
    rng = np.random.default_rng(7)
    ys = [max(1.0, 40 * shape[i % 7] + rng.normal(0, 5)) for i in range(28)]
    r = fc.holdout_backtest(_series(spark, ys)).first()
    assert (r["train_rows"], r["test_rows"]) == (21, 7)
    assert r["ratio"] < 0.7


def test_fit_is_exact_on_a_noiseless_series(spark):
    ys = [10 + 2 * (i % 7) + 0.5 * i for i in range(28)]
    models = fc.fit_models(_series(spark, ys))
    m = fc.fit_metrics(_series(spark, ys), models).first()
    assert m["mae"] == pytest.approx(0.0, abs=1e-9)
    f = fc.forecast_demand(models, days=7).orderBy("ds").collect()
    assert f[0]["ds"] == D0 + dt.timedelta(days=28)
    assert f[0]["yhat"] == pytest.approx(10 + 0 + 0.5 * 28)
    assert all(r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"] for r in f)


def test_mape_is_null_when_every_y_is_zero(spark):
    s = _series(spark, [0] * 14)
    assert fc.fit_metrics(s, fc.fit_models(s)).first()["mape_pct"] is None


def test_forecast_points_are_clipped_and_rounded(spark):
    f = spark.createDataFrame(
        [(1, 1, D0, 0.545, -1.0, 2.675)],
        "organization_id BIGINT, product_id BIGINT, ds DATE, yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE",
    )
    r = fc.forecast_points(f).first()
    # 0.545 * 100 is 54.500000000000007 and 2.675 * 100 is exactly 267.5 in binary.
    assert (r["predicted_units"], r["lower_bound"], r["upper_bound"]) == (0.55, 0.0, 2.68)


def _advice(spark, yhat, stock):
    forecast = spark.createDataFrame(
        [(1, 1, D0 + dt.timedelta(days=i), float(yhat)) for i in range(7)],
        "organization_id BIGINT, product_id BIGINT, ds DATE, yhat DOUBLE",
    )
    inv = spark.createDataFrame([(1, 1, stock)], "organization_id BIGINT, product_id BIGINT, quantity BIGINT")
    return rs.restock(forecast, inv).first()


def test_restock_formulas(spark):
    r = _advice(spark, 15, 0)
    assert (r["projected_demand_7d"], r["safety_stock"], r["recommended_order_qty"], r["urgency"]) == (
        105.0, 21, 126, "STOCKOUT")
    assert _advice(spark, 15, 500)["urgency"] == "OK"
    assert _advice(spark, 15, 1000)["recommended_order_qty"] == 0
    got = [(_advice(spark, 10, s)["days_of_stock_remaining"], _advice(spark, 10, s)["urgency"])
           for s in (34, 35, 65, 66)]
    assert got == [(3, "URGENT"), (4, "LOW"), (6, "LOW"), (7, "OK")]
    neg = _advice(spark, 10, -20)
    assert (neg["urgency"], neg["recommended_order_qty"]) == ("URGENT", 104)
    idle = _advice(spark, 0, -20)
    assert (idle["urgency"], idle["days_of_stock_remaining"], idle["recommended_order_qty"]) == ("OK", 999, 20)


def test_fleet_flags_products_without_a_model(spark):
    products = spark.createDataFrame(
        [(1, 1, "b", "S1"), (2, 1, "a", "S2")], "id BIGINT, organization_id BIGINT, name STRING, sku STRING"
    )
    inv = spark.createDataFrame([(1, 1, 12), (1, 2, 0)], "organization_id BIGINT, product_id BIGINT, quantity BIGINT")
    forecast = spark.createDataFrame(
        [(1, 1, D0, 1.0)], "organization_id BIGINT, product_id BIGINT, ds DATE, yhat DOUBLE"
    )
    fleet = rs.fleet_status(products, inv, rs.restock(forecast, inv)).orderBy("position").collect()
    assert [(r["product_id"], r["urgency"], r["current_inventory"]) for r in fleet] == [
        (2, "NO_FORECAST", 0), (1, "OK", 12)]
    assert fleet[0]["recommended_order_qty"] is None
    kpis = rs.fleet_kpis(rs.fleet_status(products, inv, rs.restock(forecast, inv))).first()
    assert (kpis["total_products"], kpis["no_forecast"], kpis["ok"], kpis["total_inventory"]) == (2, 1, 1, 12)


def test_changepoint_model_finds_a_slope_change():
    days = np.arange(20000, 20120)
    y = np.where(np.arange(120) < 60, 10 + 0.5 * np.arange(120), 40 - 0.5 * (np.arange(120) - 60))
    params = changepoint.fit_one(days, y)
    assert params["mae"] < 2.0
    assert any(abs(d) > 1e-6 for d in params["deltas"])


def test_changepoint_models_one_row_per_product(spark):
    s = _series(spark, [5 + (i % 7) for i in range(30)]).unionByName(
        _series(spark, [3] * 20, product=2))
    rows = changepoint.changepoint_models(s).collect()
    assert sorted((r["product_id"], r["training_rows"]) for r in rows) == [(1, 30), (2, 20)]
    assert all(r["mae"] >= 0 for r in rows)


def test_series_fitted_together_equal_series_fitted_alone():
    days = np.arange(20000, 20090)
    rng = np.random.default_rng(5)
    series = [(days[:n], rng.poisson(4 + days[:n] % 7).astype(float)) for n in (14, 20, 60, 90)]
    for alone, together in zip([changepoint.fit_one(*one) for one in series], changepoint.fit_many(series)):
        assert len(alone["deltas"]) == len(together["deltas"])
        assert together["deltas"] == pytest.approx(alone["deltas"], abs=1e-12)
        assert together["mae"] == pytest.approx(alone["mae"])


def test_rolling_forecasts_equal_daily_refits(spark):
    # Invented sales of two products, one with gaps of more than a week.
    start = dt.date(2025, 1, 6)
    days = [*((1, i) for i in range(40)), *((2, i) for i in [*range(0, 32, 2), 45, 46, 60])]
    rows = [(1, p, start + dt.timedelta(i), (i * 7 + p) % 11 + i // 5) for p, i in days]
    features = spark.createDataFrame(rows, "organization_id long, product_id long, date date, units_sold long")
    last_day = spark.createDataFrame([(start + dt.timedelta(50),)], "day date")
    got = {(r["product_id"], r["date"]): r for r in fc.rolling_forecasts(features, last_day).collect()}
    sold = {(p, d): y for _, p, d, y in rows}
    want = {}
    for i in (13, 14, 33, 38, 40, 47, 50):
        day = start + dt.timedelta(i)
        models = fc.fit_models(fc.training_series(features.where(F.col("date") < F.lit(day))))
        want |= {(r["product_id"], day): r["yhat"] for r in fc.forecast_demand(models).where(F.col("ds") == F.lit(day)).collect()}
        assert {k for k in got if k[1] == day} == {k for k in want if k[1] == day}
    assert want and all(abs(got[k]["yhat"] - v) < 1e-9 for k, v in want.items())
    assert all(r["units_sold"] == sold.get(k, 0) and r["abs_error"] == abs(r["yhat"] - r["units_sold"]) for k, r in got.items())


@pytest.mark.parametrize("step", [
    fc.holdout_backtest,
    lambda series: fc.forecast_demand(fc.fit_models(series)),
    lambda series: fc.forecast_points(fc.forecast_demand(fc.fit_models(series), days=14)),
    fc.fit_models,
])
def test_models_come_from_sums_without_joins(spark, capsys, step):
    step(_series(spark, [5 + (i % 7) for i in range(28)])).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Join" not in plan


def test_stored_models_are_read_back_not_fitted_again(spark, capsys):
    series = _series(spark, [5 + (i % 7) for i in range(28)])
    models = forecast_jobs.stored_models(spark, series)
    models.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert models.collect() == fc.fit_models(series).collect()
