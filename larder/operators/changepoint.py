"""Demand models with a piecewise-linear trend whose slope changes are L1-penalised.

This is the trend form of the additive forecasting model of Taylor and Letham
("Forecasting at Scale", The American Statistician, 2018): a linear trend whose
slope may change at candidate points spread over the first 80% of the history, a
Laplace prior on the changes (an L1 penalty, so most changes are exactly zero), and
an order-3 weekly Fourier series.  A task fits its products by coordinate descent in
NumPy, hundreds of them at a time, since the coefficients of one product are too few to
repay a NumPy call.  A product's series is one row of daily values, bounded by the
calendar span, not by event volume.  The series are spread over a fixed number of tasks
first, since the work is CPU-bound while the data is small.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.schemas import K
from larder.workspace import task_count

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR_SCALE = 0.05
TREND_PRIOR_SCALE = 5.0
SEASONALITY_PRIOR_SCALE = 10.0
WEEKLY_ORDER = 3
SWEEPS = 100
NOISE_ROUNDS = 2
TOLERANCE = 1e-4
# Series fitted together.
CHUNK = 512

OUTPUT_SCHEMA = (
    "organization_id BIGINT, product_id BIGINT, training_rows BIGINT, first_date DATE, "
    "last_date DATE, changepoints INT, mae DOUBLE, model STRING"
)


def _weekly(days: np.ndarray) -> np.ndarray:
    cols = []
    for k in range(1, WEEKLY_ORDER + 1):
        angle = 2.0 * np.pi * k * days / 7.0
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols)


def _coordinate_descent(gram, xty, penalty, beta):
    """Minimise 0.5 b'Gb - b'c + sum(penalty * |b|) for many products by cyclic coordinate descent.

    The first axis counts products.  Each sweep costs O(p^2) a product for p columns, whatever
    the series length; a product takes part until its coefficients settle.
    """
    result = beta.copy()
    active = np.arange(len(beta))
    rows, beta = np.ascontiguousarray(gram.transpose(1, 0, 2)), beta.T.copy()
    xty, penalty, diag = xty.T, penalty.T, np.einsum("jbj->jb", rows)
    for _ in range(SWEEPS):
        moved = np.zeros(len(active))
        for j in range(len(beta)):
            rho = xty[j] - np.einsum("bi,ib->b", rows[j], beta) + diag[j] * beta[j]
            new = np.sign(rho) * np.maximum(np.abs(rho) - penalty[j], 0.0) / diag[j]
            moved = np.maximum(moved, np.abs(new - beta[j]))
            beta[j] = new
        going = moved >= TOLERANCE
        if not going.all():
            result[active[~going]] = beta[:, ~going].T
            active, rows, beta = active[going], rows[:, going], beta[:, going]
            xty, penalty, diag = xty[:, going], penalty[:, going], diag[:, going]
        if not len(active):
            break
    result[active] = beta.T
    return result


def _design(days: np.ndarray, y: np.ndarray) -> dict:
    """The regression of one series, and its fit without slope changes."""
    order = np.argsort(days)
    days, y = days[order].astype(float), y[order].astype(float)
    n = len(y)
    span = max(days[-1] - days[0], 1.0)
    t = (days - days[0]) / span
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    n_cp = min(N_CHANGEPOINTS, max(int(np.floor(CHANGEPOINT_RANGE * (n - 1))), 0))
    if n_cp > 0:
        hist = t[: max(int(np.ceil(CHANGEPOINT_RANGE * n)), 1)]
        cps = np.linspace(0, len(hist) - 1, n_cp + 1).round().astype(int)[1:]
        s = np.unique(hist[cps])
    else:
        s = np.array([])
    hinge = np.clip(t[:, None] - s[None, :], 0.0, None) if len(s) else np.zeros((n, 0))
    x = np.column_stack([np.ones(n), t, _weekly(days), hinge])
    free = x.shape[1] - hinge.shape[1]
    # Gaussian priors of the model (sd 5 on the trend, 10 on seasonality) become a
    # ridge term, which also keeps weekdays a short series never saw identifiable.
    prior_sd = np.array([TREND_PRIOR_SCALE] * 2 + [SEASONALITY_PRIOR_SCALE] * (free - 2))
    xf = x[:, :free]
    base = np.linalg.solve(xf.T @ xf + np.diag(1.0 / prior_sd**2), xf.T @ ys)
    resid = ys - xf @ base
    sigma2 = max(float(resid @ resid) / max(n - free, 1), 1e-6)
    return {"days": days, "y": y, "span": span, "scale": scale, "ys": ys, "s": s, "x": x, "free": free, "prior_sd": prior_sd, "base": base, "sigma2": sigma2}


def fit_many(series: list[tuple[np.ndarray, np.ndarray]]) -> list[dict]:
    """Fit each series given its day numbers (days since 1970-01-01) and demand."""
    fits = [_design(days, y) for days, y in series]
    width = max((f["x"].shape[1] for f in fits), default=0)
    # Series with fewer slope changes get columns whose coefficients stay 0.
    gram = np.tile(np.eye(width), (len(fits), 1, 1))
    xty, beta = np.zeros((2, len(fits), width))
    for i, f in enumerate(fits):
        p = f["x"].shape[1]
        gram[i, :p, :p] = f["x"].T @ f["x"]
        xty[i, :p] = f["x"].T @ f["ys"]
        beta[i, : f["free"]] = f["base"]
    # The noise level and the coefficients are estimated in turn: the penalties scale
    # with the residual variance of the previous fit (a few rounds settle it).
    for _ in range(NOISE_ROUNDS):
        ridged, penalty = gram.copy(), np.zeros_like(xty)
        for i, f in enumerate(fits):
            free = np.arange(f["free"])
            ridged[i, free, free] += f["sigma2"] / f["prior_sd"] ** 2
            # Laplace prior on slope changes: an L1 penalty weighted by the noise level.
            penalty[i, f["free"] : f["x"].shape[1]] = f["sigma2"] / CHANGEPOINT_PRIOR_SCALE
        beta = _coordinate_descent(ridged, xty, penalty, beta)
        for i, f in enumerate(fits):
            f["beta"] = beta[i, : f["x"].shape[1]]
            f["fitted"] = f["x"] @ f["beta"]
            resid = f["ys"] - f["fitted"]
            f["sigma2"] = max(float(resid @ resid) / max(len(resid) - f["free"], 1), 1e-6)
    return [_parameters(f) for f in fits]


def _parameters(f: dict) -> dict:
    beta, error = f["beta"], f["y"] - f["fitted"] * f["scale"]
    return {
        "first_day": float(f["days"][0]),
        "span": float(f["span"]),
        "y_scale": f["scale"],
        "intercept": float(beta[0]),
        "slope": float(beta[1]),
        "weekly": beta[2 : f["free"]].tolist(),
        "changepoints": f["s"].tolist(),
        "deltas": beta[f["free"] :].tolist(),
        "sigma": float(np.sqrt(np.mean(error**2))),
        "mae": float(np.mean(np.abs(error))),
    }


def fit_one(days: np.ndarray, y: np.ndarray) -> dict:
    """Fit one series given its day numbers (days since 1970-01-01) and demand."""
    return fit_many([(days, y)])[0]


def _fit_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), CHUNK):
            part = batch.iloc[start : start + CHUNK]
            fits = fit_many([(np.asarray(d), np.asarray(y, dtype=float)) for d, y in zip(part["days"], part["ys"])])
            yield part.drop(columns=["days", "ys"]).assign(
                changepoints=[sum(abs(d) > 1e-9 for d in f["deltas"]) for f in fits],
                mae=[f["mae"] for f in fits],
                model=[json.dumps(f, sort_keys=True) for f in fits],
            )


def changepoint_models(series: DataFrame) -> DataFrame:
    """Fit a changepoint trend plus weekly model per product of ``series`` (K, ds, y)."""
    spread = series.select(*K, "ds", "y").repartition(task_count(series.sparkSession), *K)
    days = spread.groupBy(*K).agg(
        F.count("*").alias("training_rows"), F.min("ds").alias("first_date"), F.max("ds").alias("last_date"),
        F.sort_array(F.collect_list(F.struct(F.unix_date("ds").alias("day"), "y"))).alias("points"),
    )
    return days.select(
        *K, "training_rows", "first_date", "last_date", F.col("points.day").alias("days"), F.col("points.y").alias("ys")
    ).mapInPandas(_fit_rows, OUTPUT_SCHEMA)
