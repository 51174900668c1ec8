"""Demand models: training series, a closed-form trend plus weekday fit, forecasts and scores.

The model of a product is ``y = level[weekday] + slope * t`` with ``t`` the days since
its first training date: a linear trend plus weekly seasonality.  On daily data a
weekly Fourier series of order 3 plus an intercept spans exactly the seven weekday
levels, so this is the least-squares fit of the trend-plus-weekly form.  It is
computed from exact integer sums per product and weekday, without joining the series
to itself, so a task holds a few sums per product and never the series, and the same
rows always give the same model.  Intervals
are ``yhat +/- 1.96 * sigma`` with ``sigma`` the residual standard error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import round_even_places
from larder.schemas import K

MIN_TRAINING_ROWS = 14
Z95 = 1.959963984540054
_SUM_TYPES = {"n": "bigint", "st": "bigint", "sy": "decimal(34,6)", "stt": "bigint", "sty": "decimal(38,6)", "syy": "decimal(38,6)"}


def training_series(features: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """``(ds, y)`` per product with at least ``min_rows`` feature rows (rows, not days)."""
    counts = features.groupBy(*K).agg(F.count("*").alias("n"))
    keep = counts.where(F.col("n") >= min_rows).select(*K)
    return features.join(keep, K, "left_semi").select(
        *K, F.col("date").alias("ds"), F.col("units_sold").cast("double").alias("y")
    )


def skipped_products(features: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Products left out of training for having too few feature rows, with their counts."""
    counts = features.groupBy(*K).agg(F.count("*").alias("feature_rows"))
    return counts.where(F.col("feature_rows") < min_rows)


def _weekday(ds) -> F.Column:
    """Monday 0 to Sunday 6."""
    return ((F.dayofweek(ds) + 5) % 7).cast("int")


def _cells(rows: DataFrame, used=None, *carried) -> DataFrame:
    """Per product its first and last date, rows, and ``cells``: exact sums for each weekday.

    Days are counted from 1970-01-01 and demand is fixed-point, so the sums do not depend on
    the order in which partitions are merged.  Only rows that meet ``used`` count.  ``carried``
    are array aggregates over all rows, concatenated per product.
    """
    used = F.lit(True) if used is None else used
    day = F.unix_date("ds").cast("bigint")
    y = F.col("y").cast("decimal(24,6)")
    terms = {"n": F.lit(1).cast("bigint"), "st": day, "sy": y, "stt": day * day, "sty": day * y, "syy": y * y}
    sums = rows.dropna(subset=K).groupBy(*K, _weekday("ds").alias("w")).agg(
        F.min(F.when(used, F.col("ds"))).alias("first_date"),
        F.max(F.when(used, F.col("ds"))).alias("last_date"),
        *[F.sum(F.when(used, term)).alias(name) for name, term in terms.items()],
        *[array.alias(name) for name, array in carried],
    )
    return sums.groupBy(*K).agg(
        F.sum("n").alias("training_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sort_array(F.collect_list(F.when(F.col("n") > 0, F.struct("w", *terms)))).alias("cells"),
        *[F.flatten(F.collect_list(name)).alias(name) for name, _ in carried],
    )


def _fit(products: DataFrame, weekly: bool = True) -> DataFrame:
    """Add slope, levels (seven, Monday first) and sigma to rows of :func:`_cells`."""
    cells = F.col("cells")
    if not weekly:
        # The plain trend has one level: the cells of all weekdays make one.
        names = ["n", "st", "sy", "stt", "sty", "syy"]
        cells = F.array(F.aggregate(
            F.slice(cells, 2, 6), F.element_at(cells, 1),
            lambda a, c: F.struct(a["w"].alias("w"), *[(a[x] + c[x]).cast(_SUM_TYPES[x]).alias(x) for x in names]),
        ))
    start = F.unix_date("first_date").cast("bigint")

    def centred(c) -> F.Column:
        # Days since the first date, still exact.
        n, sy, syy = (c[x].cast("double") for x in ("n", "sy", "syy"))
        st = (c["st"] - start * c["n"]).cast("double")
        stt = (c["stt"] - 2 * start * c["st"] + start * start * c["n"]).cast("double")
        sty = (c["sty"] - start * c["sy"]).cast("double")
        return F.struct(
            c["w"].alias("w"), (st / n).alias("mt"), (sy / n).alias("my"),
            (stt - st * st / n).alias("sxx"), (sty - st * sy / n).alias("sxy"), (syy - sy * sy / n).alias("syy"),
        )

    def total(name: str) -> F.Column:
        return F.aggregate("centred", F.lit(0.0), lambda a, c: a + c[name])

    per = products.withColumn("centred", F.transform(cells, centred))
    per = per.withColumns({name: total(name) for name in ("sxx", "sxy", "syy")})
    per = per.withColumn("slope", F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0)))
    per = per.withColumn("lv", F.map_from_entries(
        F.transform("centred", lambda c: F.struct(c["w"], c["my"] - F.col("slope") * c["mt"]))
    ))
    per = per.withColumn("mean_level", F.aggregate(F.map_values("lv"), F.lit(0.0), lambda a, x: a + x) / F.size("lv"))
    if weekly:
        levels = F.transform(
            F.sequence(F.lit(0), F.lit(6)), lambda i: F.coalesce(F.element_at("lv", i), F.col("mean_level"))
        )
    else:
        levels = F.array_repeat("mean_level", 7)
    sse = F.greatest(
        F.lit(0.0),
        F.col("syy") - 2 * F.col("slope") * F.col("sxy") + F.col("slope") ** 2 * F.col("sxx"),
    )
    dof = F.col("training_rows") - F.size("centred") - 1
    sigma = F.when(dof > 0, F.sqrt(sse / dof)).otherwise(F.lit(0.0))
    return per.select(*products.columns, "slope", levels.alias("levels"), sigma.alias("sigma"))


def fit_models(series: DataFrame, weekly: bool = True) -> DataFrame:
    """Fit one model per product of ``series`` (columns K, ds, y).

    Returns K, training_rows, first_date, last_date, slope, levels (seven weekday
    levels, Monday first), sigma.  Without ``weekly`` the seven levels are equal,
    which is the plain linear trend.  An unseen weekday takes the mean of the
    fitted levels.
    """
    return _fit(_cells(series), weekly).drop("cells")


def model_json(models: DataFrame) -> DataFrame:
    """Models with their parameters serialised as one JSON text column ``model``."""
    return models.select(
        *K,
        "training_rows",
        "first_date",
        "last_date",
        F.to_json(
            F.struct(
                F.lit("weekly_trend").alias("form"),
                "first_date",
                "slope",
                F.col("levels").alias("weekday_levels"),
                "sigma",
            )
        ).alias("model"),
    )


def _yhat(ds) -> F.Column:
    """The forecast for day ``ds`` of the model in the same row."""
    return F.element_at("levels", _weekday(ds) + 1) + F.col("slope") * F.datediff(ds, "first_date")


def _with_bounds(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of rows that hold a day ``ds`` and its model, with the forecast and its bounds."""
    half = F.lit(Z95) * F.col("sigma")
    return rows.withColumn("yhat", _yhat("ds")).select(
        *columns,
        "yhat",
        (F.col("yhat") - half).alias("yhat_lower"),
        (F.col("yhat") + half).alias("yhat_upper"),
    )


def predict(models: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``yhat``, ``yhat_lower`` and ``yhat_upper`` to rows of ``dates`` (K, ds)."""
    joined = dates.join(models.select(*K, "first_date", "slope", "levels", "sigma"), K)
    return _with_bounds(joined, dates.columns)


def fit_metrics(series: DataFrame, models: DataFrame) -> DataFrame:
    """In-sample MAE and MAPE (percent, over rows with y != 0) of each model, unclipped."""
    scored = predict(models, series.select(*K, "ds", "y"))
    err = F.abs(F.col("y") - F.col("yhat"))
    return scored.groupBy(*K).agg(
        F.count("*").alias("training_rows"),
        F.avg(err).alias("mae"),
        (F.lit(100.0) * F.avg(F.when(F.col("y") != 0, err / F.col("y")))).alias("mape_pct"),
    )


def forecast_demand(models: DataFrame, days: int = 7) -> DataFrame:
    """Daily forecasts for the ``days`` days after each model's last training date."""
    ahead = models.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(days))))
    return _with_bounds(ahead.withColumn("ds", F.date_add("last_date", F.col("h"))), [*K, "ds"])


def forecast_points(forecast: DataFrame) -> DataFrame:
    """Forecast points clipped at zero and rounded to cents, ties to even on ``x * 100``."""

    def clip(c):
        return F.greatest(F.lit(0.0), round_even_places(F.col(c), 2))

    return forecast.select(
        *K,
        F.col("ds").alias("date"),
        clip("yhat").alias("predicted_units"),
        clip("yhat_lower").alias("lower_bound"),
        clip("yhat_upper").alias("upper_bound"),
    )


def holdout_backtest(series: DataFrame, test_rows: int = 7, min_rows: int = 21) -> DataFrame:
    """Hold out each product's last ``test_rows`` rows; score weekly and trend-only fits on them.

    Only products with at least ``min_rows`` rows take part.  The split is a
    ``row_number`` per product over its daily rows.  Both models come from the same sums, and
    the few held-out rows travel with them, so the series is read and sorted once.
    """
    w = Window.partitionBy(*K)
    ranked = series.select(
        *K, "ds", "y", F.count("*").over(w).alias("rows"), F.row_number().over(w.orderBy(F.desc("ds"))).alias("rn")
    ).where(F.col("rows") >= min_rows)
    held = F.collect_list(F.when(F.col("rn") <= test_rows, F.struct("ds", "y")))
    split = _cells(ranked, F.col("rn") > test_rows, ("held", held))

    def scored(rows: DataFrame, name: str, weekly: bool) -> DataFrame:
        errors = F.transform("held", lambda r: F.abs(r["y"] - _yhat(r["ds"])))
        mae = F.aggregate(errors, F.lit(0.0), lambda a, e: a + e) / F.size("held")
        return _fit(rows, weekly).withColumn(name, mae).drop("slope", "levels", "sigma")

    both = scored(scored(split, "mae_weekly", True), "mae_trend", False)
    return both.select(
        *K,
        F.col("training_rows").alias("train_rows"),
        F.size("held").cast("bigint").alias("test_rows"),
        "mae_weekly",
        "mae_trend",
        F.when(F.col("mae_trend") != 0, F.col("mae_weekly") / F.col("mae_trend")).alias("ratio"),
    )


def rolling_forecasts(features: DataFrame, last_day: DataFrame, days: int = 7) -> DataFrame:
    """What the model of each day, fitted on all earlier rows, forecast for that day.

    ``features`` holds K, date and units_sold, ``last_day`` one row with the last day to
    score.  The models are those of :func:`fit_models` refitted after every row, but their
    sums run on from row to row, so that a product costs one pass however often it is
    refitted.  Returns K, date, yhat, units_sold (0 on days without a row) and abs_error for
    the days up to ``days`` after a model's last row.
    """
    order = Window.partitionBy(*K).orderBy("date")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    first = F.min("date").over(so_far)
    rows = features.select(
        *K, "date", F.datediff("date", first).cast("decimal(10,0)").alias("t"), F.col("units_sold").cast("decimal(18,0)").alias("y"),
        _weekday("date").alias("w"), first.alias("first_date"), F.count("*").over(so_far).alias("rows"),
        F.lead("date").over(order).alias("next_date"), F.lead("units_sold").over(order).alias("next_units"),
    )
    terms = {"n": F.lit(1), "st": F.col("t"), "sy": F.col("y"), "stt": F.col("t") * F.col("t"), "sty": F.col("t") * F.col("y")}
    moments = F.array(*[
        F.struct(*[F.coalesce(F.sum(F.when(F.col("w") == day, term)).over(so_far), F.lit(0)).cast("double").alias(name) for name, term in terms.items()])
        for day in range(7)
    ])
    fitted = rows.withColumn("cells", moments).where(F.col("rows") >= MIN_TRAINING_ROWS)
    used = F.filter("cells", lambda c: c["n"] > 0)

    def total(value) -> F.Column:
        return F.aggregate(F.transform(used, value), F.lit(0.0), lambda a, x: a + x)

    sxx = total(lambda c: c["stt"] - c["st"] * c["st"] / c["n"])
    sxy = total(lambda c: c["sty"] - c["st"] * c["sy"] / c["n"])
    fitted = fitted.withColumn("sxx", sxx).withColumn("slope", F.when(F.col("sxx") > 0, sxy / F.col("sxx")).otherwise(0.0))

    def level(c) -> F.Column:
        return (c["sy"] - F.col("slope") * c["st"]) / c["n"]

    fitted = fitted.withColumn("mean_level", total(level) / F.size(used)).withColumn(
        "levels", F.transform("cells", lambda c: F.when(c["n"] > 0, level(c)).otherwise(F.col("mean_level")))
    )
    until = F.least(F.date_add("date", days), "next_date", "last_day")
    scored = fitted.crossJoin(F.broadcast(last_day.toDF("last_day"))).where(F.col("date") < until).select(
        *K, "first_date", "slope", "levels", "next_date", "next_units", F.explode(F.sequence(F.date_add("date", 1), until)).alias("ds")
    )
    yhat = F.element_at("levels", _weekday("ds") + 1) + F.col("slope") * F.datediff("ds", "first_date")
    sold = F.when(F.col("ds") == F.col("next_date"), F.col("next_units")).otherwise(0)
    return scored.select(*K, F.col("ds").alias("date"), yhat.alias("yhat"), sold.cast("bigint").alias("units_sold")).withColumn(
        "abs_error", F.abs(F.col("yhat") - F.col("units_sold"))
    )
