"""Daily demand forecasting and backtesting.

The model is least squares with a linear trend in the day number and one
intercept per ISO weekday. Its fit is closed-form in grouped sums, so it runs
as two aggregations for any number of series (a series is identified by its
key columns) and never collects data:

    per (series, weekday g): n_g, mean day tbar_g, mean value ybar_g and the
    centred sums Sxx_g, Sxy_g, Syy_g; summed over the weekdays present:

    slope    = Sxy / Sxx                      (0 when Sxx = 0)
    forecast = ybar_g + slope * (t - tbar_g)
    sigma^2  = max(Syy - slope * Sxy, 0) / (n - G - 1)
    bounds   = forecast -/+ z * sigma * sqrt(1 + 1/n_g + (t - tbar_g)^2 / Sxx)

A weekday absent from training uses the series means and 1/n. With no
residual degrees of freedom sigma is 0 and the bounds equal the forecast.
Steps are consecutive calendar days after the model's anchor date (the last
training date unless given), so absent days never shift the calendar.
"""

from __future__ import annotations

import datetime as dt
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAY = "_day"


def z_value(level: float) -> float:
    """Two-sided standard normal quantile for an interval ``level``."""
    return NormalDist().inv_cdf(0.5 + level / 2.0)


def _k(keys) -> list[str]:
    return list(keys or ())


def fit(series: DataFrame, ts: str = "target_ts", target: str = "total_requests", keys=()) -> DataFrame:
    """Trains one model per series. Returns the model as a DataFrame with one
    row per (series keys, weekday 1..7); NULL times or values are skipped."""
    keys = _k(keys)
    pts = series.where(F.col(ts).isNotNull() & F.col(target).isNotNull()).select(
        *keys,
        F.col(ts).cast("date").alias(_DAY),
        F.col(target).cast("double").alias("y"),
    )
    pts = pts.withColumns({"t": F.unix_date(_DAY).cast("double"), "g": (F.weekday(_DAY) + 1).cast("int")})
    by_g = pts.groupBy(*keys, "g").agg(
        F.count(F.lit(1)).alias("n_g"),
        F.avg("t").alias("tbar_g"),
        F.avg("y").alias("ybar_g"),
        F.regr_sxx("y", "t").alias("sxx_g"),
        F.regr_sxy("y", "t").alias("sxy_g"),
        F.regr_syy("y", "t").alias("syy_g"),
        F.max(_DAY).alias("last_g"),
    )
    series_level = by_g.groupBy(*keys).agg(
        F.sum("n_g").alias("n"),
        F.count(F.lit(1)).alias("weekdays"),
        F.sum("sxx_g").alias("sxx"),
        F.sum("sxy_g").alias("sxy"),
        F.sum("syy_g").alias("syy"),
        (F.sum(F.col("n_g") * F.col("tbar_g")) / F.sum("n_g")).alias("tbar"),
        (F.sum(F.col("n_g") * F.col("ybar_g")) / F.sum("n_g")).alias("ybar"),
        F.max("last_g").alias("last_date"),
    )
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))
    dof = F.col("n") - F.col("weekdays") - 1
    resid = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    series_level = series_level.withColumn("slope", slope).withColumn(
        "sigma", F.when(dof > 0, F.sqrt(resid / dof)).otherwise(F.lit(0.0))
    )
    all_g = series_level.withColumn("g", F.explode(F.sequence(F.lit(1), F.lit(7))))
    model = all_g.join(by_g.select(*keys, "g", "n_g", "tbar_g", "ybar_g"), [*keys, "g"], "left")
    return model.select(
        *keys,
        "g",
        F.coalesce("n_g", "n").alias("n_g"),
        F.coalesce("tbar_g", "tbar").alias("tbar_g"),
        F.coalesce("ybar_g", "ybar").alias("ybar_g"),
        "n",
        "slope",
        "sxx",
        "sigma",
        "last_date",
    )


def predict(
    model: DataFrame,
    periods: int = 14,
    level: float = 0.95,
    keys=(),
    anchor: Column | None = None,
) -> DataFrame:
    """The next ``periods`` daily steps of every series in ``model``:
    (keys, ts, forecast, lower_bound, upper_bound). ``anchor`` (a date
    expression over the model) overrides the day the steps start after."""
    keys = _k(keys)
    z = z_value(level)
    start = (anchor if anchor is not None else F.col("last_date")).alias("_anchor")
    heads = model.select(*keys, start).distinct()
    steps = heads.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step"), "_anchor")
    steps = steps.withColumn(_DAY, F.date_add("_anchor", F.col("step")))
    steps = steps.withColumn("g", (F.weekday(_DAY) + 1).cast("int"))
    j = steps.join(model, [*keys, "g"])
    dt_ = F.unix_date(_DAY).cast("double") - F.col("tbar_g")
    forecast = F.col("ybar_g") + F.col("slope") * dt_
    leverage = F.when(F.col("sxx") > 0, dt_ * dt_ / F.col("sxx")).otherwise(F.lit(0.0))
    se = F.col("sigma") * F.sqrt(1.0 + 1.0 / F.col("n_g") + leverage)
    return j.select(
        *keys,
        F.col(_DAY).cast("timestamp_ntz").alias("ts"),
        forecast.alias("forecast"),
        (forecast - F.lit(z) * se).alias("lower_bound"),
        (forecast + F.lit(z) * se).alias("upper_bound"),
    )


def forecast_results(
    series: DataFrame,
    periods: int = 14,
    generated_at: dt.datetime | None = None,
    level: float = 0.95,
    model: DataFrame | None = None,
) -> DataFrame:
    """A dated forecast with bounds and a run stamp, from a series of
    (target_ts, total_requests) or a trained ``model``."""
    model = model if model is not None else fit(series)
    stamp = F.lit(generated_at).cast("timestamp_ntz") if generated_at else F.localtimestamp()
    return predict(model, periods, level).select(
        F.col("ts").cast("date").alias("forecast_date"),
        F.col("forecast").alias("predicted_requests"),
        "lower_bound",
        "upper_bound",
        stamp.alias("generated_at"),
    )


def holdout_window(daily_totals_df: DataFrame, days: int = 60) -> DataFrame:
    """The last ``days`` calendar days ending on the latest date (one row)."""
    return daily_totals_df.agg(F.max("target_date").alias("max_date")).select(
        "max_date",
        F.date_sub("max_date", days - 1).alias("test_start"),
        F.col("max_date").alias("test_end"),
        F.lit(days).cast("int").alias("test_horizon_days"),
    )


def split_series(daily_totals_df: DataFrame, config: DataFrame) -> DataFrame:
    """The training series with an ``in_training`` flag (date strictly before
    the holdout start). ``config`` is the one-row holdout window."""
    j = daily_totals_df.join(F.broadcast(config.select("test_start")), how="cross")
    return j.select(
        F.col("target_date").cast("timestamp_ntz").alias("target_ts"),
        F.col("total_requests").cast("double").alias("total_requests"),
        (F.col("target_date") < F.col("test_start")).alias("in_training"),
    )


def backtest_model(daily_totals_df: DataFrame, config: DataFrame) -> DataFrame:
    """Evaluation model: trained only on days before the holdout."""
    train = split_series(daily_totals_df, config).where("in_training")
    return fit(train)


def backtest_predictions(daily_totals_df: DataFrame, days: int = 60, config: DataFrame | None = None) -> DataFrame:
    """Point predictions for ``days`` consecutive days after the last training date."""
    config = config if config is not None else holdout_window(daily_totals_df, days)
    return predict(backtest_model(daily_totals_df, config), days).select(
        F.col("ts").cast("date").alias("date"), F.col("forecast").alias("predicted_requests")
    )


def backtest_daily(daily_totals_df: DataFrame, config: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each holdout day with an actual, next to its prediction (NULL if none)."""
    holdout = daily_totals_df.join(
        F.broadcast(config.select("test_start", "test_end")),
        F.col("target_date").between(F.col("test_start"), F.col("test_end")),
    )
    actual = holdout.select(F.col("target_date").alias("date"), F.col("total_requests").alias("actual_requests"))
    extra = [c for c in predictions.columns if c != "date"]
    return actual.join(predictions, "date", "left").select("date", "actual_requests", *extra)


def error_metrics(pairs: DataFrame, actual: str = "actual_requests", predicted: str = "predicted_requests", keys=()) -> DataFrame:
    """Days with a prediction, MAE, RMSE and MAPE in percent (zero actuals
    leave MAPE only)."""
    e = F.col(predicted) - F.col(actual)
    return (
        pairs.where(F.col(predicted).isNotNull())
        .groupBy(*_k(keys))
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.avg(F.abs(e)).alias("mae"),
            F.sqrt(F.avg(e * e)).alias("rmse"),
            (F.avg(F.when(F.col(actual) != 0, F.abs(e) / F.col(actual))) * 100.0).alias("mape_percent"),
        )
    )


def rolling_origin_backtest(daily_totals_df: DataFrame, origins: int = 6, horizon: int = 14) -> DataFrame:
    """Scores the model from several forecast origins: origin k is the latest
    date minus horizon * k days; each trains on dates up to the origin and
    predicts the ``horizon`` days after it. All origins fit in one pass, the
    origin being a series key."""
    latest = daily_totals_df.agg(F.max("target_date").alias("_max"))
    origin_rows = latest.select(
        F.explode(F.sequence(F.lit(1), F.lit(origins))).alias("k"), "_max"
    ).select(F.date_sub("_max", F.col("k") * horizon).alias("origin_date"))
    train = daily_totals_df.join(F.broadcast(origin_rows), F.col("target_date") <= F.col("origin_date"))
    train = train.select("origin_date", F.col("target_date").cast("timestamp_ntz").alias("target_ts"), "total_requests")
    model = fit(train, keys=["origin_date"])
    preds = predict(model, horizon, keys=["origin_date"], anchor=F.col("origin_date"))
    preds = preds.select("origin_date", F.col("ts").cast("date").alias("date"), F.col("forecast").alias("predicted_requests"))
    actual = daily_totals_df.select(F.col("target_date").alias("date"), F.col("total_requests").alias("actual_requests"))
    scored = error_metrics(preds.join(actual, "date"), keys=["origin_date"])
    return origin_rows.join(scored, "origin_date", "left").select(
        "origin_date",
        F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
        "mae",
        "rmse",
        "mape_percent",
    )


def volume_anomalies(daily_totals_df: DataFrame, days: int = 60, level: float = 0.95) -> DataFrame:
    """Holdout days whose actual falls outside the backtest interval."""
    config = holdout_window(daily_totals_df, days)
    # steps count from the holdout's start, so a gap before it moves none of them
    start = F.date_sub(config.select("test_start").scalar(), 1)
    preds = predict(backtest_model(daily_totals_df, config), days, level, anchor=start).select(
        F.col("ts").cast("date").alias("date"), "lower_bound", "upper_bound"
    )
    j = backtest_daily(daily_totals_df, config, preds)
    outside = (F.col("actual_requests") < F.col("lower_bound")) | (F.col("actual_requests") > F.col("upper_bound"))
    return j.where(outside).select("date", "actual_requests", "lower_bound", "upper_bound")


def forecast_by_series(series: DataFrame, keys: list[str], periods: int = 14, level: float = 0.95) -> DataFrame:
    """A forecast per series; each series trains on its own points only."""
    model = fit(series, keys=keys)
    return predict(model, periods, level, keys=keys)


def forecast_chart_feed(daily_totals_df: DataFrame, forecast: DataFrame, recent_days: int = 60) -> DataFrame:
    """Recent actual totals, then the forecast days with bounds, by date."""
    latest = daily_totals_df.agg(F.max("target_date").alias("_max"))
    recent = daily_totals_df.join(
        F.broadcast(latest), F.col("target_date") > F.date_sub("_max", recent_days)
    ).select(
        F.col("target_date").alias("date"),
        F.col("total_requests").alias("actual_requests"),
        F.lit(None).cast("double").alias("predicted_requests"),
        F.lit(None).cast("double").alias("lower_bound"),
        F.lit(None).cast("double").alias("upper_bound"),
    )
    ahead = forecast.select(
        F.col("forecast_date").alias("date"),
        F.lit(None).cast("long").alias("actual_requests"),
        "predicted_requests",
        "lower_bound",
        "upper_bound",
    )
    return recent.unionByName(ahead).orderBy("date")
