"""The forecasting run: daily totals, a stored production model and its
14-day forecast, and a separate evaluation model scored on a 60-day holdout.

Every table here holds one row per day, per weekday or per series, so these
jobs are small next to the backfill; they still run as Spark aggregations so
that many series (for example one per borough) train in one pass."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import forecast as fc
from civicflow.operators import marts
from civicflow.operators.analytics import latest_rows
from civicflow.operators.requests import typed_requests
from civicflow.plans import history
from civicflow.plans.history import store_totals
from civicflow.plans.warehouse import Warehouse
from civicflow.sources.tables import read_landed

HORIZON = 14
HOLDOUT_DAYS = 60


def _run_stamp() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def train_production_model(wh: Warehouse) -> DataFrame:
    """Fits the production model on all daily totals and stores it."""
    model = fc.fit(marts.training_series(wh.read("daily_totals")))
    model.write.mode("overwrite").parquet(wh.path("models/production"))
    return wh.spark.read.parquet(wh.path("models/production"))


def train_evaluation_model(wh: Warehouse, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Fits the evaluation model on days before the holdout and stores it."""
    totals = wh.read("daily_totals")
    model = fc.backtest_model(totals, fc.holdout_window(totals, days))
    model.write.mode("overwrite").parquet(wh.path("models/evaluation"))
    return wh.spark.read.parquet(wh.path("models/evaluation"))


def store_forecast(wh: Warehouse, periods: int = HORIZON, generated_at: dt.datetime | None = None) -> DataFrame:
    """Trains and stores the production model, then replaces
    ``forecast_results`` with this run's forecast."""
    model = train_production_model(wh)
    result = fc.forecast_results(None, periods, generated_at or _run_stamp(), model=model)
    result.write.mode("overwrite").parquet(wh.path("forecast_results"))
    return wh.spark.read.parquet(wh.path("forecast_results"))


def run_backtest(wh: Warehouse, days: int = HOLDOUT_DAYS) -> dict[str, DataFrame]:
    """Replaces the four backtest tables: eval_config, eval_pred, eval_daily
    and eval_metrics."""
    totals = wh.read("daily_totals")
    fc.holdout_window(totals, days).write.mode("overwrite").parquet(wh.path("eval_config"))
    config = wh.spark.read.parquet(wh.path("eval_config"))
    model = train_evaluation_model(wh, days)
    preds = fc.predict(model, days).select(
        F.col("ts").cast("date").alias("date"), F.col("forecast").alias("predicted_requests")
    )
    preds.write.mode("overwrite").parquet(wh.path("eval_pred"))
    preds = wh.spark.read.parquet(wh.path("eval_pred"))
    fc.backtest_daily(totals, config, preds).write.mode("overwrite").parquet(wh.path("eval_daily"))
    daily = wh.spark.read.parquet(wh.path("eval_daily"))
    fc.error_metrics(daily).write.mode("overwrite").parquet(wh.path("eval_metrics"))
    out = {name: wh.spark.read.parquet(wh.path(name)) for name in ("eval_config", "eval_pred", "eval_daily", "eval_metrics")}
    return out


def _with_totals(spark: SparkSession, tables_dir: str, label: str) -> Warehouse:
    wh = Warehouse.fresh(spark, label)
    store_totals(read_landed(spark, tables_dir), wh)
    return wh


def _totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals computed lazily from the landing table (read-only reports)."""
    return marts.daily_totals(typed_requests(read_landed(spark, tables_dir)))


# Jobs over a folder of landing tables -------------------------------------------------


def forecast_daily_requests(spark: SparkSession, tables_dir: str, generated_at: dt.datetime | None = None) -> DataFrame:
    """Trains on all daily totals and stores a 14-day forecast with bounds."""
    wh = _with_totals(spark, tables_dir, "forecast")
    return store_forecast(wh, HORIZON, generated_at)


def forecast_predict(spark: SparkSession, tables_dir: str, periods: int = HORIZON) -> DataFrame:
    """Predicts from the stored production model without retraining."""
    wh = _with_totals(spark, tables_dir, "forecast-predict")
    train_production_model(wh)
    stored = spark.read.parquet(wh.path("models/production"))
    return fc.predict(stored, periods)


def forecast_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains and stores the production and the evaluation model."""
    wh = _with_totals(spark, tables_dir, "model-fit")
    production = train_production_model(wh).withColumn("model", F.lit("production"))
    evaluation = train_evaluation_model(wh).withColumn("model", F.lit("evaluation"))
    return production.unionByName(evaluation).select("model", *[c for c in production.columns if c != "model"])


def holdout_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the 60-day holdout window."""
    wh = _with_totals(spark, tables_dir, "holdout")
    fc.holdout_window(wh.read("daily_totals"), HOLDOUT_DAYS).write.parquet(wh.path("eval_config"))
    return spark.read.parquet(wh.path("eval_config"))


def backtest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the evaluation model's 60 point predictions."""
    wh = _with_totals(spark, tables_dir, "backtest-pred")
    return run_backtest(wh)["eval_pred"]


def backtest_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the holdout days' actuals next to predictions."""
    wh = _with_totals(spark, tables_dir, "backtest-daily")
    return run_backtest(wh)["eval_daily"]


def backtest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the single-holdout scores."""
    wh = _with_totals(spark, tables_dir, "backtest-metrics")
    return run_backtest(wh)["eval_metrics"]


def forecast_refresh(spark: SparkSession, tables_dir: str, generated_at: dt.datetime | None = None) -> DataFrame:
    """The forecasting entry point: totals, stored forecast, then backtest."""
    wh = _with_totals(spark, tables_dir, "forecast-refresh")
    forecast = store_forecast(wh, HORIZON, generated_at)
    tables = run_backtest(wh)
    f = forecast.agg(F.count(F.lit(1)).alias("forecast_rows"), F.min("forecast_date").alias("first_forecast_date"))
    return (
        f.crossJoin(tables["eval_config"].select("test_start", "test_end"))
        .crossJoin(tables["eval_metrics"])
        .select("forecast_rows", "first_forecast_date", "test_start", "test_end", "n_days", "mae", "rmse", "mape_percent")
    )


def training_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals as a (midnight, value) series with the holdout flag."""
    totals = _totals(spark, tables_dir)
    return fc.split_series(totals, fc.holdout_window(totals, HOLDOUT_DAYS))


def rolling_origin_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores six forecast origins, 14 days apart, 14 days each."""
    return fc.rolling_origin_backtest(_totals(spark, tables_dir), 6, HORIZON)


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout days outside the evaluation model's prediction interval."""
    return fc.volume_anomalies(_totals(spark, tables_dir), HOLDOUT_DAYS)


def forecast_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 14-day forecast per cleaned borough, each its own series."""
    metrics = marts.daily_metrics(typed_requests(read_landed(spark, tables_dir)))
    series = (
        metrics.where(F.col("borough").isNotNull())
        .groupBy("borough", "metric_date")
        .agg(F.sum("requests_count").cast("double").alias("total_requests"))
        .select("borough", F.col("metric_date").cast("timestamp_ntz").alias("target_ts"), "total_requests")
    )
    return fc.forecast_by_series(series, ["borough"], HORIZON).select(
        "borough",
        F.col("ts").cast("date").alias("forecast_date"),
        F.col("forecast").alias("predicted_requests"),
        "lower_bound",
        "upper_bound",
    )


def forecast_chart_feed(spark: SparkSession, tables_dir: str, generated_at: dt.datetime | None = None) -> DataFrame:
    """Recent actuals followed by the stored forecast, in date order."""
    wh = _with_totals(spark, tables_dir, "chart-feed")
    forecast = store_forecast(wh, HORIZON, generated_at)
    return fc.forecast_chart_feed(wh.read("daily_totals"), forecast, HOLDOUT_DAYS)


def latest_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most recent daily totals."""
    return latest_rows(_totals(spark, tables_dir), [F.col("target_date").desc()], 100)


def latest_training_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest points of the training series."""
    return latest_rows(marts.training_series(_totals(spark, tables_dir)), [F.col("target_ts").desc()], 10)


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily demand summarized by ISO weekday."""
    return marts.weekday_profile(_totals(spark, tables_dir))


# DuckDB statements of what the forecasting jobs return. The model is
# restated in SQL from its definition (see operators.forecast).
_Z = fc.z_value(0.95)


def model_sql(train: str, periods: int, keys: tuple[str, ...] = (), anchor: str = "last_date") -> str:
    """Fit and predict in DuckDB: ``train`` has the key columns, ``d`` (date)
    and ``y`` (double); returns keys, date, forecast, lower, upper."""
    k = "".join(f"{c}, " for c in keys)
    on = " AND ".join([f"b.{c} = s.{c}" for c in keys] + ["b.g = s.g"])
    return f"""
    WITH pts AS (SELECT {k} d, y, CAST(date_diff('day', DATE '1970-01-01', d) AS DOUBLE) AS t,
                        isodow(d) AS g FROM ({train}) AS tr WHERE d IS NOT NULL AND y IS NOT NULL),
    by_g AS (SELECT {k} g, count(*) AS n_g, avg(t) AS tbar_g, avg(y) AS ybar_g, regr_sxx(y, t) AS sxx_g,
                    regr_sxy(y, t) AS sxy_g, regr_syy(y, t) AS syy_g, max(d) AS last_g
             FROM pts GROUP BY {k} g),
    s0 AS (SELECT {k} sum(n_g) AS n, count(*) AS weekdays, sum(sxx_g) AS sxx, sum(sxy_g) AS sxy,
                  sum(syy_g) AS syy, sum(n_g * tbar_g) / sum(n_g) AS tbar, sum(n_g * ybar_g) / sum(n_g) AS ybar,
                  max(last_g) AS last_date
           FROM by_g GROUP BY ALL),
    s1 AS (SELECT *, CASE WHEN sxx > 0 THEN sxy / sxx ELSE 0.0 END AS slope FROM s0),
    m AS (SELECT *, CASE WHEN n - weekdays - 1 > 0
                         THEN sqrt(greatest(syy - slope * sxy, 0.0) / (n - weekdays - 1)) ELSE 0.0 END AS sigma
          FROM s1),
    steps AS (SELECT m.*, CAST({anchor} + CAST(r.k AS INTEGER) AS DATE) AS date FROM m, range(1, {periods + 1}) AS r(k)),
    j AS (SELECT s.*, coalesce(b.n_g, s.n) AS ng, coalesce(b.tbar_g, s.tbar) AS tb, coalesce(b.ybar_g, s.ybar) AS yb,
                 CAST(date_diff('day', DATE '1970-01-01', s.date) AS DOUBLE) AS tt
          FROM (SELECT *, isodow(date) AS g FROM steps) AS s LEFT JOIN by_g AS b ON {on}),
    f AS (SELECT *, yb + slope * (tt - tb) AS forecast,
                 sigma * sqrt(1.0 + 1.0 / ng + CASE WHEN sxx > 0 THEN (tt - tb) * (tt - tb) / sxx ELSE 0.0 END) AS se
          FROM j)
    SELECT {k} date, forecast, forecast - {_Z!r} * se AS lower_bound, forecast + {_Z!r} * se AS upper_bound FROM f"""


_TOTALS = history.DAILY_TOTALS_MART_SQL
_CONFIG = f"SELECT max(target_date) AS max_date, CAST(max(target_date) - 59 AS DATE) AS test_start FROM ({_TOTALS}) AS t"
_EVAL_TRAIN = f"""
    SELECT target_date AS d, CAST(total_requests AS DOUBLE) AS y FROM ({_TOTALS}) AS t, ({_CONFIG}) AS c
    WHERE target_date < c.test_start"""
_EVAL = model_sql(_EVAL_TRAIN, HOLDOUT_DAYS)

HOLDOUT_WINDOW_SQL = f"""
    SELECT max_date, test_start, max_date AS test_end, CAST({HOLDOUT_DAYS} AS INTEGER) AS test_horizon_days
    FROM ({_CONFIG}) AS c"""

TRAINING_SERIES_SQL = f"""
    SELECT CAST(target_date AS TIMESTAMP) AS target_ts, CAST(total_requests AS DOUBLE) AS total_requests,
           target_date < c.test_start AS in_training
    FROM ({_TOTALS}) AS t, ({_CONFIG}) AS c"""

BACKTEST_PREDICTIONS_SQL = f"SELECT date, forecast AS predicted_requests FROM ({_EVAL}) AS p"

BACKTEST_DAILY_SQL = f"""
    SELECT t.target_date AS date, t.total_requests AS actual_requests, p.predicted_requests
    FROM ({_TOTALS}) AS t CROSS JOIN ({_CONFIG}) AS c
    LEFT JOIN ({BACKTEST_PREDICTIONS_SQL}) AS p ON p.date = t.target_date
    WHERE t.target_date BETWEEN c.test_start AND c.max_date"""

BACKTEST_METRICS_SQL = f"""
    SELECT CAST(count(*) AS BIGINT) AS n_days, avg(abs(predicted_requests - actual_requests)) AS mae,
           sqrt(avg((predicted_requests - actual_requests) * (predicted_requests - actual_requests))) AS rmse,
           avg(CASE WHEN actual_requests <> 0 THEN abs(predicted_requests - actual_requests) / actual_requests END)
             * 100.0 AS mape_percent
    FROM ({BACKTEST_DAILY_SQL}) AS d WHERE predicted_requests IS NOT NULL"""

VOLUME_ANOMALIES_SQL = f"""
    SELECT t.target_date AS date, t.total_requests AS actual_requests, p.lower_bound, p.upper_bound
    FROM ({_TOTALS}) AS t CROSS JOIN ({_CONFIG}) AS c JOIN ({_EVAL}) AS p ON p.date = t.target_date
    WHERE t.target_date BETWEEN c.test_start AND c.max_date
      AND (t.total_requests < p.lower_bound OR t.total_requests > p.upper_bound)"""

FORECAST_PREDICT_SQL = f"""
    SELECT CAST(date AS TIMESTAMP) AS ts, forecast, lower_bound, upper_bound
    FROM ({model_sql(f"SELECT target_date AS d, CAST(total_requests AS DOUBLE) AS y FROM ({_TOTALS}) AS t", HORIZON)}) AS p"""

_ORIGINS = f"""
    SELECT CAST(max(target_date) - 14 * CAST(r.k AS INTEGER) AS DATE) AS origin_date
    FROM ({_TOTALS}) AS t, range(1, 7) AS r(k) GROUP BY r.k"""
_ROLLING = model_sql(
    f"""SELECT o.origin_date, t.target_date AS d, CAST(t.total_requests AS DOUBLE) AS y
        FROM ({_TOTALS}) AS t JOIN ({_ORIGINS}) AS o ON t.target_date <= o.origin_date""",
    HORIZON,
    ("origin_date",),
    anchor="origin_date",
)
ROLLING_ORIGIN_BACKTEST_SQL = f"""
    SELECT o.origin_date, CAST(count(a.total_requests) AS BIGINT) AS n_days,
           avg(abs(p.forecast - a.total_requests)) AS mae,
           sqrt(avg((p.forecast - a.total_requests) * (p.forecast - a.total_requests))) AS rmse,
           avg(CASE WHEN a.total_requests <> 0 THEN abs(p.forecast - a.total_requests) / a.total_requests END)
             * 100.0 AS mape_percent
    FROM ({_ORIGINS}) AS o LEFT JOIN ({_ROLLING}) AS p ON p.origin_date = o.origin_date
    LEFT JOIN ({_TOTALS}) AS a ON a.target_date = p.date
    GROUP BY o.origin_date"""

FORECAST_BY_BOROUGH_SQL = f"""
    SELECT borough, date AS forecast_date, forecast AS predicted_requests, lower_bound, upper_bound
    FROM ({model_sql(f'''SELECT borough, metric_date AS d, CAST(sum(requests_count) AS DOUBLE) AS y
                        FROM ({history.DAILY_METRICS_MART_SQL}) AS m WHERE borough IS NOT NULL GROUP BY 1, 2''',
                     HORIZON, ("borough",))}) AS p"""

WEEKDAY_PROFILE_SQL = f"""
    SELECT dow_iso, CAST(count(*) AS BIGINT) AS days, avg(total_requests) AS mean_requests,
           min(total_requests) AS min_requests, max(total_requests) AS max_requests
    FROM ({_TOTALS}) AS t GROUP BY dow_iso"""

LATEST_DAILY_TOTALS_SQL = f"SELECT * FROM ({_TOTALS}) AS t ORDER BY target_date DESC LIMIT 100"

LATEST_TRAINING_POINTS_SQL = f"""
    SELECT CAST(target_date AS TIMESTAMP) AS target_ts, CAST(total_requests AS DOUBLE) AS total_requests
    FROM ({_TOTALS}) AS t ORDER BY target_date DESC LIMIT 10"""

_PRODUCTION = model_sql(f"SELECT target_date AS d, CAST(total_requests AS DOUBLE) AS y FROM ({_TOTALS}) AS t", HORIZON)

FORECAST_CHART_FEED_SQL = f"""
    SELECT t.target_date AS date, t.total_requests AS actual_requests, CAST(NULL AS DOUBLE) AS predicted_requests,
           CAST(NULL AS DOUBLE) AS lower_bound, CAST(NULL AS DOUBLE) AS upper_bound
    FROM ({_TOTALS}) AS t, ({_CONFIG}) AS c WHERE t.target_date > c.max_date - {HOLDOUT_DAYS}
    UNION ALL
    SELECT date, CAST(NULL AS BIGINT), forecast, lower_bound, upper_bound FROM ({_PRODUCTION}) AS p
    ORDER BY date"""

FORECAST_REFRESH_SQL = f"""
    SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({_PRODUCTION}) AS p) AS forecast_rows,
           (SELECT min(date) FROM ({_PRODUCTION}) AS p) AS first_forecast_date,
           c.test_start, c.max_date AS test_end, m.n_days, m.mae, m.rmse, m.mape_percent
    FROM ({_CONFIG}) AS c, ({BACKTEST_METRICS_SQL}) AS m"""
