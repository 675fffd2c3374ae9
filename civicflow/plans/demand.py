"""Planning jobs on demand: statistics of any date range, lasting shifts, and
forecasts of the city and its boroughs that agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import marts, reconcile, shifts, summaries
from civicflow.operators.requests import typed_requests
from civicflow.plans.warehouse import Warehouse
from civicflow.sources.tables import read_landed

TRAILING_DAYS = 28
HORIZON = 14
HOLDOUT_DAYS = 60


def store_day_summaries(requests: DataFrame, wh: Warehouse) -> DataFrame:
    """Replaces ``day_summaries``, from which any date range is answered."""
    wh.overwrite(summaries.day_summaries(requests), "day_summaries")
    return wh.spark.read.parquet(wh.path("day_summaries"))


def range_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, distinct requests and response-time quantiles of the 28 days
    up to every calendar day, from stored summaries of single days."""
    stored = store_day_summaries(typed_requests(read_landed(spark, tables_dir)), Warehouse.fresh(spark, "ranges"))
    return summaries.range_statistics(stored, summaries.trailing_ranges(stored, TRAILING_DAYS)).drop("range_start")


def demand_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a complaint type's demand moved to a lasting new level,
    to adjust staffing and to explain forecast errors."""
    metrics = marts.daily_metrics(typed_requests(read_landed(spark, tables_dir)))
    return shifts.demand_shifts(Warehouse.fresh(spark, "shifts").staged(metrics, "daily-metrics"))


def run_reconciled_forecast(metrics: DataFrame, wh: Warehouse, periods: int = HORIZON, holdout: int = HOLDOUT_DAYS) -> DataFrame:
    """Forecasts the city and each borough from the daily mart so that the
    boroughs add up to the city. Stores the forecast as ``reconciled_forecast``
    and each series' backtest errors as ``reconciled_errors``."""
    points = wh.staged(reconcile.series_points(metrics), "series")
    latest = points.agg(F.max("day")).scalar()
    wh.overwrite(reconcile.backtest_errors(points, latest, holdout), "reconciled_errors")
    names = points.select("series", "level", "borough").distinct()
    ahead = reconcile.reconciled(reconcile.base_forecasts(points, periods, latest)).join(names, "series")
    wh.overwrite(
        ahead.select("level", "borough", F.col("date").alias("forecast_date"), "base_requests", "predicted_requests"),
        "reconciled_forecast",
    )
    return wh.spark.read.parquet(wh.path("reconciled_forecast"))


def reconciled_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourteen days of demand for the city and each borough, for budgets that
    must agree."""
    metrics = marts.daily_metrics(typed_requests(read_landed(spark, tables_dir)))
    return run_reconciled_forecast(metrics, Warehouse.fresh(spark, "reconciled"))
