"""Forecasts of a whole and of its parts that agree with each other.

The whole city and each borough are forecast from their own days. On each date
the difference between the city's forecast and the boroughs' sum is then shared
out in proportion to each series' error variance: the weighted least-squares
adjustment, which moves the surest forecasts least.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.operators import forecast as fc

CITY = "city"


def series_points(daily_metrics: DataFrame) -> DataFrame:
    """(series, level, borough, day, requests): requests per day of the city
    and of each cleaned borough; requests without a borough form one of their
    own. ``series`` names a series and is never NULL."""
    per_day = daily_metrics.groupBy("borough", F.col("metric_date").alias("day")).agg(F.sum("requests_count").alias("requests"))
    city = per_day.groupBy("day").agg(F.sum("requests").alias("requests"))
    named = F.coalesce(F.concat(F.lit("borough "), "borough"), F.lit("no borough"))
    return per_day.select(named.alias("series"), F.lit("borough").alias("level"), "borough", "day", "requests").unionByName(
        city.select(F.lit(CITY).alias("series"), F.lit(CITY).alias("level"), F.lit(None).cast("string").alias("borough"), "day", "requests")
    )


def base_forecasts(points: DataFrame, days: int, after: Column) -> DataFrame:
    """(series, date, base_requests, variance) for ``days`` days after the date
    ``after``, each series trained on its own points up to that date."""
    model = fc.fit(points.where(F.col("day") <= after), "day", "requests", ["series"])
    ahead = fc.predict(model, days, keys=["series"], anchor=after)
    variance = model.select("series", (F.col("sigma") ** 2).alias("variance")).distinct()
    return ahead.select("series", F.col("ts").cast("date").alias("date"), F.col("forecast").alias("base_requests")).join(variance, "series")


def reconciled(forecasts: DataFrame) -> DataFrame:
    """Adds predicted_requests: the base forecasts moved as little as needed
    for the boroughs to add up to the city on every date. Series without a
    measured error stay where they are, unless none has one: then all move alike."""
    on_date = Window.partitionBy("date")  # one row per series
    is_city = F.col("series") == CITY
    gap = F.sum(F.when(is_city, F.col("base_requests")).otherwise(-F.col("base_requests"))).over(on_date)
    measured = F.sum("variance").over(on_date) > 0
    weight = F.when(measured, F.col("variance")).otherwise(1.0)
    weighted = forecasts.withColumns({"gap": gap, "weight": weight})
    share = F.col("gap") * F.col("weight") / F.sum("weight").over(on_date)
    moved = F.col("base_requests") + F.when(is_city, -share).otherwise(share)
    return weighted.withColumn("predicted_requests", moved).drop("gap", "weight")


def backtest_errors(points: DataFrame, latest: Column, days: int) -> DataFrame:
    """Per series, the errors over its last ``days`` days up to ``latest`` of
    forecasts trained on the days before, as they were and after adjustment.
    A series without a day on either side has n_days 0."""
    forecasts = reconciled(base_forecasts(points, days, F.date_sub(latest, days)))
    pairs = points.select("series", F.col("day").alias("date"), "requests").join(forecasts, ["series", "date"])

    def errors(forecast: str, suffix: str) -> DataFrame:
        scores = fc.error_metrics(pairs, "requests", forecast, ["series"])
        return scores.select("series", "n_days", *(F.col(c).alias(f"{c}_{suffix}") for c in ("mae", "rmse")))

    both = errors("base_requests", "before").join(errors("predicted_requests", "after").drop("n_days"), "series")
    names = points.select("series", "level", "borough").distinct()
    return names.join(both, "series", "left").drop("series").na.fill(0, ["n_days"])
