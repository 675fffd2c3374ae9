"""Summaries of single days that can be put together for any range of dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_LG_K = 14  # distinct keys are off by 0.8% at one standard deviation
HOURS_K = 800  # a quantile's rank is off by at most 0.4% in 99 of 100 cases


def day_summaries(requests: DataFrame) -> DataFrame:
    """One row per creation date: its rows, those with response hours, and
    mergeable sketches of its keys and of its response hours. Undated rows are
    left out."""
    return (
        requests.where(F.col("created_date").isNotNull())
        .groupBy(F.col("created_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count("response_time_hours").alias("answered"),
            F.hll_sketch_agg("unique_key", KEYS_LG_K).alias("keys"),
            F.kll_sketch_agg_double("response_time_hours", HOURS_K).alias("hours"),
        )
    )


def trailing_ranges(summaries: DataFrame, days: int) -> DataFrame:
    """(range_start, range_end): the ``days`` days that end on each calendar
    day from the first summarized one to the last."""
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    ends = span.select(F.explode(F.sequence("first", "last")).alias("range_end"))
    return ends.select(F.date_sub("range_end", days - 1).alias("range_start"), "range_end")


def range_statistics(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Requests, distinct keys and response-hour quantiles of each range of
    dates (range_start, range_end), both days included, from the days'
    summaries alone. A range without requests has zeros and NULL quantiles."""
    days = ranges.distinct().select("range_start", "range_end", F.explode(F.sequence("range_start", "range_end")).alias("day"))
    merged = days.join(summaries, "day", "left").groupBy("range_start", "range_end").agg(
        F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"),
        F.sum("answered").alias("answered"),
        F.hll_union_agg("keys").alias("keys"),
        F.kll_merge_agg_double("hours").alias("hours"),
    )

    def quantile(q: float):
        return F.when(F.col("answered") > 0, F.kll_sketch_get_quantile_double("hours", F.lit(q)))

    return merged.select(
        "range_start",
        "range_end",
        "requests",
        F.when(F.col("requests") > 0, F.hll_sketch_estimate("keys")).otherwise(0).alias("distinct_requests"),
        quantile(0.5).alias("p50_hours"),
        quantile(0.9).alias("p90_hours"),
    )
