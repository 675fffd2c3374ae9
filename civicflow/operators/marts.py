"""The daily marts, the dashboard view and the feeds read from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.parsing import borough_label, clean_borough, midnight
from civicflow.operators.requests import drop_null_rows
from civicflow.schemas import DAILY_METRICS_COLUMNS, DAILY_TOTALS_COLUMNS


def daily_metrics(requests: DataFrame) -> DataFrame:
    """Per creation date, cleaned borough and complaint type: rows, closed rows
    and mean response hours (NULLs skipped, negatives kept). Undated rows are
    left out; NULL borough or type forms its own group."""
    return (
        drop_null_rows(requests, "created_date")
        .groupBy(
            F.col("created_date").alias("metric_date"),
            clean_borough("borough").alias("borough"),
            F.col("complaint_type"),
        )
        .agg(
            F.count(F.lit(1)).alias("requests_count"),
            F.count_if(F.col("is_closed")).alias("closed_count"),
            F.avg("response_time_hours").alias("avg_response_hours"),
        )
        .select(*DAILY_METRICS_COLUMNS)
    )


def calendar_attributes(date_col: str) -> dict:
    """ISO weekday (Monday 1), weekend flag and month of a date column."""
    dow = F.weekday(date_col) + 1
    return {
        "dow_iso": dow.cast("int"),
        "is_weekend": dow.isin(6, 7),
        "month_num": F.month(date_col).cast("int"),
    }


def daily_totals(requests: DataFrame) -> DataFrame:
    """Rows per creation date, with ISO weekday, weekend flag and month. Days
    without requests are absent, not zero."""
    return (
        drop_null_rows(requests, "created_date")
        .groupBy(F.col("created_date").alias("target_date"))
        .agg(F.count(F.lit(1)).alias("total_requests"))
        .withColumns(calendar_attributes("target_date"))
        .select(*DAILY_TOTALS_COLUMNS)
    )


def daily_totals_from_metrics(daily_metrics_df: DataFrame) -> DataFrame:
    """Daily totals from the detailed mart: every dated request sits in
    exactly one (date, borough, type) group, NULL groups included, so the
    group counts sum to the rows of the date. Reads the small mart instead
    of the requests table."""
    return (
        daily_metrics_df.groupBy(F.col("metric_date").alias("target_date"))
        .agg(F.sum("requests_count").cast("long").alias("total_requests"))
        .withColumns(calendar_attributes("target_date"))
        .select(*DAILY_TOTALS_COLUMNS)
    )


def borough_metrics(daily_metrics_df: DataFrame) -> DataFrame:
    """The daily mart plus the map label of each cleaned borough."""
    return daily_metrics_df.withColumn("borough_location", borough_label("borough"))


def borough_map_feed(borough_metrics_df: DataFrame) -> DataFrame:
    """Requests per map label and borough over the whole history."""
    return borough_metrics_df.groupBy("borough_location", "borough").agg(
        F.sum("requests_count").cast("long").alias("requests")
    )


def daily_line_feed(borough_metrics_df: DataFrame) -> DataFrame:
    """Requests per date over all boroughs and complaint types."""
    return borough_metrics_df.groupBy("metric_date").agg(F.sum("requests_count").cast("long").alias("requests"))


def distinct_boroughs(daily_metrics_df: DataFrame) -> DataFrame:
    """Distinct cleaned boroughs of the mart, NULL included."""
    return daily_metrics_df.select("borough").distinct()


def distinct_borough_labels(borough_metrics_df: DataFrame) -> DataFrame:
    """Distinct (borough, label) pairs of the dashboard view."""
    return borough_metrics_df.select("borough", "borough_location").distinct()


def mart_reconciliation(daily_metrics_df: DataFrame, daily_totals_df: DataFrame) -> DataFrame:
    """Per date present in either mart: requests summed from the detailed mart,
    the daily total, and whether they match."""
    m = daily_metrics_df.groupBy(F.col("metric_date").alias("date")).agg(
        F.sum("requests_count").cast("long").alias("metrics_requests")
    )
    t = daily_totals_df.select(F.col("target_date").alias("date"), F.col("total_requests").alias("totals_requests"))
    j = m.join(t, "date", "full_outer")
    return j.select(
        "date",
        F.coalesce("metrics_requests", F.lit(0)).cast("long").alias("metrics_requests"),
        F.coalesce("totals_requests", F.lit(0)).cast("long").alias("totals_requests"),
    ).withColumn("matches", F.col("metrics_requests") == F.col("totals_requests"))


def monthly_metrics_rollup(requests: DataFrame) -> DataFrame:
    """Per creation month: one row per cleaned borough (level 'borough', NULL
    its own group) and one for all boroughs (level 'all', borough NULL). The
    mean is over the group's requests, not a mean of daily means.

    One grouping-sets aggregate: rows are expanded per set and combined
    map-side, so the month totals cost no second pass."""
    dated = requests.where(F.col("created_date").isNotNull()).select(
        F.trunc("created_date", "month").alias("month_start"),
        clean_borough("borough").alias("borough"),
        "is_closed",
        "response_time_hours",
    )
    rolled = dated.rollup("month_start", "borough").agg(
        F.grouping("month_start").alias("_gm"),
        F.grouping("borough").alias("_gb"),
        F.count(F.lit(1)).alias("requests_count"),
        F.count_if(F.col("is_closed")).alias("closed_count"),
        F.avg("response_time_hours").alias("avg_response_hours"),
    )
    return rolled.where(F.col("_gm") == 0).select(
        "month_start",
        F.when(F.col("_gb") == 1, F.lit("all")).otherwise(F.lit("borough")).alias("level"),
        "borough",
        "requests_count",
        "closed_count",
        "avg_response_hours",
    )


def training_series(daily_totals_df: DataFrame) -> DataFrame:
    """Daily totals as a (midnight timestamp, double) series."""
    return daily_totals_df.where(F.col("target_date").isNotNull()).select(
        midnight("target_date").alias("target_ts"),
        F.col("total_requests").cast("double").alias("total_requests"),
    )


def weekday_profile(daily_totals_df: DataFrame) -> DataFrame:
    """Days, mean, minimum and maximum daily total per ISO weekday."""
    return daily_totals_df.groupBy("dow_iso").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("total_requests").alias("mean_requests"),
        F.min("total_requests").alias("min_requests"),
        F.max("total_requests").alias("max_requests"),
    )


def ordered(df: DataFrame, *cols: str) -> DataFrame:
    """Ascending presentation order with NULL last, for charts and previews.
    Sorting is left to the end of a plan, where the result is small."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])
