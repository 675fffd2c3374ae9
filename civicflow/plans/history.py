"""The historical run: type every landed row into the requests table, rebuild
both marts from it and publish the dashboard view.

Each step writes its table and the next reads that table back, so the
expensive parsing happens once and every later plan starts from typed,
date-partitioned Parquet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import marts
from civicflow.operators.requests import typed_requests
from civicflow.plans.warehouse import Warehouse
from civicflow.sources.tables import read_landed

DASHBOARD_VIEW = "borough_metrics"

log = logging.getLogger(__name__)


def backfill_requests(landed: DataFrame, wh: Warehouse, report: bool = False) -> DataFrame:
    """Types all landed rows (closing-time rule) into ``requests``, replacing
    it. With ``report`` it logs the table's date range and row count."""
    wh.overwrite(typed_requests(landed, closed_rule="timestamp"), "requests")
    requests = wh.read("requests")
    if report:
        p = date_profile(requests).first()
        log.info("requests: %d rows, created %s to %s", p.rows_cnt, p.min_created_date, p.max_created_date)
    return requests


def rebuild_daily_metrics(wh: Warehouse) -> DataFrame:
    """Rebuilds ``daily_metrics`` from the requests table."""
    wh.overwrite(marts.daily_metrics(wh.read("requests")), "daily_metrics")
    return wh.read("daily_metrics")


def rebuild_daily_totals(wh: Warehouse, from_metrics: bool = False) -> DataFrame:
    """Rebuilds ``daily_totals`` from the requests table, or with
    ``from_metrics`` from the (much smaller) stored daily_metrics mart."""
    if from_metrics:
        totals = marts.daily_totals_from_metrics(wh.read("daily_metrics"))
    else:
        totals = marts.daily_totals(wh.read("requests"))
    wh.overwrite(totals, "daily_totals")
    return wh.read("daily_totals")


def reconciled(metrics: DataFrame, totals: DataFrame) -> DataFrame:
    """Requests per date in both stored marts; raises if any date differs."""
    result = marts.mart_reconciliation(metrics, totals)
    wrong = result.where("NOT matches").first()
    if wrong:
        raise ValueError(
            f"daily marts disagree, e.g. on {wrong.date}: {wrong.metrics_requests} and {wrong.totals_requests} requests"
        )
    return result


def publish_borough_view(wh: Warehouse, view_name: str = DASHBOARD_VIEW) -> DataFrame:
    """Publishes the dashboard view over the stored daily mart."""
    view = marts.borough_metrics(wh.read("daily_metrics"))
    view.createOrReplaceTempView(view_name)
    return view


def date_profile(requests: DataFrame) -> DataFrame:
    """Earliest and latest creation date, and the row count (undated rows too)."""
    return requests.agg(
        F.min("created_date").alias("min_created_date"),
        F.max("created_date").alias("max_created_date"),
        F.count(F.lit(1)).alias("rows_cnt"),
    )


def rebuild_all(landed: DataFrame, wh: Warehouse) -> DataFrame:
    """Requests, then both marts, then the view. Returns the one-row summary."""
    requests = backfill_requests(landed, wh)
    metrics = rebuild_daily_metrics(wh)
    totals = rebuild_daily_totals(wh, from_metrics=True)
    wh.publish(["requests", "daily_metrics", "daily_totals"])
    publish_borough_view(wh)
    req = requests.agg(
        F.count(F.lit(1)).alias("requests_rows"),
        F.count_if(F.col("created_date").isNull()).alias("undated_rows"),
        F.min("created_date").alias("min_date"),
        F.max("created_date").alias("max_date"),
    )
    m = metrics.agg(F.count(F.lit(1)).alias("metrics_rows"))
    t = totals.agg(F.count(F.lit(1)).alias("totals_rows"))
    return req.crossJoin(m).crossJoin(t).select(
        "requests_rows", "undated_rows", "metrics_rows", "totals_rows", "min_date", "max_date"
    )


# Jobs over a folder of landing tables -------------------------------------------------


def store_metrics(landed: DataFrame, wh: Warehouse) -> DataFrame:
    """Builds ``daily_metrics`` straight from landed rows, for runs that need
    no requests table: only the columns that the mart counts are read."""
    wh.overwrite(marts.daily_metrics(typed_requests(landed)), "daily_metrics")
    return wh.read("daily_metrics")


def store_totals(landed: DataFrame, wh: Warehouse) -> DataFrame:
    """Builds ``daily_totals`` straight from landed rows, of which only the
    creation time is read."""
    wh.overwrite(marts.daily_totals(typed_requests(landed)), "daily_totals")
    return wh.read("daily_totals")


def requests_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types every landed row into a fresh requests table and returns it."""
    wh = Warehouse.fresh(spark, "requests-backfill")
    return backfill_requests(read_landed(spark, tables_dir), wh, report=True)


def daily_metrics_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the daily metrics mart from all landed rows."""
    return store_metrics(read_landed(spark, tables_dir), Warehouse.fresh(spark, "daily-metrics"))


def daily_totals_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the daily totals mart from all landed rows."""
    return store_totals(read_landed(spark, tables_dir), Warehouse.fresh(spark, "daily-totals"))


def borough_metrics_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard view with map labels, over a rebuilt daily mart."""
    wh = Warehouse.fresh(spark, "borough-view")
    store_metrics(read_landed(spark, tables_dir), wh)
    return publish_borough_view(wh)


def full_backfill_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The historical entry point: requests, both marts and the view, in order."""
    wh = Warehouse.fresh(spark, "full-backfill")
    return rebuild_all(read_landed(spark, tables_dir), wh)


def request_date_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date range and row count of the typed requests."""
    return date_profile(typed_requests(read_landed(spark, tables_dir)))


def raw_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the raw landing table, bad ones included."""
    return read_landed(spark, tables_dir).agg(F.count(F.lit(1)).alias("rows_cnt"))


# DuckDB statements of what the jobs above return, over the landing tables
# registered as views under their names. Tests compare the jobs with them.


def requests_sql(
    where: str = "TRUE", closed_rule: str = "timestamp", extra: str = "", source: str = "landed_requests"
) -> str:
    """Typed requests in DuckDB SQL, over landed rows (or ``source``) matching ``where``."""
    us = r"'^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M$'"
    closed = "closed_at IS NOT NULL" if closed_rule == "timestamp" else "coalesce(status = 'Closed', FALSE)"
    return f"""
    SELECT
      TRY_CAST(TRY_CAST(unique_key_str AS DECIMAL(38,0)) AS BIGINT) AS unique_key,
      created_at, closed_at,
      CAST(created_at AS DATE) AS created_date, CAST(closed_at AS DATE) AS closed_date,
      agency, agency_name, complaint_type, descriptor, status, borough, incident_zip,
      latitude, longitude,
      (epoch(closed_at) - epoch(created_at)) / 3600.0 AS response_time_hours,
      {closed} AS is_closed {extra}
    FROM (
      SELECT *,
        CASE WHEN regexp_matches(created_date_str, {us})
             THEN try_strptime(created_date_str, '%m/%d/%Y %I:%M:%S %p') END AS created_at,
        CASE WHEN regexp_matches(closed_date_str, {us})
             THEN try_strptime(closed_date_str, '%m/%d/%Y %I:%M:%S %p') END AS closed_at
      FROM {source}
    ) AS parsed
    WHERE {where}"""


def daily_metrics_sql(requests: str) -> str:
    return f"""
    SELECT created_date AS metric_date,
           NULLIF(regexp_extract(borough, '[^ ]+$'), '') AS borough,
           complaint_type,
           CAST(count(*) AS BIGINT) AS requests_count,
           CAST(count_if(is_closed) AS BIGINT) AS closed_count,
           avg(response_time_hours) AS avg_response_hours
    FROM ({requests}) AS r
    WHERE created_date IS NOT NULL
    GROUP BY ALL"""


def daily_totals_sql(requests: str) -> str:
    return f"""
    SELECT created_date AS target_date, CAST(count(*) AS BIGINT) AS total_requests,
           CAST(isodow(created_date) AS INTEGER) AS dow_iso,
           isodow(created_date) IN (6, 7) AS is_weekend,
           CAST(month(created_date) AS INTEGER) AS month_num
    FROM ({requests}) AS r
    WHERE created_date IS NOT NULL
    GROUP BY created_date"""


def borough_label_sql(col: str) -> str:
    return f"""CASE {col}
        WHEN 'BRONX' THEN 'Bronx, New York City, USA'
        WHEN 'BROOKLYN' THEN 'Brooklyn, New York City, USA'
        WHEN 'MANHATTAN' THEN 'Manhattan, New York City, USA'
        WHEN 'QUEENS' THEN 'Queens, New York City, USA'
        WHEN 'ISLAND' THEN 'Staten Island, New York City, USA'
        ELSE {col} END"""


REQUESTS_BACKFILL_SQL = requests_sql()
DAILY_METRICS_MART_SQL = daily_metrics_sql(REQUESTS_BACKFILL_SQL)
DAILY_TOTALS_MART_SQL = daily_totals_sql(REQUESTS_BACKFILL_SQL)
BOROUGH_METRICS_VIEW_SQL = f"SELECT *, {borough_label_sql('borough')} AS borough_location FROM ({DAILY_METRICS_MART_SQL}) AS m"
FULL_BACKFILL_REBUILD_SQL = f"""
    SELECT CAST(count(*) AS BIGINT) AS requests_rows,
           CAST(count_if(created_date IS NULL) AS BIGINT) AS undated_rows,
           (SELECT CAST(count(*) AS BIGINT) FROM ({DAILY_METRICS_MART_SQL}) AS m) AS metrics_rows,
           (SELECT CAST(count(*) AS BIGINT) FROM ({DAILY_TOTALS_MART_SQL}) AS t) AS totals_rows,
           min(created_date) AS min_date, max(created_date) AS max_date
    FROM ({REQUESTS_BACKFILL_SQL}) AS r"""
REQUEST_DATE_PROFILE_SQL = f"""
    SELECT min(created_date) AS min_created_date, max(created_date) AS max_created_date,
           CAST(count(*) AS BIGINT) AS rows_cnt
    FROM ({REQUESTS_BACKFILL_SQL}) AS r"""
RAW_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows_cnt FROM landed_requests"
