"""Read-only reports over the landing table. Each composes typing, the mart
it reads and the report into one lazy plan, so Spark prunes the columns the
report needs from the scan and aggregates in one or two shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators import analytics, marts, service
from civicflow.plans import history as history_sql
from civicflow.operators.requests import typed_requests
from civicflow.plans import state
from civicflow.plans.warehouse import Warehouse
from civicflow.sources.tables import read_landed, read_response_targets


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_requests(read_landed(spark, tables_dir))


def _borough_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.borough_metrics(marts.daily_metrics(_requests(spark, tables_dir)))


def response_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile response hours per complaint type."""
    return analytics.response_time_quantiles(_requests(spark, tables_dir))


def approx_distinct_keys_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct keys per creation date."""
    return analytics.approx_distinct_keys_daily(_requests(spark, tables_dir))


def top_complaint_types_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent complaint types of each creation date."""
    return analytics.top_complaint_types_daily(_requests(spark, tables_dir))


def open_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opened, closed and open backlog per calendar day."""
    return analytics.open_backlog_daily(_requests(spark, tables_dir))


def rolling_volume_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and trailing seven-day request counts per cleaned borough."""
    return analytics.rolling_volume_7d(marts.daily_metrics(_requests(spark, tables_dir)))


def grid_cell_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per 0.01-degree grid cell."""
    return analytics.grid_cell_density(_requests(spark, tables_dir))


def repeat_address_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address and complaint pairs filed again within 24 hours."""
    typed = typed_requests(read_landed(spark, tables_dir), keep=["incident_address"])
    return analytics.repeat_address_complaints(typed)


def agency_closure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, closed share and mean response hours per agency and month."""
    return analytics.agency_closure_rates(_requests(spark, tables_dir))


def zip_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, closures and mean response hours per postal code."""
    return analytics.zip_volume(_requests(spark, tables_dir))


def monthly_metrics_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly figures per cleaned borough and for all boroughs."""
    return marts.monthly_metrics_rollup(_requests(spark, tables_dir))


def latest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 newest typed requests, ranked."""
    return analytics.latest_requests(_requests(spark, tables_dir))


def borough_map_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per map label and borough."""
    return marts.borough_map_feed(_borough_view(spark, tables_dir))


def daily_line_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per creation date from the borough view."""
    return marts.daily_line_feed(_borough_view(spark, tables_dir))


def distinct_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned boroughs of the daily mart."""
    return marts.distinct_boroughs(marts.daily_metrics(_requests(spark, tables_dir)))


def distinct_borough_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (borough, map label) pairs of the dashboard view."""
    return marts.distinct_borough_labels(_borough_view(spark, tables_dir))


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores both marts, each from the landed rows, and checks day by day that
    the stored tables agree; raises on a mismatch."""
    wh, landed = Warehouse.fresh(spark, "reconciliation"), read_landed(spark, tables_dir)
    return history_sql.reconciled(history_sql.store_metrics(landed, wh), history_sql.store_totals(landed, wh))


def borough_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw borough texts, their cleaned values and row counts."""
    return analytics.borough_texts(read_landed(spark, tables_dir))


# DuckDB statements of what the reports above return (see plans.history).
_REQ = history_sql.REQUESTS_BACKFILL_SQL
_METRICS = history_sql.DAILY_METRICS_MART_SQL
_VIEW = history_sql.BOROUGH_METRICS_VIEW_SQL
_TOTALS = history_sql.DAILY_TOTALS_MART_SQL

TOP_COMPLAINT_TYPES_DAILY_SQL = f"""
    SELECT created_date, CAST(rank AS INTEGER) AS rank, complaint_type, requests FROM (
      SELECT created_date, complaint_type, requests,
             row_number() OVER (PARTITION BY created_date ORDER BY requests DESC, complaint_type ASC) AS rank
      FROM (SELECT created_date, complaint_type, CAST(count(*) AS BIGINT) AS requests FROM ({_REQ}) AS r
            WHERE created_date IS NOT NULL AND complaint_type IS NOT NULL GROUP BY ALL) AS c
    ) AS ranked WHERE rank <= 3"""

OPEN_BACKLOG_DAILY_SQL = f"""
    WITH r AS (SELECT created_date, closed_date FROM ({_REQ}) AS q WHERE created_date IS NOT NULL),
    o AS (SELECT created_date AS day, count(*) AS opened FROM r GROUP BY 1),
    c AS (SELECT closed_date AS day, count(*) AS closed FROM r WHERE closed_date IS NOT NULL GROUP BY 1),
    b AS (SELECT (SELECT min(created_date) FROM r) AS lo,
                 greatest((SELECT max(created_date) FROM r), (SELECT max(closed_date) FROM r)) AS hi),
    cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
    SELECT cal.day,
           CAST(coalesce(o.opened, 0) AS BIGINT) AS opened,
           CAST(coalesce(c.closed, 0) AS BIGINT) AS closed,
           CAST((SELECT count(*) FROM r WHERE r.created_date <= cal.day)
              - (SELECT count(*) FROM r WHERE r.closed_date <= cal.day) AS BIGINT) AS backlog
    FROM cal LEFT JOIN o ON o.day = cal.day LEFT JOIN c ON c.day = cal.day"""

ROLLING_VOLUME_7D_SQL = f"""
    WITH d AS (SELECT borough, metric_date AS day, sum(requests_count) AS requests
               FROM ({_METRICS}) AS m WHERE borough IS NOT NULL GROUP BY 1, 2),
    rng AS (SELECT borough, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
    cal AS (SELECT borough, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM rng)
    SELECT cal.borough, cal.day, CAST(coalesce(d.requests, 0) AS BIGINT) AS requests,
           CAST((SELECT coalesce(sum(x.requests), 0) FROM d AS x
                 WHERE x.borough = cal.borough AND x.day BETWEEN cal.day - 6 AND cal.day) AS BIGINT) AS rolling_7d
    FROM cal LEFT JOIN d ON d.borough = cal.borough AND d.day = cal.day"""

GRID_CELL_DENSITY_SQL = f"""
    SELECT CAST(floor(latitude * 100.0) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100.0) AS BIGINT) AS lon_cell,
           CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT complaint_type) AS BIGINT) AS complaint_types
    FROM ({_REQ}) AS r
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    GROUP BY 1, 2"""

REPEAT_ADDRESS_COMPLAINTS_SQL = f"""
    WITH r AS (SELECT incident_address, complaint_type, created_at
               FROM ({history_sql.requests_sql(extra=", incident_address")}) AS q
               WHERE created_at IS NOT NULL AND incident_address IS NOT NULL AND complaint_type IS NOT NULL),
    flagged AS (
      SELECT a.incident_address, a.complaint_type,
             EXISTS (SELECT 1 FROM r AS b WHERE b.incident_address = a.incident_address
                     AND b.complaint_type = a.complaint_type AND b.created_at < a.created_at
                     AND b.created_at >= a.created_at - INTERVAL 24 HOUR) AS is_repeat
      FROM r AS a)
    SELECT incident_address, complaint_type, CAST(count(*) AS BIGINT) AS requests,
           CAST(count_if(is_repeat) AS BIGINT) AS repeats
    FROM flagged GROUP BY 1, 2 HAVING count_if(is_repeat) > 0"""

AGENCY_CLOSURE_RATES_SQL = f"""
    SELECT agency, CAST(date_trunc('month', created_date) AS DATE) AS month_start,
           CAST(count(*) AS BIGINT) AS requests, CAST(count_if(is_closed) AS BIGINT) AS closed,
           count_if(is_closed) / count(*) AS closed_share, avg(response_time_hours) AS avg_response_hours
    FROM ({_REQ}) AS r WHERE created_date IS NOT NULL GROUP BY 1, 2"""

ZIP_VOLUME_SQL = f"""
    SELECT zip5, CAST(count(*) AS BIGINT) AS requests, CAST(count_if(is_closed) AS BIGINT) AS closed,
           avg(response_time_hours) AS avg_response_hours
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(incident_zip, ' '), '[0-9]{{5}}(-[0-9]{{4}})?')
                          AND left(trim(incident_zip, ' '), 5) <> '00000'
                         THEN left(trim(incident_zip, ' '), 5) END AS zip5
          FROM ({_REQ}) AS q) AS r
    GROUP BY 1"""

MONTHLY_METRICS_ROLLUP_SQL = f"""
    WITH r AS (SELECT CAST(date_trunc('month', created_date) AS DATE) AS month_start,
                      NULLIF(regexp_extract(borough, '[^ ]+$'), '') AS borough, is_closed, response_time_hours
               FROM ({_REQ}) AS q WHERE created_date IS NOT NULL)
    SELECT month_start, 'borough' AS level, borough, CAST(count(*) AS BIGINT) AS requests_count,
           CAST(count_if(is_closed) AS BIGINT) AS closed_count, avg(response_time_hours) AS avg_response_hours
    FROM r GROUP BY 1, 3
    UNION ALL
    SELECT month_start, 'all', NULL, CAST(count(*) AS BIGINT), CAST(count_if(is_closed) AS BIGINT),
           avg(response_time_hours)
    FROM r GROUP BY 1"""

LATEST_REQUESTS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, unique_key ASC NULLS LAST,
             closed_at NULLS LAST, created_date NULLS LAST, closed_date NULLS LAST, agency NULLS LAST,
             agency_name NULLS LAST, complaint_type NULLS LAST, descriptor NULLS LAST, status NULLS LAST,
             borough NULLS LAST, incident_zip NULLS LAST, latitude NULLS LAST, longitude NULLS LAST,
             response_time_hours NULLS LAST, is_closed NULLS LAST) AS INTEGER) AS rank, *
    FROM ({_REQ}) AS r
    ORDER BY rank LIMIT 100"""

BOROUGH_MAP_FEED_SQL = f"""
    SELECT borough_location, borough, CAST(sum(requests_count) AS BIGINT) AS requests
    FROM ({_VIEW}) AS v GROUP BY 1, 2"""

DAILY_LINE_FEED_SQL = f"""
    SELECT metric_date, CAST(sum(requests_count) AS BIGINT) AS requests FROM ({_VIEW}) AS v GROUP BY 1"""

DISTINCT_BOROUGHS_SQL = f"SELECT DISTINCT borough FROM ({_METRICS}) AS m"

DISTINCT_BOROUGH_LABELS_SQL = f"SELECT DISTINCT borough, borough_location FROM ({_VIEW}) AS v"

MART_RECONCILIATION_SQL = f"""
    WITH m AS (SELECT metric_date AS date, sum(requests_count) AS s FROM ({_METRICS}) AS x GROUP BY 1),
    t AS (SELECT target_date AS date, total_requests AS s FROM ({_TOTALS}) AS y)
    SELECT coalesce(m.date, t.date) AS date, CAST(coalesce(m.s, 0) AS BIGINT) AS metrics_requests,
           CAST(coalesce(t.s, 0) AS BIGINT) AS totals_requests, coalesce(m.s, 0) = coalesce(t.s, 0) AS matches
    FROM m FULL OUTER JOIN t ON m.date = t.date"""

BOROUGH_CLEANING_SQL = """
    SELECT borough AS borough_raw, NULLIF(regexp_extract(borough, '[^ ]+$'), '') AS borough_clean,
           CAST(count(*) AS BIGINT) AS rows
    FROM landed_requests GROUP BY borough"""


def hourly_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per weekday and hour of creation, with the mean per day."""
    return analytics.hourly_volume_profile(_requests(spark, tables_dir))


def open_request_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests open at the end of the latest creation date, by agency and age band."""
    return analytics.open_request_aging(_requests(spark, tables_dir))


def weekly_volume_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and closure shares per agency and week."""
    return service.weekly_volume_by_agency(_requests(spark, tables_dir))


def response_time_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of requests closed within their type's target hours, per month."""
    return service.response_time_sla(_requests(spark, tables_dir), read_response_targets(spark, tables_dir))


def borough_complaint_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's share of every complaint type, per month."""
    return service.borough_complaint_mix(_requests(spark, tables_dir))


def closure_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of requests still open after 1 to 90 days, per complaint type."""
    latest = state.latest_versions(read_landed(spark, tables_dir)).select("complaint_type", "created_at", "closed_at", "loaded_at")
    # stored, for the curves read them twice
    latest = Warehouse.fresh(spark, "closure-curves").staged(latest, "latest-versions")
    return service.closure_curves(latest.where("created_at IS NOT NULL"))


WEEKLY_VOLUME_BY_AGENCY_SQL = f"""
    SELECT agency, CAST(date_trunc('week', created_date) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS requests,
           CAST(count_if(is_closed) AS BIGINT) AS closed, count_if(is_closed) / count(*) AS closed_share
    FROM ({_REQ}) AS r WHERE created_date IS NOT NULL GROUP BY 1, 2"""

RESPONSE_TIME_SLA_SQL = f"""
    WITH t AS (SELECT complaint_type, min(target_hours) AS hours FROM response_targets GROUP BY 1),
    r AS (SELECT CAST(date_trunc('month', created_date) AS DATE) AS month_start, q.complaint_type,
                 coalesce(response_time_hours <= t.hours, FALSE) AS good
          FROM ({_REQ}) AS q JOIN t ON t.complaint_type = q.complaint_type WHERE created_date IS NOT NULL)
    SELECT month_start, 'complaint_type' AS level, complaint_type, CAST(count(*) AS BIGINT) AS requests,
           CAST(count_if(good) AS BIGINT) AS within_target, count_if(good) / count(*) AS within_share
    FROM r GROUP BY 1, 3
    UNION ALL
    SELECT month_start, 'all', NULL, CAST(count(*) AS BIGINT), CAST(count_if(good) AS BIGINT), count_if(good) / count(*)
    FROM r GROUP BY 1"""

BOROUGH_COMPLAINT_MIX_SQL = f"""
    WITH r AS (SELECT CAST(date_trunc('month', created_date) AS DATE) AS month_start, complaint_type,
                      NULLIF(regexp_extract(borough, '[^ ]+$'), '') AS borough
               FROM ({_REQ}) AS q WHERE created_date IS NOT NULL)
    SELECT month_start, complaint_type, borough, CAST(count(*) AS BIGINT) AS requests,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start, complaint_type) AS share
    FROM r GROUP BY 1, 2, 3"""

CLOSURE_CURVES_SQL = f"""
    WITH r AS (SELECT complaint_type, closed_at IS NOT NULL AS closed,
                      epoch_us(coalesce(closed_at, CAST(loaded_at AS TIMESTAMP))) - epoch_us(created_at) AS t
               FROM ({state.LATEST_REQUEST_STATE_SQL}) AS q WHERE created_at IS NOT NULL),
    k AS (SELECT * FROM r WHERE t >= 0),
    s AS (SELECT DISTINCT complaint_type, t, count_if(closed) OVER (PARTITION BY complaint_type, t) AS c,
                 count(*) OVER (PARTITION BY complaint_type ORDER BY t DESC RANGE UNBOUNDED PRECEDING) AS n
          FROM k),
    g AS (SELECT complaint_type, count(*) AS requests FROM k GROUP BY 1)
    SELECT g.complaint_type, CAST(d.days AS INTEGER) AS days, CAST(g.requests AS BIGINT) AS requests,
           coalesce(product(1 - s.c / s.n), 1.0) AS open_share
    FROM g CROSS JOIN (SELECT unnest([1, 3, 7, 14, 30, 90]) AS days) AS d
    LEFT JOIN s ON s.complaint_type IS NOT DISTINCT FROM g.complaint_type AND s.t <= d.days * 86400000000
    GROUP BY g.complaint_type, d.days, g.requests"""

HOURLY_VOLUME_PROFILE_SQL = f"""
    WITH r AS (SELECT CAST(isodow(created_date) AS INTEGER) AS dow_iso, CAST(hour(created_at) AS INTEGER) AS hour,
                      created_date FROM ({_REQ}) AS q WHERE created_at IS NOT NULL),
    d AS (SELECT dow_iso, count(DISTINCT created_date) AS days FROM r GROUP BY 1)
    SELECT r.dow_iso, r.hour, CAST(count(*) AS BIGINT) AS requests, count(*) / any_value(d.days) AS mean_per_day
    FROM r JOIN d USING (dow_iso) GROUP BY 1, 2"""

OPEN_REQUEST_AGING_SQL = f"""
    WITH r AS (SELECT * FROM ({_REQ}) AS q WHERE created_date IS NOT NULL),
    a AS (SELECT max(created_date) AS as_of FROM r),
    o AS (SELECT agency, date_diff('day', created_date, a.as_of) AS age FROM r, a
          WHERE created_date <= a.as_of AND (closed_date IS NULL OR closed_date > a.as_of))
    SELECT agency, CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30'
                        WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_band,
           CAST(count(*) AS BIGINT) AS open_requests, CAST(max(age) AS INTEGER) AS oldest_days
    FROM o GROUP BY 1, 2"""
