"""Data-quality jobs over the landing table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import quality
from civicflow.operators.requests import (
    day_window,
    invalid_rows,
    new_keys,
    typed_requests,
    valid_rows,
)
from civicflow.functions.parsing import parse_us_timestamp
from civicflow.plans import history
from civicflow.plans.warehouse import Warehouse
from civicflow.sources.tables import read_landed

DEFAULT_DAY = dt.date(2024, 10, 15)


def quarantine_and_load(landed: DataFrame, wh: Warehouse) -> DataFrame:
    """Writes rows that cannot be typed to ``quarantine`` and types only the
    rest into ``requests``. Returns the quarantined rows."""
    invalid_rows(landed).write.mode("overwrite").parquet(wh.path("quarantine"))
    wh.overwrite(typed_requests(valid_rows(landed)), "requests")
    return wh.spark.read.parquet(wh.path("quarantine"))


def raw_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: bad keys, bad times, negative durations, missing
    coordinates and repeated rows."""
    return quality.raw_quality_profile(read_landed(spark, tables_dir))


def invalid_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantines untypable rows and loads the others."""
    return quarantine_and_load(read_landed(spark, tables_dir), Warehouse.fresh(spark, "quarantine"))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys landed more than once."""
    return quality.duplicate_key_report(read_landed(spark, tables_dir))


def coordinate_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with missing, zero or out-of-area coordinates."""
    return quality.coordinate_validation(read_landed(spark, tables_dir))


def closed_rule_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation date, where the two closed rules disagree."""
    return quality.closed_rule_disagreement(read_landed(spark, tables_dir))


def late_arrival_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation days that received rows after their scheduled refresh."""
    return quality.late_arrival_days(read_landed(spark, tables_dir))


def response_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response hours of every typed request with a key."""
    typed = typed_requests(read_landed(spark, tables_dir))
    return typed.where(F.col("unique_key").isNotNull()).select(
        "unique_key", "created_at", "closed_at", "response_time_hours"
    )


def day_window_filter(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Rows created in the half-open window of one day."""
    landed = read_landed(spark, tables_dir)
    rows = landed.select("unique_key_str", parse_us_timestamp("created_date_str").alias("created_at"), "load_file")
    return day_window(rows, "created_at", day)


def new_keys_anti_join(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Rows created on or after ``day`` whose key the earlier rows lack."""
    typed = typed_requests(read_landed(spark, tables_dir))
    since = F.col("created_date") >= F.lit(day)
    batch = typed.where(since)
    target = typed.where(~since | F.col("created_date").isNull())
    return new_keys(batch, target).select("unique_key", "created_date", "status")




# DuckDB statements of what the checks above return (see plans.history).
_US = r"'^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M$'"
_KEY = "TRY_CAST(TRY_CAST(unique_key_str AS DECIMAL(38,0)) AS BIGINT)"
_CREATED = f"CASE WHEN regexp_matches(created_date_str, {_US}) THEN try_strptime(created_date_str, '%m/%d/%Y %I:%M:%S %p') END"
_CLOSED = f"CASE WHEN regexp_matches(closed_date_str, {_US}) THEN try_strptime(closed_date_str, '%m/%d/%Y %I:%M:%S %p') END"
_LANDED_COLS = (
    "unique_key_str, created_date_str, closed_date_str, agency, agency_name, complaint_type, descriptor, "
    "location_type, incident_zip, incident_address, street_name, status, borough, latitude, longitude, "
    "load_file, loaded_at"
)

RAW_QUALITY_PROFILE_SQL = f"""
    WITH t AS (SELECT *, {_KEY} AS k, {_CREATED} AS c, {_CLOSED} AS d FROM landed_requests),
    v AS (SELECT load_file, count(*) AS n FROM landed_requests GROUP BY ALL)
    SELECT load_file, CAST(count(*) AS BIGINT) AS rows,
           CAST(count_if(k IS NULL) AS BIGINT) AS bad_key,
           CAST(count_if(c IS NULL) AS BIGINT) AS bad_created,
           CAST(count_if(coalesce(epoch(d) - epoch(c) < 0, FALSE)) AS BIGINT) AS negative_hours,
           CAST(count_if(latitude IS NULL OR longitude IS NULL) AS BIGINT) AS missing_coordinates,
           CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_LANDED_COLS} FROM landed_requests AS x
                                                  WHERE x.load_file = t.load_file) AS y) AS BIGINT) AS repeated_rows
    FROM t GROUP BY load_file"""

INVALID_ROW_QUARANTINE_SQL = f"""
    SELECT {_LANDED_COLS},
           CASE WHEN {_KEY} IS NULL THEN 'bad_key' ELSE 'bad_created' END AS reason
    FROM landed_requests WHERE {_KEY} IS NULL OR ({_CREATED}) IS NULL"""

DUPLICATE_KEY_REPORT_SQL = f"""
    WITH t AS (SELECT {_KEY} AS unique_key, * FROM landed_requests)
    SELECT unique_key, CAST(count(*) AS BIGINT) AS rows,
           CAST((SELECT count(*) FROM (SELECT DISTINCT {_LANDED_COLS} FROM t AS x WHERE x.unique_key = g.unique_key) AS y) AS BIGINT) AS versions,
           min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM t AS g WHERE unique_key IS NOT NULL GROUP BY unique_key HAVING count(*) > 1"""

COORDINATE_VALIDATION_SQL = """
    SELECT * FROM (
      SELECT unique_key_str, load_file, latitude, longitude,
             CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN 'missing'
                  WHEN latitude = 0 AND longitude = 0 THEN 'zero'
                  WHEN NOT (latitude BETWEEN 40.49 AND 40.92) OR NOT (longitude BETWEEN -74.26 AND -73.69) THEN 'outside'
             END AS problem
      FROM landed_requests) AS t
    WHERE problem IS NOT NULL"""

CLOSED_RULE_DISAGREEMENT_SQL = f"""
    WITH t AS (SELECT CAST(({_CREATED}) AS DATE) AS created_date, ({_CLOSED}) IS NOT NULL AS a,
                      coalesce(status = 'Closed', FALSE) AS b FROM landed_requests)
    SELECT created_date, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(a) AS BIGINT) AS closed_by_time,
           CAST(count_if(b) AS BIGINT) AS closed_by_status, CAST(count_if(a AND NOT b) AS BIGINT) AS only_time,
           CAST(count_if(b AND NOT a) AS BIGINT) AS only_status
    FROM t WHERE created_date IS NOT NULL GROUP BY 1"""

LATE_ARRIVAL_DAYS_SQL = f"""
    WITH t AS (SELECT CAST(({_CREATED}) AS DATE) AS created_date, loaded_at FROM landed_requests),
    f AS (SELECT *, loaded_at > created_date + INTERVAL 1 DAY + INTERVAL 3 HOUR AS late FROM t
          WHERE created_date >= DATE '2024-07-01')
    SELECT created_date, CAST(count_if(late) AS BIGINT) AS late_rows, CAST(count(*) AS BIGINT) AS rows,
           max(CASE WHEN late THEN loaded_at END) AS last_loaded_at
    FROM f GROUP BY 1 HAVING count_if(late) > 0"""

RESPONSE_HOURS_SQL = f"""
    SELECT unique_key, created_at, closed_at, response_time_hours
    FROM ({history.REQUESTS_BACKFILL_SQL}) AS r WHERE unique_key IS NOT NULL"""

DAY_WINDOW_FILTER_SQL = f"""
    SELECT unique_key_str, created_at, load_file FROM (SELECT *, {_CREATED} AS created_at FROM landed_requests) AS t
    WHERE created_at >= TIMESTAMP '2024-10-15 00:00:00' AND created_at < TIMESTAMP '2024-10-16 00:00:00'"""

NEW_KEYS_ANTI_JOIN_SQL = f"""
    WITH t AS ({history.REQUESTS_BACKFILL_SQL})
    SELECT b.unique_key, b.created_date, b.status FROM t AS b
    WHERE b.created_date >= DATE '2024-10-15'
      AND (b.unique_key IS NULL OR NOT EXISTS (
           SELECT 1 FROM t AS g WHERE (g.created_date < DATE '2024-10-15' OR g.created_date IS NULL)
                                  AND g.unique_key = b.unique_key))"""
