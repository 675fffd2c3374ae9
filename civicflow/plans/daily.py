"""The daily runs: load one creation day's landed rows into the requests
table, then recompute that day in both marts.

The load scans only the key column of the requests table (all dates), and
the refresh reads one month partition of requests and rewrites one month of
each mart, so a day costs about one day of data plus a key scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.parsing import parse_request_key
from civicflow.operators import marts, quality
from civicflow.operators.requests import created_on, first_landed_per_key, new_keys, typed_requests, with_created_day
from civicflow.plans import feed as feed_jobs
from civicflow.plans import history
from civicflow.plans import quality as quality_checks
from civicflow.plans.history import rebuild_daily_metrics, rebuild_daily_totals, reconciled
from civicflow.plans.warehouse import Warehouse
from civicflow.schemas import REQUESTS_COLUMNS
from civicflow.sources import api_feed
from civicflow.sources.tables import read_api_pages, read_landed

DEFAULT_DAY = dt.date(2024, 10, 15)


def _day(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def day_batch(raw: DataFrame, day: dt.date | str, strict_keys: bool = False) -> DataFrame:
    """Raw rows created on ``day``, typed with the status rule. With
    ``strict_keys`` NULL keys are dropped and each key keeps one row: the
    first landed (ties: smallest raw columns)."""
    rows = created_on(raw, day)
    if strict_keys:
        rows = first_landed_per_key(rows.withColumn("unique_key", parse_request_key("unique_key_str")))
    return typed_requests(rows, closed_rule="status")


def append_new(batch: DataFrame, wh: Warehouse) -> DataFrame:
    """Appends the batch rows whose key is NULL or not yet in ``requests``
    (any date) and returns them. The rows are stored before the append, so
    counting them later does not re-run the anti-join against the grown table."""
    wh.create("requests")
    batch = wh.staged(batch, "batch")
    rows = wh.staged(new_keys(batch, wh.read("requests")).select(*REQUESTS_COLUMNS), "new-requests")
    wh.append(rows, "requests")
    return rows


def on_first_day(batch: DataFrame) -> DataFrame:
    """The batch rows created on the earliest date on which the batch holds
    their key, and all rows without a key."""
    keyed = batch.where(F.col("unique_key").isNotNull())
    first = keyed.groupBy("unique_key").agg(F.min("created_date").alias("created_date"))
    kept = keyed.join(first, ["unique_key", "created_date"], "left_semi")
    return kept.unionByName(batch.where(F.col("unique_key").isNull()))


def load_day(raw: DataFrame, wh: Warehouse, day: dt.date | str, strict_keys: bool = False) -> DataFrame:
    """The incremental load of one day; returns the appended rows."""
    return append_new(day_batch(raw, day, strict_keys), wh)


def refresh_day(wh: Warehouse, day: dt.date | str) -> DataFrame:
    """Recomputes ``day`` in both marts from the requests table; other days
    stay as they were. With no requests on the day it ends up absent."""
    day = _day(day)
    for name in ("daily_metrics", "daily_totals"):
        wh.create(name)
    rows = wh.read_day("requests", day)
    wh.replace_day(marts.daily_metrics(rows), "daily_metrics", day)
    wh.replace_day(marts.daily_totals_from_metrics(wh.read_day("daily_metrics", day)), "daily_totals", day)
    reconciled(wh.read_day("daily_metrics", day), wh.read_day("daily_totals", day))
    return wh.read_day("daily_metrics", day)


def run_day(raw: DataFrame, wh: Warehouse, day: dt.date | str, strict_keys: bool = False) -> dict:
    """Load, then refresh, one day. Returns the counts of what was done."""
    day = _day(day)
    loaded = load_day(raw, wh, day, strict_keys).count()
    metrics = refresh_day(wh, day).count()
    totals = wh.read_day("daily_totals", day).count()
    return {"run_day": day, "rows_loaded": loaded, "metrics_rows": metrics, "totals_rows": totals}


def refresh_days(wh: Warehouse, days: DataFrame) -> DataFrame:
    """Recomputes every date in ``days`` (a ``day`` column) in both marts from
    the requests table, in one pass; returns the new daily_metrics rows. A date
    without requests ends up absent."""
    days = wh.staged(days.select(F.col("day").alias("created_date")).distinct(), "refreshed-days")
    rows = wh.read("requests", wh.months_of(days, "created_date")).join(days, "created_date", "left_semi")
    wh.replace_days(marts.daily_metrics(rows), "daily_metrics", days)
    metric_days = days.withColumnRenamed("created_date", "metric_date")
    refreshed = wh.read("daily_metrics").join(metric_days, "metric_date", "left_semi")
    wh.replace_days(marts.daily_totals_from_metrics(refreshed), "daily_totals", days)
    target_days = days.withColumnRenamed("created_date", "target_date")
    reconciled(refreshed, wh.read("daily_totals").join(target_days, "target_date", "left_semi"))
    return refreshed


def ingest_feed_day(pages: DataFrame, wh: Warehouse, day: dt.date | str, load_hour: int = 1) -> DataFrame:
    """Flattens one day's counted feed pages and appends them to
    ``raw_requests`` with the day's file name and a load time of the next day
    at ``load_hour``. Returns the flattened rows; an empty day writes nothing."""
    day = _day(day)
    rows = api_feed.day_rows(pages, day).checkpoint(eager=True)
    loaded_at = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(load_hour))
    landed = rows.drop("page_id").withColumns(
        {"load_file": F.lit(api_feed.day_file_name(day)), "loaded_at": F.lit(loaded_at).cast("timestamp_ntz")}
    )
    if not rows.isEmpty():
        wh.append(with_created_day(landed), "raw_requests")
    return rows


# Jobs over a folder of landing tables -------------------------------------------------


def _loaded_before(landed: DataFrame, day: dt.date) -> DataFrame:
    return landed.where(F.col("loaded_at") < F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz"))


def _target(spark: SparkSession, tables_dir: str, day: dt.date, label: str, with_marts: bool) -> tuple[Warehouse, DataFrame]:
    """A warehouse whose requests hold the backfill of rows loaded before
    ``day`` (00:00), and optionally marts rebuilt from them."""
    landed = read_landed(spark, tables_dir)
    wh = Warehouse.fresh(spark, label)
    wh.overwrite(typed_requests(_loaded_before(landed, day)), "requests")
    if with_marts:
        rebuild_daily_metrics(wh)
        rebuild_daily_totals(wh, from_metrics=True)
    return wh, landed


def incremental_daily_load(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Loads one creation day against the requests of rows landed before the next day."""
    wh, landed = _target(spark, tables_dir, day + dt.timedelta(days=1), "incremental", False)
    return load_day(landed, wh, day)


def strict_incremental_load(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """As the incremental load, with one row per new non-NULL key."""
    wh, landed = _target(spark, tables_dir, day + dt.timedelta(days=1), "strict-incremental", False)
    return load_day(landed, wh, day, strict_keys=True)


def refresh_marts_for_day(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Loads one day, then recomputes it in both marts."""
    wh, landed = _target(spark, tables_dir, day + dt.timedelta(days=1), "refresh-day", True)
    load_day(landed, wh, day)
    return refresh_day(wh, day)


def daily_etl(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """The scheduled daily entry point: load, then refresh; one summary row."""
    wh, landed = _target(spark, tables_dir, day + dt.timedelta(days=1), "daily-etl", True)
    summary = run_day(landed, wh, day)
    return spark.createDataFrame([summary], "run_day date, rows_loaded bigint, metrics_rows bigint, totals_rows bigint")


def daily_replay(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = dt.date(2024, 10, 1),
    last_day: dt.date = dt.date(2024, 10, 31),
) -> DataFrame:
    """Catches a target up from rows landed before ``first_day``: loads the
    days of the range as if one after the other, each against the target as
    grown by the days before it, then replaces every replayed day in both marts.

    Of a key that several days hold, only the earliest day's rows would find it
    missing. So keeping each key's first day and dropping keys that the target
    knows gives what the daily loads would append, in one pass over the target.
    A day's requests are final once its own load has run, so the marts are
    refreshed together as well."""
    wh, landed = _target(spark, tables_dir, first_day, "replay", True)
    typed = typed_requests(landed, closed_rule="status")
    in_range = typed.where(F.col("created_date").between(F.lit(first_day), F.lit(last_day)))
    append_new(on_first_day(wh.staged(in_range, "replay")), wh)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    refresh_days(wh, days)
    return wh.read("daily_metrics").where(F.col("metric_date").between(F.lit(first_day), F.lit(last_day)))


def late_data_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brings marts built from on-time rows up to date for every creation day
    that later received late rows; returns those days' new mart rows."""
    landed = read_landed(spark, tables_dir)
    wh = Warehouse.fresh(spark, "late-refresh")
    typed = typed_requests(landed, keep=["loaded_at"])
    wh.overwrite(typed, "requests")
    deadline = F.date_add("created_date", 1).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(3))
    on_time = typed.where(F.col("created_date").isNull() | (F.col("loaded_at") <= deadline)).select(*REQUESTS_COLUMNS)
    wh.overwrite(marts.daily_metrics(on_time), "daily_metrics")
    wh.overwrite(marts.daily_totals(on_time), "daily_totals")
    late_days = quality.late_arrival_days(landed).select(F.col("created_date").alias("day"))
    return refresh_days(wh, late_days)


def api_daily_ingest(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Flattens one day's feed pages and appends them to the raw landing table."""
    wh = Warehouse.fresh(spark, "api-ingest")
    return ingest_feed_day(read_api_pages(spark, tables_dir), wh, day)


def daily_ingest_and_etl(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """One scheduled day: ingest the feed day into the landing table, then
    load and refresh that day over it."""
    day = _day(day)
    next_day = day + dt.timedelta(days=1)
    wh, landed = _target(spark, tables_dir, next_day, "ingest-etl", True)
    wh.overwrite(with_created_day(_loaded_before(landed, next_day)), "raw_requests")
    ingested = ingest_feed_day(read_api_pages(spark, tables_dir), wh, day).count()
    summary = run_day(wh.read_day("raw_requests", day), wh, day)
    row = {"run_day": day, "rows_ingested": ingested, **{k: summary[k] for k in ("rows_loaded", "metrics_rows", "totals_rows")}}
    return spark.createDataFrame(
        [row], "run_day date, rows_ingested bigint, rows_loaded bigint, metrics_rows bigint, totals_rows bigint"
    )


# DuckDB statements of what the daily jobs return for the default day.
_TARGET = history.requests_sql("loaded_at < TIMESTAMP '2024-10-16 00:00:00'")
_BATCH = history.requests_sql("CAST(created_at AS DATE) = DATE '2024-10-15'", closed_rule="status")

INCREMENTAL_DAILY_LOAD_SQL = f"""
    SELECT b.* FROM ({_BATCH}) AS b
    WHERE b.unique_key IS NULL OR NOT EXISTS (SELECT 1 FROM ({_TARGET}) AS t WHERE t.unique_key = b.unique_key)"""

STRICT_INCREMENTAL_LOAD_SQL = f"""
    WITH b AS ({history.requests_sql("CAST(created_at AS DATE) = DATE '2024-10-15'", closed_rule="status",
                                     extra=", loaded_at, unique_key_str, created_date_str, closed_date_str, "
                                           "location_type, incident_address, street_name")}),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY loaded_at, unique_key_str NULLS FIRST,
                 created_date_str NULLS FIRST, closed_date_str NULLS FIRST, agency NULLS FIRST, agency_name NULLS FIRST,
                 complaint_type NULLS FIRST, descriptor NULLS FIRST, location_type NULLS FIRST, incident_zip NULLS FIRST,
                 incident_address NULLS FIRST, street_name NULLS FIRST, status NULLS FIRST, borough NULLS FIRST,
                 latitude NULLS FIRST, longitude NULLS FIRST) AS rn
               FROM b WHERE unique_key IS NOT NULL)
    SELECT unique_key, created_at, closed_at, created_date, closed_date, agency, agency_name, complaint_type,
           descriptor, status, borough, incident_zip, latitude, longitude, response_time_hours, is_closed
    FROM ranked
    WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM ({_TARGET}) AS t WHERE t.unique_key = ranked.unique_key)"""

_REFRESHED = f"SELECT * FROM ({_TARGET}) AS t UNION ALL {INCREMENTAL_DAILY_LOAD_SQL}"
REFRESH_MARTS_FOR_DAY_SQL = (
    f"SELECT * FROM ({history.daily_metrics_sql(_REFRESHED)}) AS m WHERE metric_date = DATE '2024-10-15'"
)
DAILY_ETL_SQL = f"""
    SELECT DATE '2024-10-15' AS run_day,
           (SELECT CAST(count(*) AS BIGINT) FROM ({INCREMENTAL_DAILY_LOAD_SQL}) AS l) AS rows_loaded,
           (SELECT CAST(count(*) AS BIGINT) FROM ({REFRESH_MARTS_FOR_DAY_SQL}) AS m) AS metrics_rows,
           (SELECT CAST(count(*) AS BIGINT) FROM ({history.daily_totals_sql(_REFRESHED)}) AS t
            WHERE target_date = DATE '2024-10-15') AS totals_rows"""

LATE_DATA_REFRESH_SQL = f"""
    SELECT m.* FROM ({history.DAILY_METRICS_MART_SQL}) AS m
    WHERE m.metric_date IN (SELECT created_date FROM ({quality_checks.LATE_ARRIVAL_DAYS_SQL}) AS l)"""

# The replay in set form: a batch row survives when its key is NULL, or the
# key is absent from the start target and the row's day is the first day of
# the range on which the key appears (all its rows of that day survive).
_START = history.requests_sql("loaded_at < TIMESTAMP '2024-10-01 00:00:00'")
_RANGE = history.requests_sql(
    "CAST(created_at AS DATE) BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'", closed_rule="status"
)
DAILY_REPLAY_SQL = f"""
    WITH b AS ({_RANGE}),
    first_day AS (SELECT unique_key, min(created_date) AS d FROM b WHERE unique_key IS NOT NULL GROUP BY 1),
    kept AS (SELECT b.* FROM b LEFT JOIN first_day AS f ON f.unique_key = b.unique_key
             WHERE b.unique_key IS NULL
                OR (b.created_date = f.d AND NOT EXISTS (SELECT 1 FROM ({_START}) AS t WHERE t.unique_key = b.unique_key))),
    stored AS (SELECT * FROM ({_START}) AS s WHERE created_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'
               UNION ALL SELECT * FROM kept)
    SELECT * FROM ({history.daily_metrics_sql("SELECT * FROM stored")}) AS m"""

_RAW_COLS = (
    "unique_key_str, created_date_str, closed_date_str, agency, agency_name, complaint_type, descriptor, "
    "location_type, incident_zip, incident_address, street_name, status, borough, latitude, longitude"
)
_WITH_FEED = f"""(SELECT {_RAW_COLS} FROM landed_requests WHERE loaded_at < TIMESTAMP '2024-10-16 00:00:00'
                 UNION ALL SELECT {_RAW_COLS} FROM ({{feed_day}}) AS f)"""


def _ingest_and_etl_sql() -> str:
    raw = _WITH_FEED.format(feed_day=feed_jobs.API_DAILY_INGEST_SQL)
    batch = history.requests_sql("CAST(created_at AS DATE) = DATE '2024-10-15'", closed_rule="status", source=raw)
    loaded = f"""
        SELECT b.* FROM ({batch}) AS b
        WHERE b.unique_key IS NULL OR NOT EXISTS (SELECT 1 FROM ({_TARGET}) AS t WHERE t.unique_key = b.unique_key)"""
    stored = f"SELECT * FROM ({_TARGET}) AS t UNION ALL {loaded}"
    return f"""
    SELECT DATE '2024-10-15' AS run_day,
           (SELECT CAST(count(*) AS BIGINT) FROM ({feed_jobs.API_DAILY_INGEST_SQL}) AS f) AS rows_ingested,
           (SELECT CAST(count(*) AS BIGINT) FROM ({loaded}) AS l) AS rows_loaded,
           (SELECT CAST(count(*) AS BIGINT) FROM ({history.daily_metrics_sql(stored)}) AS m
            WHERE metric_date = DATE '2024-10-15') AS metrics_rows,
           (SELECT CAST(count(*) AS BIGINT) FROM ({history.daily_totals_sql(stored)}) AS t
            WHERE target_date = DATE '2024-10-15') AS totals_rows"""


DAILY_INGEST_AND_ETL_SQL = _ingest_and_etl_sql()
