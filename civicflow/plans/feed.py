"""Jobs over the stored pages of the paged JSON feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.plans.warehouse import Warehouse
from civicflow.operators import service
from civicflow.sources import api_feed
from civicflow.sources.tables import read_api_pages, read_landed

DEFAULT_DAY = dt.date(2024, 10, 15)


def validate_pages(pages: DataFrame, wh: Warehouse) -> DataFrame:
    """Writes rejected pages with their verdict to ``page_quarantine`` and
    returns the verdict of every page; only 'ok' pages go on to flattening."""
    verdicts = api_feed.page_verdicts(pages).checkpoint(eager=True)
    verdicts.where(F.col("verdict") != "ok").write.mode("overwrite").parquet(wh.path("page_quarantine"))
    return verdicts


def api_page_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and record count of every stored feed response."""
    wh = Warehouse.fresh(spark, "page-validation")
    return validate_pages(read_api_pages(spark, tables_dir), wh).select("page_id", "fetch_day", "verdict", "records")


def api_paging_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and fetch day: counted pages, records, completeness, failures."""
    return api_feed.paging_completeness(read_api_pages(spark, tables_dir))


def api_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object of every valid page as fifteen raw columns and its page."""
    return api_feed.flatten(api_feed.page_records(api_feed.ok_pages(read_api_pages(spark, tables_dir))))


def coordinate_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each feed record's coordinates come from, and their values."""
    return api_feed.coordinate_sources(api_feed.page_records(api_feed.ok_pages(read_api_pages(spark, tables_dir))))


def iso_to_us_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed creation and closing times rewritten to the landing text format."""
    pages = api_feed.ok_pages(read_api_pages(spark, tables_dir))
    return api_feed.iso_datetimes(api_feed.page_records(pages, keep_text=True))


def api_payload_landing(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Appends one day's feed records whole to the raw payload table."""
    wh = Warehouse.fresh(spark, "api-payload")
    docs = api_feed.payload_documents(read_api_pages(spark, tables_dir), day)
    docs.write.mode("append").parquet(wh.path("raw_payload"))
    return spark.read.parquet(wh.path("raw_payload"))


def status_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed status changes of feed records across repeated fetches."""
    return api_feed.status_changes(read_api_pages(spark, tables_dir))


# DuckDB statements of what the feed jobs return, over the stored pages.
_ISO = r"'^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?$'"
_NUMERIC = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"


def _iso_us_sql(x: str) -> str:
    def g(i: int, default: str | None = None) -> str:
        part = f"regexp_extract({x}, {_ISO}, {i})"
        return part if default is None else f"coalesce(nullif({part}, ''), '{default}')"

    ts = (
        f"try_strptime(concat({g(1)}, '-', {g(2)}, '-', {g(3)}, ' ', {g(4, '00')}, ':', {g(5, '00')}, ':', "
        f"{g(6, '00')}), '%Y-%m-%d %H:%M:%S')"
    )
    return f"CASE WHEN regexp_matches({x}, {_ISO}) THEN coalesce(strftime({ts}, '%m/%d/%Y %I:%M:%S %p'), '') ELSE '' END"


def _num_sql(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {_NUMERIC}) THEN TRY_CAST(trim({x}) AS DOUBLE) END"


_VERDICT = """CASE WHEN http_status <> 200 THEN 'http_error'
                   WHEN body IS NULL THEN 'no_body'
                   WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN 'ok'
                   WHEN json_valid(body) THEN 'not_array'
                   ELSE 'not_json' END"""

API_PAGE_VALIDATION_SQL = f"""
    SELECT page_id, fetch_day, verdict, CASE WHEN verdict = 'ok' THEN CAST(json_array_length(body) AS BIGINT) END AS records
    FROM (SELECT *, {_VERDICT} AS verdict FROM api_pages) AS v"""

_OK_PAGES = f"SELECT * FROM (SELECT *, {_VERDICT} AS verdict FROM api_pages) AS v WHERE verdict = 'ok'"
_COUNTED = f"""
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed, fetch_day, page_offset
                                               ORDER BY fetched_at DESC, page_id DESC) AS rn
                   FROM ({_OK_PAGES}) AS o) AS c WHERE rn = 1"""


def _objects(pages: str) -> str:
    return f"""
    SELECT * FROM (
      SELECT page_id, fetched_at, feed, page_offset, i + 1 AS position, json_extract(body, '$[' || i || ']') AS e
      FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM ({pages}) AS p) AS x
    ) AS y WHERE json_type(e) = 'OBJECT'"""


def _text(key: str) -> str:
    return f"json_extract_string(e, '$.{key}')"


_FLAT = "json_exists(e, '$.latitude') AND json_exists(e, '$.longitude')"
_LOC = "json_type(e, '$.location') = 'OBJECT'"
_LAT = f"CASE WHEN {_FLAT} THEN {_num_sql(_text('latitude'))} WHEN {_LOC} THEN {_num_sql(_text('location.latitude'))} END"
_LON = f"CASE WHEN {_FLAT} THEN {_num_sql(_text('longitude'))} WHEN {_LOC} THEN {_num_sql(_text('location.longitude'))} END"


def _flat_sql(objects: str) -> str:
    return f"""
    SELECT {_text('unique_key')} AS unique_key_str,
           {_iso_us_sql(_text('created_date'))} AS created_date_str,
           {_iso_us_sql(_text('closed_date'))} AS closed_date_str,
           {_text('agency')} AS agency, {_text('agency_name')} AS agency_name,
           {_text('complaint_type')} AS complaint_type, {_text('descriptor')} AS descriptor,
           {_text('location_type')} AS location_type, {_text('incident_zip')} AS incident_zip,
           {_text('incident_address')} AS incident_address, {_text('street_name')} AS street_name,
           {_text('status')} AS status, {_text('borough')} AS borough,
           {_LAT} AS latitude, {_LON} AS longitude, page_id
    FROM ({objects}) AS o"""


API_FLATTEN_SQL = _flat_sql(_objects(_OK_PAGES))

API_DAILY_INGEST_SQL = _flat_sql(_objects(f"SELECT * FROM ({_COUNTED}) AS d WHERE fetch_day = DATE '2024-10-15'"))

COORDINATE_FALLBACK_SQL = f"""
    SELECT page_id, CAST(position AS BIGINT) AS position,
           CASE WHEN {_FLAT} THEN 'flat' WHEN {_LOC} THEN 'location' ELSE 'none' END AS source,
           {_LAT} AS latitude, {_LON} AS longitude
    FROM ({_objects(_OK_PAGES)}) AS o"""

ISO_TO_US_DATETIME_SQL = f"""
    SELECT page_id, CAST(position AS BIGINT) AS position,
           CASE WHEN json_type(e, '$.created_date') = 'VARCHAR' THEN json_extract_string(e, '$.created_date') END AS created_iso,
           CASE WHEN json_type(e, '$.closed_date') = 'VARCHAR' THEN json_extract_string(e, '$.closed_date') END AS closed_iso,
           {_iso_us_sql("json_extract_string(e, '$.created_date')")} AS created_us,
           {_iso_us_sql("json_extract_string(e, '$.closed_date')")} AS closed_us
    FROM ({_objects(_OK_PAGES)}) AS o"""

API_PAGING_COMPLETENESS_SQL = f"""
    WITH v AS (SELECT feed, fetch_day, {_VERDICT} AS verdict FROM api_pages),
    g AS (SELECT feed, fetch_day, CAST(count_if(verdict <> 'ok') AS BIGINT) AS failed_requests FROM v GROUP BY 1, 2),
    c AS (SELECT feed, fetch_day, count(*) AS pages, sum(json_array_length(body)) AS records,
                 max(page_offset) AS last_off, arg_max(page_limit, page_offset) AS lim,
                 arg_max(json_array_length(body), page_offset) AS last_records,
                 count_if(page_offset % page_limit <> 0) AS misaligned
          FROM ({_COUNTED}) AS x GROUP BY 1, 2)
    SELECT g.feed, g.fetch_day, CAST(coalesce(c.pages, 0) AS BIGINT) AS pages,
           CAST(coalesce(c.records, 0) AS BIGINT) AS records,
           coalesce(c.lim > 0 AND c.misaligned = 0 AND c.pages = c.last_off / c.lim + 1 AND c.last_records < c.lim,
                    FALSE) AS complete,
           g.failed_requests
    FROM g LEFT JOIN c ON g.feed = c.feed AND g.fetch_day = c.fetch_day"""

STATUS_CHANGE_LOG_SQL = f"""
    WITH obs AS (SELECT DISTINCT json_extract_string(e, '$.unique_key') AS unique_key, fetched_at,
                        json_extract_string(e, '$.status') AS status
                 FROM ({_objects(_OK_PAGES)}) AS o WHERE json_extract_string(e, '$.unique_key') IS NOT NULL),
    seq AS (SELECT *, lag(status) OVER w AS old_status, row_number() OVER w AS rn FROM obs
            WINDOW w AS (PARTITION BY unique_key ORDER BY fetched_at, status NULLS FIRST))
    SELECT unique_key, fetched_at AS changed_at, old_status, status AS new_status
    FROM seq WHERE rn > 1 AND old_status IS DISTINCT FROM status"""


def landing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests the feed returned that never landed or landed only as open."""
    records = api_feed.page_records(api_feed.counted_pages(read_api_pages(spark, tables_dir)))
    fetched = records.select("fetch_day", F.col("rec")["unique_key"].alias("unique_key"), F.col("rec")["status"].alias("status"))
    return service.landing_gaps(fetched, read_landed(spark, tables_dir))


LANDING_GAPS_SQL = f"""
    WITH f AS (SELECT fetch_day, TRY_CAST(TRY_CAST({_text('unique_key')} AS DECIMAL(38,0)) AS BIGINT) AS k,
                      coalesce({_text('status')} = 'Closed', FALSE) AS c
               FROM ({_objects(_COUNTED)}) AS o JOIN (SELECT DISTINCT page_id, fetch_day FROM api_pages) AS p USING (page_id)),
    g AS (SELECT fetch_day, k, bool_or(c) AS c FROM f WHERE k IS NOT NULL GROUP BY 1, 2),
    l AS (SELECT TRY_CAST(TRY_CAST(unique_key_str AS DECIMAL(38,0)) AS BIGINT) AS k,
                 bool_or(coalesce(status = 'Closed', FALSE)) AS c FROM landed_requests GROUP BY 1)
    SELECT g.fetch_day, g.k AS unique_key, CASE WHEN l.k IS NULL THEN 'missing' ELSE 'stale' END AS gap
    FROM g LEFT JOIN l ON l.k = g.k WHERE l.k IS NULL OR (g.c AND NOT l.c)"""
