"""Typing, cleaning and marts on hand-written rows, in UTC and in a session
zone with a daylight-saving gap (wall-clock results must not move)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicflow.functions.parsing import clean_borough, iso_to_us_text, parse_request_key, parse_us_timestamp, zip5
from civicflow.operators import marts
from civicflow.operators.requests import new_keys, typed_requests
from civicflow.schemas import RAW_SCHEMA

# Made-up landing rows covering the rules: unpadded text, midnight, a closing
# time before creation, a time inside New York's 2024 spring-forward gap, a
# repeated row, an unusable key, an impossible date.
EDGE_ROWS = [
    ("1", "03/09/2024 10:00:00 AM", "03/09/2024 01:30:00 PM", "Closed", "03 BRONX"),
    ("2", "03/09/2024 12:00:00 AM", "", None, "BRONX"),
    ("3", "03/09/2024 12:00:00 PM", "03/09/2024 11:00:00 AM", "Pending", "BRONX"),
    ("4", "03/10/2024 02:30:00 AM", "03/10/2024 04:00:00 AM", "CLOSED", "STATEN ISLAND"),
    ("4", "03/10/2024 02:30:00 AM", "03/10/2024 04:00:00 AM", "CLOSED", "STATEN ISLAND"),
    ("n/a", "03/10/2024 11:59:59 PM", None, "Closed", "QUEENS "),
    ("7", "02/30/2024 09:00:00 AM", "03/01/2024 09:00:00 AM", "Closed", "Unspecified"),
]


def raw_frame(spark, rows=EDGE_ROWS):
    full = [
        (k, c, d, "AG", "Agency", "Noise", None, None, "10001", None, None, s, b, None, None)
        for (k, c, d, s, b) in rows
    ]
    return spark.createDataFrame(full, RAW_SCHEMA)


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


def test_typed_rows(spark, zone):
    rows = typed_requests(raw_frame(spark)).orderBy("unique_key", "created_at").collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.unique_key, []).append(r)
    assert by_key[1][0].response_time_hours == 3.5
    assert by_key[2][0].response_time_hours is None and by_key[2][0].is_closed is False
    assert by_key[3][0].response_time_hours == -1.0 and by_key[3][0].is_closed is True
    gap = by_key[4][0]
    assert gap.created_at == dt.datetime(2024, 3, 10, 2, 30) and gap.response_time_hours == 1.5
    assert by_key[None][0].created_date == dt.date(2024, 3, 10)
    assert by_key[7][0].created_at is None and by_key[7][0].response_time_hours is None


def test_status_rule(spark):
    rows = typed_requests(raw_frame(spark), closed_rule="status").collect()
    closed = sorted((r.status, r.is_closed) for r in rows if r.status is not None)
    assert ("CLOSED", False) in closed and ("Closed", True) in closed and ("Pending", False) in closed
    assert all(r.is_closed is False for r in rows if r.status is None)


def test_daily_marts(spark, zone):
    req = typed_requests(raw_frame(spark))
    got = {(r.metric_date.isoformat(), r.borough): r for r in marts.daily_metrics(req).collect()}
    assert (got[("2024-03-09", "BRONX")].requests_count, got[("2024-03-09", "BRONX")].closed_count) == (3, 2)
    assert got[("2024-03-09", "BRONX")].avg_response_hours == pytest.approx(1.25)
    assert got[("2024-03-10", "ISLAND")].requests_count == 2 and got[("2024-03-10", "ISLAND")].avg_response_hours == 1.5
    assert got[("2024-03-10", None)].requests_count == 1 and got[("2024-03-10", None)].avg_response_hours is None
    totals = {r.target_date.isoformat(): r for r in marts.daily_totals(req).collect()}
    assert (totals["2024-03-09"].total_requests, totals["2024-03-09"].dow_iso, totals["2024-03-09"].is_weekend) == (3, 6, True)
    assert (totals["2024-03-10"].total_requests, totals["2024-03-10"].dow_iso, totals["2024-03-10"].month_num) == (3, 7, 3)


def test_new_keys_keeps_nulls_and_repeats(spark):
    batch = typed_requests(raw_frame(spark)).where(F.col("created_date") == dt.date(2024, 3, 10))
    empty = typed_requests(raw_frame(spark, [])).select("unique_key")
    first = new_keys(batch, empty)
    assert sorted(str(r.unique_key) for r in first.collect()) == ["4", "4", "None"]
    again = new_keys(batch, first.select("unique_key"))
    assert [r.unique_key for r in again.collect()] == [None]


def test_key_and_text_parsers(spark):
    df = spark.createDataFrame(
        [(" 0012.5 ", "3/9/2024 1:05:00 PM", "QUEENS ", "2025-11-22T00:00:07.000+02:00", " 10001-1234"),
         ("1.2E7", "12/01/2024 00:30:00 AM", "BROOKLYN\u00a0", "2025-11-22", "00000"),
         ("-12.5", "12/01/2024 12:00:00 AM", "", "junk", "1234"),
         ("99999999999999999999", "02/29/2023 01:00:00 PM", None, "", None)],
        "k string, t string, b string, iso string, z string",
    )
    rows = df.select(
        parse_request_key("k").alias("k"),
        parse_us_timestamp("t").alias("t"),
        clean_borough("b").alias("b"),
        iso_to_us_text("iso").alias("iso"),
        zip5("z").alias("z"),
    ).collect()
    assert [r.k for r in rows] == [13, 12000000, -13, None]
    assert [r.t for r in rows] == [dt.datetime(2024, 3, 9, 13, 5), None, dt.datetime(2024, 12, 1, 0, 0), None]
    assert [r.b for r in rows] == [None, "BROOKLYN\u00a0", None, None]
    assert [r.iso for r in rows] == ["11/22/2025 12:00:07 AM", "11/22/2025 12:00:00 AM", "", ""]
    assert [r.z for r in rows] == ["10001", None, None, None]


def test_times_that_only_nearly_match_are_null(spark):
    from civicflow.functions.parsing import iso_to_us_text, parse_us_timestamp

    rows = [("01/02/2024 10:30:60 AM",), ("01/02/2024 10:30:00 PM\n",), ("01/02/2024 10:30:59 PM",)]
    found = spark.createDataFrame(rows, "t string").select(parse_us_timestamp("t").cast("string")).collect()
    assert [r[0] for r in found] == [None, None, "2024-01-02 22:30:59"]
    iso = [("2024-01-01+05:00",), ("2024-01-01T10:30:60",), ("2024-01-01T10:30:05+02:00",)]
    found = spark.createDataFrame(iso, "t string").select(iso_to_us_text("t")).collect()
    assert [r[0] for r in found] == ["01/01/2024 12:00:00 AM", "", "01/01/2024 10:30:05 AM"]


def test_body_followed_by_other_text_is_not_json(spark):
    from civicflow.sources.api_feed import page_verdicts

    bodies = ["[1] trailing", "[1,2]]", '[{"a": 1}]', '{"a": 1}', "[1"]
    pages = spark.createDataFrame([(200, b) for b in bodies], "http_status int, body string")
    assert [r.verdict for r in page_verdicts(pages).collect()] == ["not_json", "not_json", "ok", "not_array", "not_json"]


def test_location_text_holding_json_is_no_object(spark):
    # records made up for this test
    from civicflow.sources.api_feed import coordinate_sources, page_records

    body = r'''[{"location": "{\"latitude\": \"40.7\", \"longitude\": \"-73.9\"}"}, 7,
        {"location": {"latitude": "40.7", "longitude": "-73.9"}, "agency": "A"}, {"location": "corner"}]'''
    pages = spark.createDataFrame([(1, body)], "page_id long, body string")
    rows = coordinate_sources(page_records(pages)).orderBy("position").collect()
    assert [(r.position, r.source, r.latitude) for r in rows] == [(1, "none", None), (3, "location", 40.7), (4, "none", None)]
    assert [r.rec["agency"] for r in page_records(pages).where("position = 3").collect()] == ["A"]
