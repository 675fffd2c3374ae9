"""The paged feed reader, replaying saved responses (no network)."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from civicflow import __main__ as command_line
from civicflow.plans.warehouse import Warehouse
from civicflow.schemas import API_PAGES_SCHEMA
from civicflow.sources import feed_reader
from civicflow.streaming import feed_scan

MIDNIGHT = dt.datetime(2024, 9, 1)


def made_up_pages(counts, size=2, missing=()):
    """Responses invented for the test: `counts` records a day, in pages of `size`."""
    rows = []
    for day, count in counts.items():
        for offset in range(0, count + 1, size):
            records = [
                {"unique_key": f"{day.day:02d}{i:03d}", "created_date": f"{day}T0{i % 10}:00:00.000", "n": {"a": [1, None]}}
                for i in range(offset, min(offset + size, count))
            ]
            body = (500, None) if (day, offset) in missing else (200, json.dumps(records))
            rows.append((len(rows), "feed-00", day, offset, size, MIDNIGHT, *body))
    return rows


def saved(spark, rows):
    folder = tempfile.mkdtemp(prefix="saved-feed-") + "/responses"
    feed_reader.save_responses(spark.createDataFrame(rows, API_PAGES_SCHEMA), folder)
    return folder


DAYS = [dt.date(2024, 8, day) for day in range(1, 6)]


def test_a_day_ends_with_a_short_page(spark):
    folder = saved(spark, made_up_pages({DAYS[0]: 0, DAYS[1]: 3, DAYS[2]: 4}))
    for day, pages in zip(DAYS, (1, 2, 3)):
        assert feed_reader.fetch_day(spark, day, saved=folder, page_size="2").count() == pages


def test_a_missing_page_is_no_empty_page(spark):
    rows = made_up_pages({DAYS[0]: 5})
    folder = saved(spark, [row for row in rows if row[3] != 2])
    with pytest.raises(Exception, match="no valid page for 2024-08-01 at offset 2"):
        feed_reader.fetch_day(spark, DAYS[0], saved=folder, page_size="2").count()


def test_stream_goes_on_where_it_stopped(spark):
    counts = dict(zip(DAYS, (3, 4, 5, 0, 2)))
    rows = made_up_pages(counts, missing={(DAYS[2], 2)})
    folder, wh = saved(spark, rows), Warehouse.fresh(spark, "feed-scan-test")
    options = {"saved": folder, "page_size": "2", "start_day": "2024-08-01"}
    assert feed_scan.scan_feed(wh, end_day="2024-08-02", **options).count() == 2 + 3
    for _ in range(2):  # the second run finds nothing new
        pages = feed_scan.scan_feed(wh, end_day="2024-08-05", **options)
    assert sorted(r.page_id for r in pages.collect()) == [row[0] for row in rows if row[2] != DAYS[2]]
    assert [tuple(r) for r in feed_scan.failed_days(wh).collect()] == [("feed-00", DAYS[2], 2, 500)]
    records = feed_scan.page_elements(pages)
    assert records.count() == 3 + 4 + 0 + 2
    first = records.where("fetch_day = '2024-08-02' and page_offset = 2 and position = 2").select(F.to_json("record")).first()[0]
    assert json.loads(first) == {"unique_key": "02003", "created_date": "2024-08-02T03:00:00.000", "n": {"a": [1, None]}}


def test_daily_run_fetches_its_day(spark, monkeypatch):
    folder, root = saved(spark, made_up_pages({DAYS[1]: 5})), tempfile.mkdtemp(prefix="warehouse-")
    arguments = ["ingest-daily", "--warehouse", root, "--day", "2024-08-02", "--saved", folder, "--page-size", "2"]
    out = command_line.main(arguments)
    assert (out["rows_ingested"], out["rows_loaded"], out["totals_rows"]) == (5, 5, 1)
    assert command_line.main(arguments)["rows_loaded"] == 0  # its keys are known by now
