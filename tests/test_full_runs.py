"""The catch-up from the feed against the same days run one by one."""

import datetime as dt

from pyspark.sql import functions as F

from civicflow.operators.requests import with_created_day
from civicflow.plans import daily, full_runs, history
from civicflow.plans.warehouse import Warehouse
from civicflow.sources.tables import read_api_pages, read_landed


def rows(df):
    return sorted(tuple((v is None, str(v)) for v in r) for r in df.collect())


def test_catch_up_equals_daily_runs(spark, sf001):
    days = [dt.date(2024, 9, 1) + dt.timedelta(days=n) for n in range(3)]
    pages = read_api_pages(spark, sf001).where(F.col("fetch_day").isin(days))
    landed = with_created_day(read_landed(spark, sf001).where("loaded_at < '2024-09-01'"))

    def start(label):
        wh = Warehouse.fresh(spark, label)
        wh.overwrite(landed, "raw_requests")
        history.rebuild_all(wh.read("raw_requests"), wh)
        return wh

    together = full_runs.warehouse_catch_up(pages, start("together"))
    wh = start("stepwise")
    good, failed = full_runs.paged_through(pages)
    assert failed.count() == 0
    for day in days:
        daily.ingest_feed_day(good, wh, day)
        daily.run_day(wh.read_day("raw_requests", day), wh, day)
    assert rows(together) == rows(wh.read("daily_metrics"))
    assert together.where(F.col("metric_date").isin(days)).count() > 0


def test_missing_page_is_not_an_empty_one(spark):
    full, short = "[" + ",".join(["{}"] * 2) + "]", "[{}]"
    made = [  # made-up responses: feed a is whole, b lacks its second page, c its first
        (1, "a", 0, 200, full), (2, "a", 2, 200, short), (3, "a", 4, 200, short),
        (4, "b", 0, 200, full), (5, "b", 2, 500, None), (6, "b", 4, 200, short),
        (7, "c", 2, 200, short), (8, "d", 0, 200, "[]"),
    ]
    day, at = dt.date(2024, 9, 1), dt.datetime(2024, 9, 2)
    pages = spark.createDataFrame(
        [(i, feed, day, offset, 2, at, status, body) for i, feed, offset, status, body in made],
        "page_id long, feed string, fetch_day date, page_offset long, page_limit int, fetched_at timestamp_ntz, "
        "http_status int, body string",
    )
    good, failed = full_runs.paged_through(pages, limit=2)
    assert sorted(r.page_id for r in good.collect()) == [1, 2, 8]
    assert sorted(r.feed for r in failed.collect()) == ["b", "c"]
