"""Payload landing: every record lands whole, numbered in file or feed order."""

import datetime as dt
import json

from pyspark.sql import functions as F

from civicflow.plans import feed
from civicflow.sources.tables import read_api_pages

DAY = dt.date(2024, 10, 15)


def test_feed_payloads_match_counted_pages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = feed.api_payload_landing(spark, folder, DAY).select(
        "load_date", "file_name", "feed", "row_number_in_file", F.to_json("raw_payload").alias("j")
    ).collect()
    pages = [r for r in read_api_pages(spark, folder).where(F.col("fetch_day") == DAY).collect()]
    latest = {}
    for p in pages:
        if p.http_status != 200 or p.body is None:
            continue
        try:
            body = json.loads(p.body)
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        key = (p.feed, p.page_offset)
        if key not in latest or (p.fetched_at, p.page_id) > (latest[key][0].fetched_at, latest[key][0].page_id):
            latest[key] = (p, body)
    want = []
    for feed_name in sorted({k[0] for k in latest}):
        n = 0
        for (_, offset), (p, body) in sorted((k, v) for k, v in latest.items() if k[0] == feed_name):
            for rec in body:
                if isinstance(rec, dict):
                    n += 1
                    want.append((feed_name, n, rec))
    assert len(got) == len(want)
    by = {(r.feed, r.row_number_in_file): r for r in got}
    for feed_name, n, rec in want:
        r = by[(feed_name, n)]
        assert r.load_date == DAY and r.file_name == "API_20241015.json"
        assert json.loads(r.j) == rec
