"""Streaming jobs: any batching, a stop and a restart give the batch result."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from civicflow.operators import marts
from civicflow.operators.requests import first_landed_per_key, typed_requests
from civicflow.functions.parsing import parse_request_key, parse_us_timestamp
from civicflow.plans.feed import api_flatten
from civicflow.plans.warehouse import Warehouse
from civicflow.schemas import LANDED_COLUMNS, LANDED_SCHEMA, RAW_COLUMNS
from civicflow.sources.tables import read_api_pages, read_landed
from civicflow.streaming import landing


def rows(df):
    return sorted(tuple((v is None, str(round(v, 6) if isinstance(v, float) else v)) for v in r) for r in df.collect())


def arrive(df, folder, col, first, last):
    """Writes the rows whose ``col`` falls in [first, last) as a new file."""
    part = df.where((F.col(col) >= F.lit(first)) & (F.col(col) < F.lit(last)))
    part.coalesce(1).write.mode("append").parquet(folder)
    # keep arrival order for the file source, which reads oldest files first
    for name in os.listdir(folder):
        path = os.path.join(folder, name)
        if name.endswith(".parquet") and os.path.getmtime(path) > 2e9:
            os.utime(path, (1, 1))


def test_daily_metrics_stream_restarts(spark, odd):
    landed = read_landed(spark, odd)
    folder = tempfile.mkdtemp(prefix="landing-")
    wh = Warehouse.fresh(spark, "stream-test")
    arrive(landed, folder, "loaded_at", dt.datetime(2000, 1, 1), dt.datetime(2024, 9, 1))
    landing.stream_daily_metrics(spark, folder, wh, files_per_batch=1)
    arrive(landed, folder, "loaded_at", dt.datetime(2024, 9, 1), dt.datetime(2100, 1, 1))
    got = landing.stream_daily_metrics(spark, folder, wh, files_per_batch=1)
    assert rows(got) == rows(marts.daily_metrics(typed_requests(landed)))


def test_key_dedup_stream(spark, odd):
    landed = read_landed(spark, odd)
    folder = tempfile.mkdtemp(prefix="landing-")
    wh = Warehouse.fresh(spark, "dedup-test")
    arrive(landed, folder, "loaded_at", dt.datetime(2000, 1, 1), dt.datetime(2024, 8, 1))
    arrive(landed, folder, "loaded_at", dt.datetime(2024, 8, 1), dt.datetime(2100, 1, 1))
    got = landing.stream_key_dedup(spark, folder, wh, files_per_batch=1)
    keyed = landed.withColumn("unique_key", parse_request_key("unique_key_str"))
    want = first_landed_per_key(keyed).select(*RAW_COLUMNS, "unique_key", "loaded_at")
    assert rows(got) == rows(want)


def test_stream_etl_matches_first_landed_rows(spark, odd):
    landed = read_landed(spark, odd)
    folder = tempfile.mkdtemp(prefix="landing-")
    wh = Warehouse.fresh(spark, "etl-test")
    arrive(landed, folder, "loaded_at", dt.datetime(2000, 1, 1), dt.datetime(2024, 10, 1))
    landing.stream_etl(spark, folder, wh, files_per_batch=1)
    arrive(landed, folder, "loaded_at", dt.datetime(2024, 10, 1), dt.datetime(2100, 1, 1))
    got = landing.stream_etl(spark, folder, wh, files_per_batch=1)
    keyed = landed.withColumn("unique_key", parse_request_key("unique_key_str")).where(
        parse_us_timestamp("created_date_str").isNotNull()
    )
    kept = typed_requests(first_landed_per_key(keyed), closed_rule="status")
    assert rows(got) == rows(marts.daily_metrics(kept))


def test_feed_landing_stream(spark, odd):
    pages = read_api_pages(spark, odd)
    folder = tempfile.mkdtemp(prefix="feed-")
    wh = Warehouse.fresh(spark, "feed-test")
    arrive(pages, folder, "fetched_at", dt.datetime(2000, 1, 1), dt.datetime(2024, 10, 1))
    landing.stream_api_landing(spark, folder, wh, files_per_batch=1)
    arrive(pages, folder, "fetched_at", dt.datetime(2024, 10, 1), dt.datetime(2100, 1, 1))
    got = landing.stream_api_landing(spark, folder, wh, files_per_batch=1)
    assert rows(got) == rows(api_flatten(spark, odd))


def test_ties_over_batches_and_corrections(spark):
    # requests invented for the test: of rows that landed at the same time the smallest counts
    def row(key, created, status, loaded):
        values = {"unique_key_str": key, "created_date_str": created, "status": status, "loaded_at": loaded, "load_file": "f"}
        return tuple(values.get(name) for name in LANDED_COLUMNS)

    first, later = dt.datetime(2024, 9, 1), dt.datetime(2024, 9, 2)
    batches = [
        [row("1", "05/02/2024 01:00:00 PM", "Closed", first), row("2", "05/02/2024 01:00:00 PM", "Open", later)],
        [row("1", "04/01/2024 01:00:00 PM", "Open", first), row("2", "05/02/2024 01:00:00 PM", "Closed", later)],
        [row("2", "06/03/2024 01:00:00 PM", "Closed", first), row("3", "bad", "Open", first), row("1", "01/01/2020 01:00:00 PM", "Open", later)],
    ]
    results = []
    for parts in (batches, [sum(batches, [])], batches[::-1]):
        folder, wh = tempfile.mkdtemp(prefix="landing-"), Warehouse.fresh(spark, "etl-ties")
        for part in parts:
            spark.createDataFrame(part, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
            got = landing.stream_etl(spark, folder, wh)
        requests = wh.read("requests").select("unique_key", "created_date", "is_closed")
        results.append((rows(got), rows(wh.read("daily_totals")), rows(requests)))
    assert results[0] == results[1] == results[2]
    assert [r[0][1] for r in results[0][0]] == ["2024-04-01", "2024-06-03"]
