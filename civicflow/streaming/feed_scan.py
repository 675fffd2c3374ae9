"""Landing the paged feed as a stream of its days.

Each run fetches the days that have passed since the last one. A day lands
whole or not at all: if one of its requests fails, its pages are left out and
the feed and day are listed as failed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.plans.warehouse import Warehouse, path_exists
from civicflow.schemas import API_PAGES_SCHEMA
from civicflow.sources import feed_reader

PAGES, FAILURES = "feed_pages", "feed_scan_failures"


def scan_feed(wh: Warehouse, **options: str) -> DataFrame:
    """Fetches all days not fetched before and returns every page landed so far.

    ``options`` are those of the feed reader. A micro-batch that is repeated
    after a failure replaces what it wrote before."""
    spark = wh.spark
    feed_reader.register(spark)

    def land(batch: DataFrame, batch_id: int) -> None:
        fetched = wh.staged(batch, f"feed-scan-{batch_id}")  # asks the feed once
        failed = fetched.where("body is null").select("feed", "fetch_day", "page_offset", "http_status")
        complete = fetched.join(failed, ["feed", "fetch_day"], "left_anti").select(*fetched.columns)
        complete.write.mode("overwrite").parquet(f"{wh.path(PAGES)}/batch_id={batch_id}")
        failed.write.mode("overwrite").parquet(f"{wh.path(FAILURES)}/batch_id={batch_id}")

    stream = spark.readStream.format(feed_reader.NAME).options(on_failure="report", **options).load()
    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", wh.path("_checkpoints/feed_scan"))
    writer.trigger(availableNow=True).start().awaitTermination()
    return _stored(wh, PAGES, API_PAGES_SCHEMA)


def failed_days(wh: Warehouse) -> DataFrame:
    """The feeds and days that did not land, and the request that failed."""
    return _stored(wh, FAILURES, "feed string, fetch_day date, page_offset bigint, http_status int")


def _stored(wh: Warehouse, name: str, schema) -> DataFrame:
    if not path_exists(wh.spark, wh.path(name)):
        return wh.spark.createDataFrame([], schema)
    return wh.spark.read.schema(schema).parquet(f"{wh.path(name)}/batch_id=*")


def page_elements(pages: DataFrame) -> DataFrame:
    """Every element of the pages as it was sent, with its 1-based position."""
    elements = pages.lateralJoin(
        pages.sparkSession.tvf.variant_explode(F.parse_json(F.col("body").outer()))
    )
    return elements.select(
        "feed", "fetch_day", "page_offset", (F.col("pos") + 1).cast("int").alias("position"), "page_id", F.col("value").alias("record")
    )
