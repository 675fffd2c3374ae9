"""Whole runs on one warehouse: the historical load of a CSV export, and the
catch-up from the feed that follows it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.operators.requests import typed_requests, with_created_day
from civicflow.plans import daily, exports, forecasting, history
from civicflow.plans.warehouse import Warehouse
from civicflow.schemas import RAW_COLUMNS
from civicflow.sources import api_feed

log = logging.getLogger(__name__)


def export_history_run(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Loads a folder of CSV export files, compressed or not, and builds the
    requests table, both marts, the dashboard view, the 14-day forecast and the
    backtest from it. Every table is replaced. Returns the daily metrics."""
    wh = wh or Warehouse.fresh(spark, "history-run")
    exports.historical_csv_load(spark, folder, wh, compressed=True)
    history.rebuild_all(wh.read("raw_requests"), wh)
    forecasting.store_forecast(wh)
    forecasting.run_backtest(wh)
    return wh.read("daily_metrics")


def paged_through(pages: DataFrame, limit: int = 50) -> tuple[DataFrame, DataFrame]:
    """What asking the feed page by page would fetch, from stored responses.

    Each feed and day is asked from offset 0 in steps of ``limit`` until a page
    is short. Returns the pages of the days that end so, and the (feed,
    fetch_day) of those where a page on the way has no valid response."""
    counted = api_feed.counted_pages(pages).where(F.col("page_offset") % limit == 0)
    in_day = Window.partitionBy("feed", "fetch_day").orderBy("page_offset")  # one row per page, without its body
    asked = counted.select("feed", "fetch_day", "page_id", "page_offset", (F.col("records") < limit).alias("short"))
    asked = asked.withColumns(
        {
            "in_row": F.col("page_offset") == (F.row_number().over(in_day) - 1) * limit,
            "ended": F.coalesce(F.max("short").over(in_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)),
        }
    ).where("in_row AND NOT ended")
    done = asked.where("short").select("feed", "fetch_day")
    fetched = asked.join(done, ["feed", "fetch_day"], "left_semi").select("page_id")
    failed = pages.select("feed", "fetch_day").distinct().join(done, ["feed", "fetch_day"], "left_anti")
    return counted.join(fetched, "page_id", "left_semi"), failed


def warehouse_catch_up(pages: DataFrame, wh: Warehouse) -> DataFrame:
    """Brings a warehouse up to date from the feed: lands the records of every
    fetch day, appends each day's new requests, refreshes the days in both marts
    and stores a new forecast. Returns the daily metrics.

    A feed and day with a missing response lands nothing and is logged and
    stored in ``feed_failures``. The days are loaded as if one after the other:
    a row fetched after its own creation day comes too late for that day's load."""
    good, failed = paged_through(pages)
    failed.write.mode("overwrite").parquet(wh.path("feed_failures"))
    for row in wh.spark.read.parquet(wh.path("feed_failures")).limit(100).collect():
        log.warning("feed %s has no complete answer for %s", row["feed"], row["fetch_day"])

    fetch_days = good.select("page_id", "fetch_day")
    fetched = with_created_day(api_feed.flatten(api_feed.page_records(good)).join(fetch_days, "page_id"))
    fetched = wh.staged(fetched.drop("page_id"), "fetched")
    days = wh.staged(pages.select(F.col("fetch_day").alias("day")).distinct(), "fetch-days")
    rows = wh.read("raw_requests").select(*RAW_COLUMNS, "created_day").unionByName(
        fetched.where("fetch_day <= created_day").drop("fetch_day")
    )
    batch = wh.staged(rows.join(days, F.col("created_day") == F.col("day"), "left_semi"), "raw-batch")

    next_day = F.date_add("fetch_day", 1).cast("timestamp_ntz")
    name = F.concat(F.lit("API_"), F.date_format("fetch_day", "yyyyMMdd"), F.lit(".json"))
    wh.append(fetched.withColumns({"load_file": name, "loaded_at": next_day}), "raw_requests")
    daily.append_new(daily.on_first_day(typed_requests(batch, closed_rule="status")), wh)
    daily.refresh_days(wh, days)
    history.rebuild_daily_totals(wh, from_metrics=True)
    forecasting.store_forecast(wh)
    return wh.read("daily_metrics")
