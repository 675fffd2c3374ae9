"""Command line for scheduled runs. With spark-submit (package zipped for
the executors) or, locally, ``python -m civicflow``:

    spark-submit --py-files civicflow.zip civicflow/__main__.py backfill --landing L --warehouse W
    ... daily --landing L --warehouse W --day 2024-10-15
    ... ingest-daily --endpoint URL --warehouse W --day 2024-10-15
    ... forecast --warehouse W
    ... load-csv --folder F --warehouse W
    ... history --folder F --warehouse W
    ... catch-up --landing L --warehouse W

``--landing`` is the folder of landing tables (landed_requests.parquet,
api_pages.parquet); ``--warehouse`` is the folder the tables live in across
runs. ``ingest-daily`` fetches its day from the feed's URL, or takes it from
responses saved before (``--saved``) or stored pages (``--landing``). ``history`` loads a folder of CSV exports (also .csv.gz) and builds every
table from it; ``catch-up`` then adds all days of the feed. Each command prints a one-line JSON summary."""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from civicflow.plans import daily, exports, forecasting, full_runs, history
from civicflow.plans.warehouse import Warehouse
from civicflow.sources import feed_reader
from civicflow.sources.tables import read_api_pages, read_landed


def _row(df) -> dict:
    return {k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in df.first().asDict().items()}


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="civicflow")
    parser.add_argument("command", choices=["backfill", "daily", "ingest-daily", "forecast", "load-csv", "history", "catch-up"])
    parser.add_argument("--landing")
    parser.add_argument("--warehouse", required=True)
    parser.add_argument("--folder")
    parser.add_argument("--day", type=dt.date.fromisoformat)
    parser.add_argument("--endpoint", help="URL of the paged feed")
    parser.add_argument("--saved", help="folder of saved feed responses")
    parser.add_argument("--page-size", default="50000")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"civicflow-{args.command}").getOrCreate()
    wh = Warehouse(spark, args.warehouse)
    if args.command == "backfill":
        out = _row(history.rebuild_all(read_landed(spark, args.landing), wh))
    elif args.command == "daily":
        out = daily.run_day(read_landed(spark, args.landing), wh, args.day)
    elif args.command == "ingest-daily":
        if args.landing:
            pages = read_api_pages(spark, args.landing)
        else:
            source = {"saved": args.saved} if args.saved else {"endpoint": args.endpoint}
            fetched = feed_reader.fetch_day(spark, args.day, page_size=args.page_size, **source)
            pages = wh.staged(fetched, "feed-day")  # asks the feed once; lands nothing if a request fails
        rows = daily.ingest_feed_day(pages, wh, args.day).count()
        out = {"rows_ingested": rows, **daily.run_day(wh.read_day("raw_requests", args.day), wh, args.day)}
    elif args.command == "forecast":
        forecast = forecasting.store_forecast(wh)
        scores = forecasting.run_backtest(wh)["eval_metrics"]
        out = {"forecast_rows": forecast.count(), **_row(scores)}
    elif args.command == "history":
        out = {"metrics_rows": full_runs.export_history_run(spark, args.folder, wh).count()}
    elif args.command == "catch-up":
        out = {"metrics_rows": full_runs.warehouse_catch_up(read_api_pages(spark, args.landing), wh).count()}
    else:
        out = {"rows_loaded": exports.historical_csv_load(spark, args.folder, wh).count()}
    out = {k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in out.items()}
    print(json.dumps(out))
    return out


if __name__ == "__main__":
    main()
