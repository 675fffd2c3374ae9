"""Streaming jobs over landed files.

Sources are folders of Parquet files read with ``readStream``; each job runs
with ``trigger(availableNow=True)``, so one call processes everything landed
so far in micro-batches and stops, and the next call resumes from the
checkpoint.

A micro-batch that is repeated after a failure replaces what it wrote before:
its output lies under its batch id or is a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.parsing import parse_request_key, parse_us_timestamp
from civicflow.operators import marts
from civicflow.operators.requests import first_landed_per_key, typed_requests
from civicflow.plans.daily import refresh_days
from civicflow.plans.warehouse import Warehouse, path_exists
from civicflow.schemas import API_PAGES_SCHEMA, DAILY_METRICS_COLUMNS, DAILY_METRICS_SCHEMA, LANDED_SCHEMA, RAW_COLUMNS
from civicflow.sources import api_feed

FIRST_ROW_SCHEMA = "unique_key bigint, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in LANDED_SCHEMA if f.name != "load_file"
)
LANDING_ORDER = ["loaded_at", *RAW_COLUMNS]


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def landed_stream(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_available(query_writer, checkpoint: str) -> None:
    """Processes everything that has landed since the checkpoint's last run."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_daily_metrics(spark: SparkSession, landing: str, wh: Warehouse, files_per_batch: int | None = None) -> DataFrame:
    """Keeps the daily metrics mart (closing-time rule) as a running
    aggregate over the landing stream; no row is dropped for lateness. Its
    groups are the stream's state, and each micro-batch writes the whole mart."""
    running = marts.daily_metrics(typed_requests(landed_stream(spark, landing, files_per_batch)))
    table = wh.path("stream_daily_metrics")

    def replace(mart: DataFrame, batch_id: int) -> None:
        mart.write.mode("overwrite").parquet(table)

    run_available(running.writeStream.outputMode("complete").foreachBatch(replace), wh.path("_checkpoints/stream_daily_metrics"))
    if not path_exists(spark, table):
        return spark.createDataFrame([], DAILY_METRICS_SCHEMA)
    return spark.read.schema(DAILY_METRICS_SCHEMA).parquet(table)


def first_rows(wh: Warehouse, name: str, but: int | None = None) -> DataFrame:
    """The rows stored as first of their keys, also those overtaken since;
    without those of batch ``but``."""
    if not path_exists(wh.spark, wh.path(name)):
        return wh.spark.createDataFrame([], FIRST_ROW_SCHEMA)
    rows = wh.spark.read.schema(f"{FIRST_ROW_SCHEMA}, batch_id bigint").parquet(wh.path(name))
    return (rows if but is None else rows.where(F.col("batch_id") != but)).drop("batch_id")


def keep_first_rows(wh: Warehouse, name: str, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Stores the batch rows that landed before all known rows of their key
    (smallest load time, ties by the smallest raw columns). Returns them, and
    the stored rows that they overtake. Only the batch's keys are sent to the
    table's tasks; the table itself is scanned where it lies."""
    keyed = batch.withColumn("unique_key", parse_request_key("unique_key_str")).select("unique_key", *LANDING_ORDER)
    first = wh.staged(first_landed_per_key(keyed), f"{name}-{batch_id}")
    known = first_rows(wh, name, but=batch_id).join(first.select("unique_key"), "unique_key", "left_semi")
    known = wh.staged(first_landed_per_key(known), f"{name}-known-{batch_id}")
    old = known.select("unique_key", F.struct(*LANDING_ORDER).alias("old"))
    compared = first.join(old, "unique_key", "left")
    wins = F.col("old").isNull() | (F.struct(*LANDING_ORDER) < F.col("old"))
    write_batch(compared.where(wins).drop("old"), wh.path(name), batch_id)
    new = wh.spark.read.schema(FIRST_ROW_SCHEMA).parquet(f"{wh.path(name)}/batch_id={batch_id}")
    return new, known.join(new.select("unique_key"), "unique_key", "left_semi")


def stream_key_dedup(spark: SparkSession, landing: str, wh: Warehouse, files_per_batch: int | None = None) -> DataFrame:
    """One row per request key over the landing stream: the first landed row
    (smallest load time, ties by the smallest raw columns, NULL lowest), for
    any batching and across restarts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        keep_first_rows(wh, "stream_key_dedup", batch, batch_id)

    writer = landed_stream(spark, landing, files_per_batch).writeStream.foreachBatch(handle)
    run_available(writer, wh.path("_checkpoints/stream_key_dedup"))
    return first_landed_per_key(first_rows(wh, "stream_key_dedup")).select(*RAW_COLUMNS, "unique_key", "loaded_at")


def _etl_batch(wh: Warehouse):
    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(parse_us_timestamp("created_date_str").isNotNull())
        new, overtaken = keep_first_rows(wh, "first_requests", dated, batch_id)
        for name in ("requests", "daily_metrics", "daily_totals"):
            wh.create(name)
        # stored under these keys: rows overtaken now, or written by a failed attempt at this batch
        keys = new.select("unique_key")
        stored = wh.read("requests").select("unique_key", "created_date").join(keys, "unique_key", "left_semi")
        months = wh.months_of(stored, "created_date")
        if months:
            wh.remove_keys(keys, "requests", months)
        wh.append(typed_requests(new, closed_rule="status"), "requests")
        days = new.union(overtaken).select(parse_us_timestamp("created_date_str").cast("date").alias("day"))
        refresh_days(wh, days)

    return handle


def stream_etl(spark: SparkSession, landing: str, wh: Warehouse, files_per_batch: int | None = None) -> DataFrame:
    """The unattended daily run as a stream: each micro-batch types its rows
    (status rule), keeps the first landed row of each key in the requests table
    and recomputes every touched day in both marts. A row that arrives later
    but landed earlier, or wins a tie, takes the stored one's place, so the
    tables do not depend on how the rows were split into batches."""
    writer = landed_stream(spark, landing, files_per_batch).writeStream.foreachBatch(_etl_batch(wh))
    run_available(writer, wh.path("_checkpoints/stream_etl"))
    wh.create("daily_metrics")
    return wh.read("daily_metrics").select(*DAILY_METRICS_COLUMNS)


def stream_api_landing(spark: SparkSession, landing: str, wh: Warehouse, files_per_batch: int | None = None) -> DataFrame:
    """Lands feed pages as they arrive: each micro-batch validates its pages,
    writes rejected ones to the page quarantine and the flattened records of
    the valid ones to the raw landing area."""
    reader = spark.readStream.schema(API_PAGES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pages = reader.parquet(landing)
    rows_out, bad_out = wh.path("stream_raw_feed"), wh.path("stream_page_quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = api_feed.page_verdicts(batch).checkpoint(eager=True)
        write_batch(checked.where(F.col("verdict") != "ok"), bad_out, batch_id)
        good = checked.where(F.col("verdict") == "ok").drop("verdict", "records")
        write_batch(api_feed.flatten(api_feed.page_records(good)), rows_out, batch_id)

    run_available(pages.writeStream.foreachBatch(handle), wh.path("_checkpoints/stream_api_landing"))
    if not path_exists(spark, rows_out):
        return api_feed.flatten(api_feed.page_records(spark.createDataFrame([], API_PAGES_SCHEMA)))
    return spark.read.parquet(rows_out).drop("batch_id")
