"""Alerts kept up to date while requests land.

Both jobs read the landing stream in load order and keep what they have seen
as tables in the warehouse, so a restarted job goes on where it stopped and a
repeated micro-batch replaces what it wrote before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.parsing import parse_request_key, parse_us_timestamp, zip5
from civicflow.operators import alerts
from civicflow.operators.requests import first_landed_per_key, typed_requests
from civicflow.plans.warehouse import Warehouse, path_exists
from civicflow.streaming.landing import first_rows, keep_first_rows, landed_stream, run_available, write_batch

OVERDUE = "unique_key bigint, complaint_type string, created_at timestamp_ntz, due_at timestamp_ntz, judged_at timestamp_ntz"
CLOSINGS = "unique_key bigint, loaded_at timestamp_ntz, closed_at timestamp_ntz"
BURSTS = "complaint_type string, started_at timestamp_ntz, ended_at timestamp_ntz, requests bigint, zip5 string"


def _stored(wh: Warehouse, name: str, schema: str) -> DataFrame:
    if not path_exists(wh.spark, wh.path(name)):
        return wh.spark.createDataFrame([], schema)
    columns = [column.split()[0] for column in schema.split(", ")]
    return wh.spark.read.schema(schema).parquet(wh.path(name)).select(*columns)


def overdue_request_stream(
    spark: SparkSession, landing: str, targets: DataFrame, wh: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Reports each request once, as soon as rows landed later than the moment
    at which it had missed its target. A micro-batch judges the requests whose
    moment lies between the latest landing before it and its own."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        keep_first_rows(wh, "tracked_requests", batch, batch_id)
        key, closed_at = parse_request_key("unique_key_str").alias("unique_key"), parse_us_timestamp("closed_date_str").alias("closed_at")
        closed = batch.select(key, "loaded_at", closed_at).where("unique_key is not null and closed_at is not null")
        write_batch(closed.distinct(), wh.path("tracked_closings"), batch_id)
        write_batch(batch.agg(F.max("loaded_at").alias("upto")), wh.path("tracked_upto"), batch_id)

        landings = _stored(wh, "tracked_upto", "upto timestamp_ntz, batch_id bigint")
        before = landings.where(F.col("batch_id") < batch_id).agg(F.max("upto")).first()[0]
        now = landings.where(F.col("batch_id") <= batch_id).agg(F.max("upto")).first()[0]
        requests = typed_requests(first_landed_per_key(first_rows(wh, "tracked_requests")), keep=["loaded_at"])
        due = alerts.with_due_times(requests, targets).where(F.col("judged_at") < F.lit(now))
        if before is not None:
            due = due.where(F.col("judged_at") >= F.lit(before))
        write_batch(alerts.overdue(due, _stored(wh, "tracked_closings", CLOSINGS)), wh.path("overdue_requests"), batch_id)

    writer = landed_stream(spark, landing, files_per_batch).writeStream.foreachBatch(handle)
    run_available(writer, wh.path("_checkpoints/overdue_requests"))
    return _stored(wh, "overdue_requests", OVERDUE)


def complaint_burst_stream(spark: SparkSession, landing: str, wh: Warehouse, files_per_batch: int | None = None) -> DataFrame:
    """Keeps a table of complaint bursts. New requests can lengthen a burst or
    join two, so each micro-batch finds the bursts of the postal codes it
    touches anew and replaces them."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        new, overtaken = keep_first_rows(wh, "burst_requests", batch, batch_id)
        touched = new.union(overtaken).select(zip5("incident_zip").alias("zip5")).where("zip5 is not null").distinct()
        touched = wh.staged(touched, "touched-areas")
        known = first_landed_per_key(first_rows(wh, "burst_requests"))
        known = known.withColumn("area", zip5("incident_zip")).join(touched, F.col("area") == F.col("zip5"), "left_semi")
        columns = [name.split()[0] for name in BURSTS.split(", ")]
        found = alerts.bursts(typed_requests(known)).select(*columns)
        # a row without a burst for each area, so that an area that has none left is replaced too
        empty = touched.select(*(F.lit(None).cast(found.schema[c].dataType).alias(c) for c in columns[:-1]), "zip5")
        rows = found.unionByName(empty).repartition("zip5")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("zip5").parquet(wh.path("complaint_bursts"))

    writer = landed_stream(spark, landing, files_per_batch).writeStream.foreachBatch(handle)
    run_available(writer, wh.path("_checkpoints/complaint_bursts"))
    return _stored(wh, "complaint_bursts", BURSTS).where("requests is not null").select(
        "zip5", "complaint_type", "started_at", "ended_at", "requests"
    )
