"""Requests that missed their target, and quick runs of complaints in one area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.parsing import zip5


def with_due_times(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Dated requests whose type has a target (the smallest counts), with
    due_at and judged_at, the moment from which it is known whether they were
    closed in time: when they were due, or when they landed if that was later."""
    hours = targets.groupBy("complaint_type").agg(F.min("target_hours").alias("hours"))
    due = F.col("created_at") + F.make_dt_interval(hours=F.col("hours"))
    found = requests.where("created_at is not null").join(hours, "complaint_type").withColumn("due_at", due)
    return found.withColumn("judged_at", F.greatest("due_at", "loaded_at")).drop("hours")


def overdue(due: DataFrame, closings: DataFrame) -> DataFrame:
    """The requests of ``with_due_times`` without a closing (unique_key,
    loaded_at, closed_at) in time that had landed when they were judged."""
    closed = closings.toDF("closed_key", "closing_landed_at", "closing_at")
    in_time = (
        (F.col("unique_key") == F.col("closed_key"))
        & (F.col("closing_landed_at") <= F.col("judged_at"))
        & (F.col("closing_at") <= F.col("due_at"))
    )
    late = due.join(closed, in_time, "left_anti")
    return late.select("unique_key", "complaint_type", "created_at", "due_at", "judged_at")


def bursts(requests: DataFrame, gap_hours: int = 6, least: int = 3) -> DataFrame:
    """Runs of at least ``least`` requests of one type and postal code, each
    created at most ``gap_hours`` after the one before.

    Requests within one slot of that length always belong to the same run, so
    they are first summed up per slot. The window over an area's slots is as
    long as the time covered, however many requests fall into it."""
    seconds = F.expr("cast(created_at - timestamp_ntz'1970-01-01 00:00:00' as bigint)")
    located = requests.withColumn("zip5", zip5("incident_zip")).where(
        "created_at is not null and complaint_type is not null and zip5 is not null"
    )
    slots = located.groupBy("zip5", "complaint_type", F.floor(seconds / (gap_hours * 3600)).alias("slot")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count("*").alias("requests")
    )
    in_order = Window.partitionBy("zip5", "complaint_type").orderBy("slot")
    pause = (F.col("first") - F.lag("last").over(in_order)).cast("bigint")
    opens = F.when(pause <= gap_hours * 3600, 0).otherwise(1)
    runs = slots.withColumn("opens", opens).withColumn("run", F.sum("opens").over(in_order))
    found = runs.groupBy("zip5", "complaint_type", "run").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("requests").alias("requests")
    )
    return found.where(F.col("requests") >= least).drop("run")
