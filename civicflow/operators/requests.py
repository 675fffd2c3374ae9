"""Typing landed rows into requests, and the row-level filters and joins the
loads are made of."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions.parsing import (
    closed_by_status,
    closed_by_timestamp,
    parse_request_key,
    parse_us_timestamp,
    response_hours,
)
from civicflow.schemas import LANDED_COLUMNS, RAW_COLUMNS

CLOSED_RULES = ("timestamp", "status")


def typed_columns(closed_rule: str = "timestamp") -> list[Column]:
    """The sixteen request columns as expressions over the raw columns.

    ``closed_rule`` picks the closed flag: ``'timestamp'`` (the backfill rule:
    the closing time parses) or ``'status'`` (the daily rule: status is
    exactly 'Closed')."""
    if closed_rule not in CLOSED_RULES:
        raise ValueError(f"closed_rule must be one of {CLOSED_RULES}, got {closed_rule!r}")
    created_at = F.col("_created_at")
    closed_at = F.col("_closed_at")
    is_closed = closed_by_timestamp(closed_at) if closed_rule == "timestamp" else closed_by_status("status")
    return [
        parse_request_key("unique_key_str").alias("unique_key"),
        created_at.alias("created_at"),
        closed_at.alias("closed_at"),
        created_at.cast("date").alias("created_date"),
        closed_at.cast("date").alias("closed_date"),
        F.col("agency"),
        F.col("agency_name"),
        F.col("complaint_type"),
        F.col("descriptor"),
        F.col("status"),
        F.col("borough"),
        F.col("incident_zip"),
        F.col("latitude"),
        F.col("longitude"),
        response_hours(created_at, closed_at).alias("response_time_hours"),
        is_closed.alias("is_closed"),
    ]


def with_parsed_times(raw: DataFrame) -> DataFrame:
    """Adds ``_created_at`` and ``_closed_at``, parsed once each."""
    return raw.withColumns(
        {
            "_created_at": parse_us_timestamp("created_date_str"),
            "_closed_at": parse_us_timestamp("closed_date_str"),
        }
    )


def typed_requests(raw: DataFrame, closed_rule: str = "timestamp", keep: list[str] | None = None) -> DataFrame:
    """Types raw landing rows into the requests layout. Drops no row.

    ``keep`` names extra raw columns (for example ``loaded_at``) carried after
    the sixteen request columns."""
    extra = [F.col(c) for c in (keep or [])]
    return with_parsed_times(raw).select(*typed_columns(closed_rule), *extra)


def drop_null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is not NULL (undated requests, missing predictions)."""
    return df.where(F.col(col).isNotNull())


def with_created_day(raw: DataFrame) -> DataFrame:
    """Adds ``created_day``, the creation text's date, parsed once at landing."""
    return raw.withColumn("created_day", parse_us_timestamp("created_date_str").cast("date"))


def created_on(raw: DataFrame, day: dt.date | str) -> DataFrame:
    """Raw rows whose creation text parses to ``day``; uses the stored
    ``created_day`` when the raw rows carry it (a pushed-down filter)."""
    if "created_day" in raw.columns:
        return raw.where(F.col("created_day") == F.lit(day).cast("date"))
    return raw.where(parse_us_timestamp("created_date_str").cast("date") == F.lit(day).cast("date"))


def day_window(df: DataFrame, ts_col: str, day: dt.date | str) -> DataFrame:
    """Rows whose timestamp falls in the half-open window [day, day + 1)."""
    lo = F.lit(day).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    return df.where((F.col(ts_col) >= lo) & (F.col(ts_col) < hi))


def new_keys(batch: DataFrame, target: DataFrame, key: str = "unique_key") -> DataFrame:
    """Batch rows whose key is NULL or found nowhere in ``target``
    (``NOT EXISTS``). NULL keys and repeats inside the batch all survive.

    The target is first cut down to the batch's keys. When the batch comes from
    stored files, Spark knows that it is small and sends its keys to the
    target's tasks, so the target is scanned but never shuffled. NULL-key rows
    skip the join and do not pile into one shuffle partition."""
    keyed = batch.where(F.col(key).isNotNull())
    known = target.select(key).join(keyed.select(key).distinct(), key, "left_semi").distinct()
    return keyed.join(known, key, "left_anti").unionByName(batch.where(F.col(key).isNull()))


def _pick_per_key(df: DataFrame, key: str, order_cols: list[str], pick) -> DataFrame:
    rest = [c for c in df.columns if c != key and c not in order_cols]
    ordered = F.struct(*[F.col(c) for c in order_cols + rest])
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(pick(ordered).alias("_m"))
    return picked.select(F.col(key), *[F.col("_m")[c].alias(c) for c in order_cols + rest]).select(*df.columns)


def first_landed_per_key(df: DataFrame, key: str = "unique_key", order_col: str = "loaded_at") -> DataFrame:
    """One row per non-NULL key: the smallest ``order_col``, ties broken by the
    smallest raw columns in table order with NULL lowest.

    A grouped ``min`` of a struct: each key is combined map-side before the
    shuffle, so a key repeated on many rows costs one row per task."""
    order = [order_col] + [c for c in RAW_COLUMNS if c in df.columns]
    return _pick_per_key(df, key, order, F.min)


def latest_per_key(df: DataFrame, key: str = "unique_key", order_col: str = "loaded_at") -> DataFrame:
    """One row per non-NULL key: the largest ``order_col``, ties broken by the
    largest raw columns in table order with NULL lowest. Idempotent and
    order-free: applying the same rows again, or in batches, gives the same."""
    order = [order_col] + [c for c in RAW_COLUMNS if c in df.columns]
    return _pick_per_key(df, key, order, F.max)


def invalid_rows(landed: DataFrame) -> DataFrame:
    """Landed rows whose key or creation time cannot be typed, with a reason:
    ``'bad_key'`` first, then ``'bad_created'``."""
    key = parse_request_key("unique_key_str")
    created = parse_us_timestamp("created_date_str")
    reason = F.when(key.isNull(), F.lit("bad_key")).when(created.isNull(), F.lit("bad_created"))
    return landed.select(*LANDED_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def valid_rows(landed: DataFrame) -> DataFrame:
    """Landed rows whose key and creation time both type."""
    return landed.where(parse_request_key("unique_key_str").isNotNull() & parse_us_timestamp("created_date_str").isNotNull())
