"""Applying a newly published export to a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions.parsing import parse_request_key
from civicflow.operators.requests import latest_per_key, typed_requests
from civicflow.plans.daily import refresh_days
from civicflow.plans.history import rebuild_daily_metrics, rebuild_daily_totals
from civicflow.plans.state import latest_versions
from civicflow.plans.warehouse import Warehouse
from civicflow.schemas import RAW_COLUMNS, REQUESTS_COLUMNS, REQUESTS_SCHEMA

# What makes a request of the export differ from the warehouse's.
COMPARED = [
    "created_at", "closed_at", "agency", "agency_name", "complaint_type", "descriptor", "status", "borough",
    "incident_zip", "latitude", "longitude",
]
TEXTS = {field.name for field in REQUESTS_SCHEMA if field.dataType.typeName() == "string"}


def store_latest_versions(landed: DataFrame, wh: Warehouse) -> None:
    """Fills the requests table with the latest version of every landed request
    and builds both marts from it."""
    wh.overwrite(latest_versions(landed), "requests")
    rebuild_daily_metrics(wh)
    rebuild_daily_totals(wh, from_metrics=True)


def export_versions(raw: DataFrame) -> DataFrame:
    """One typed request per key of the export: of repeated ones the largest by
    their raw columns in table order, NULL lowest. Rows without a key are left out."""
    keyed = raw.select(*RAW_COLUMNS, parse_request_key("unique_key_str").alias("unique_key"))
    keyed = keyed.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    return typed_requests(latest_per_key(keyed), closed_rule="timestamp")


def corrections(export: DataFrame, requests: DataFrame) -> DataFrame:
    """The export's requests that the warehouse lacks (change 'new') or holds
    with other values ('corrected', changed_columns naming them), with the
    day on which the warehouse had them (old_day). Empty text equals NULL."""
    stored = requests.select("unique_key", F.struct(*COMPARED, "created_date").alias("stored"))
    joined = export.join(stored, "unique_key", "left")

    def value(column: Column, name: str) -> Column:
        return F.nullif(column, F.lit("")) if name in TEXTS else column

    differs = [
        F.when(~value(F.col(name), name).eqNullSafe(value(F.col("stored")[name], name)), F.lit(name)) for name in COMPARED
    ]
    is_new = F.col("stored").isNull()
    changed = F.when(is_new, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    found = joined.select(
        *REQUESTS_COLUMNS,
        F.when(is_new, "new").otherwise("corrected").alias("change"),
        changed.alias("changed_columns"),
        F.col("stored.created_date").alias("old_day"),
    )
    return found.where((F.col("change") == "new") | (F.size("changed_columns") > 0))


def apply_export(raw: DataFrame, wh: Warehouse) -> DataFrame:
    """Corrects the requests that the export (raw rows) changes, adds those it
    brings, and refreshes both marts on every day that such a request leaves,
    joins or stays on. Returns (unique_key, change, changed_columns); applying
    the same export again returns nothing."""
    found = wh.staged(corrections(wh.staged(export_versions(raw), "export"), wh.read("requests")), "corrections")
    if not found.isEmpty():
        wh.replace_keys(found.select(*REQUESTS_COLUMNS), "requests", "unique_key")
        days = found.select(F.col("created_date").alias("day")).union(found.select("old_day")).where("day is not null")
        refresh_days(wh, wh.staged(days.distinct(), "corrected-days"))
    return found.select("unique_key", "change", "changed_columns")
