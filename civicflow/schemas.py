"""Column lists and schemas of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen raw landing columns, in landing order.
RAW_TEXT_COLUMNS = [
    "unique_key_str",
    "created_date_str",
    "closed_date_str",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "location_type",
    "incident_zip",
    "incident_address",
    "street_name",
    "status",
    "borough",
]
RAW_COLUMNS = RAW_TEXT_COLUMNS + ["latitude", "longitude"]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)

# The landing table adds file lineage to the raw columns.
LANDED_COLUMNS = RAW_COLUMNS + ["load_file", "loaded_at"]
LANDED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [T.StructField("load_file", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType())]
)

# The stored raw table also keeps the creation day parsed once at landing,
# so daily loads prune to it instead of parsing every landed row.
RAW_LANDING_SCHEMA = T.StructType(LANDED_SCHEMA.fields + [T.StructField("created_day", T.DateType())])

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("unique_key", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("closed_at", T.TimestampNTZType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("closed_date", T.DateType()),
        T.StructField("agency", T.StringType()),
        T.StructField("agency_name", T.StringType()),
        T.StructField("complaint_type", T.StringType()),
        T.StructField("descriptor", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("incident_zip", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("response_time_hours", T.DoubleType()),
        T.StructField("is_closed", T.BooleanType()),
    ]
)
REQUESTS_COLUMNS = REQUESTS_SCHEMA.fieldNames()

DAILY_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("metric_date", T.DateType()),
        T.StructField("borough", T.StringType()),
        T.StructField("complaint_type", T.StringType()),
        T.StructField("requests_count", T.LongType()),
        T.StructField("closed_count", T.LongType()),
        T.StructField("avg_response_hours", T.DoubleType()),
    ]
)
DAILY_METRICS_COLUMNS = DAILY_METRICS_SCHEMA.fieldNames()

DAILY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("target_date", T.DateType()),
        T.StructField("total_requests", T.LongType()),
        T.StructField("dow_iso", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("month_num", T.IntegerType()),
    ]
)
DAILY_TOTALS_COLUMNS = DAILY_TOTALS_SCHEMA.fieldNames()

API_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("fetch_day", T.DateType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
