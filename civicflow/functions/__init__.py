"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation and never leave the JVM."""

from civicflow.functions.parsing import (
    borough_label,
    clean_borough,
    closed_by_status,
    closed_by_timestamp,
    iso_to_us_text,
    midnight,
    parse_decimal_text,
    parse_request_key,
    parse_us_timestamp,
    response_hours,
    us_text,
    zip5,
)

__all__ = [
    "borough_label",
    "clean_borough",
    "closed_by_status",
    "closed_by_timestamp",
    "iso_to_us_text",
    "midnight",
    "parse_decimal_text",
    "parse_request_key",
    "parse_us_timestamp",
    "response_hours",
    "us_text",
    "zip5",
]
