"""The stored input tables of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.schemas import API_PAGES_SCHEMA, LANDED_SCHEMA


def read_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw landing table: fifteen raw columns, load file and load time."""
    return spark.read.schema(LANDED_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/landed_requests.parquet")


def read_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw responses of the paged JSON feed, one row per request made."""
    return spark.read.schema(API_PAGES_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/api_pages.parquet")


def read_response_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours within which a complaint type's requests should be closed."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/response_targets.parquet")


def read_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the wide CSV export as (file_name, record_no, record_text)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/export_lines.parquet")
