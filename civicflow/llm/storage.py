"""Intermediate tables in the shared folder, and rows dealt out in id order."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.plans.warehouse import shared_root


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path not used before, under the session's shared folder."""
    return f"{shared_root(spark)}/civicflow/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared folder and read again. Later steps start
    from the files, so a lost executor costs no more than its own tasks."""
    path = new_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def id_bounds(docs: DataFrame, parts: int) -> list[int]:
    """Ids that open the second and each later one of `parts` ranges of about
    equally many rows."""
    shares = [i / parts for i in range(1, parts)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] if shares else None
    return sorted(set(found or []))


def range_number(bounds: list[int]) -> Column:
    """Number of the range that doc_id falls in; a null id counts as lowest."""
    ids = F.array(*map(F.lit, bounds)) if bounds else F.array().cast("array<bigint>")
    return F.coalesce(F.size(F.filter(ids, lambda b: b <= F.col("doc_id"))), F.lit(0))
