"""Tables after a write or a micro-batch that failed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicflow.plans.warehouse import Warehouse
from civicflow.schemas import DAILY_TOTALS_SCHEMA
from civicflow.sources import feed_reader
from civicflow.sources.tables import read_landed
from civicflow.streaming import landing


def _totals(spark, days):
    dates = spark.range(days).select(F.date_add(F.lit(dt.date(2024, 6, 1)), F.col("id").cast("int")).alias("target_date"))
    columns = [f.name for f in DAILY_TOTALS_SCHEMA.fields if f.name != "target_date"]
    rows = dates.select("*", *(F.lit(None).alias(c) for c in columns))
    return rows.select(*(F.col(f.name).cast(f.dataType) for f in DAILY_TOTALS_SCHEMA.fields))


def test_failed_day_write_keeps_the_month(spark, monkeypatch):
    warehouse = Warehouse.fresh(spark, "failing")
    warehouse.overwrite(_totals(spark, 30), "daily_totals")
    kept = _totals(spark, 1).withColumn("target_date", F.lit(dt.date(2024, 6, 5)))
    checkpoint = type(kept).checkpoint
    broken = F.udf(lambda d: 1 / 0, "date")
    monkeypatch.setattr(type(kept), "checkpoint", lambda self, eager=True: checkpoint(self, eager).withColumn("target_date", broken("target_date")))
    with pytest.raises(Exception, match="division by zero"):
        warehouse.replace_day(kept, "daily_totals", dt.date(2024, 6, 5))
    monkeypatch.undo()
    assert warehouse.read("daily_totals").count() == 30
    warehouse.replace_day(kept, "daily_totals", dt.date(2024, 6, 5))
    assert warehouse.read("daily_totals").count() == 30


def test_rebuild_replaces_all_months_in_any_session(spark):
    warehouse = Warehouse.fresh(spark, "rebuild")
    warehouse.overwrite(_totals(spark, 60), "daily_totals")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        warehouse.overwrite(_totals(spark, 1), "daily_totals")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert warehouse.read("daily_totals").count() == 1


def test_repeated_micro_batch_changes_nothing(spark, odd):
    batch = read_landed(spark, odd).limit(300).persist()
    warehouse = Warehouse.fresh(spark, "repeated-batch")
    handle = landing._etl_batch(warehouse)
    handle(batch, 0)
    tables = ("requests", "daily_metrics", "daily_totals")
    before = [sorted(map(str, warehouse.read(name).collect())) for name in tables]
    warehouse.append(warehouse.read("requests").limit(40), "requests")  # left by an attempt that failed half way
    handle(batch, 0)
    assert [sorted(map(str, warehouse.read(name).collect())) for name in tables] == before


def test_missing_folder_of_saved_pages_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="absent"):
        feed_reader.fetch_day(spark, dt.date(2024, 6, 1), saved=str(tmp_path / "absent")).count()
