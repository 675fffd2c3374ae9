"""Daily loads and refreshes: reruns, empty days, other days untouched."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicflow.operators import marts
from civicflow.operators.requests import new_keys, typed_requests
from civicflow.plans import daily, history
from civicflow.plans.warehouse import Warehouse
from civicflow.sources.tables import read_landed

DAY = dt.date(2024, 10, 15)


def rows(df):
    return sorted((tuple((v is None, str(v)) for v in r) for r in df.collect()))


def built(spark, folder, day):
    landed = read_landed(spark, folder)
    wh = Warehouse.fresh(spark, "test-daily")
    cutoff = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    wh.overwrite(typed_requests(landed.where(F.col("loaded_at") < cutoff)), "requests")
    history.rebuild_daily_metrics(wh)
    history.rebuild_daily_totals(wh)
    return wh, landed


def test_refresh_is_idempotent_and_local(spark, sf001):
    wh, landed = built(spark, sf001, DAY)
    before = rows(wh.read("daily_metrics").where(F.col("metric_date") != DAY))
    first = daily.run_day(landed, wh, DAY)
    after_once = rows(wh.read("daily_metrics"))
    daily.refresh_day(wh, DAY)
    assert rows(wh.read("daily_metrics")) == after_once
    assert rows(wh.read("daily_metrics").where(F.col("metric_date") != DAY)) == before
    assert first["totals_rows"] in (0, 1)
    # the day's mart rows equal the mart built from all requests of that day
    expect = marts.daily_metrics(wh.read("requests")).where(F.col("metric_date") == DAY)
    assert rows(wh.read_day("daily_metrics", DAY)) == rows(expect)


def test_empty_day_ends_absent(spark, sf001):
    wh, _ = built(spark, sf001, DAY)
    day = wh.read("daily_totals").agg(F.min("target_date")).first()[0]
    # drop that day's requests: rewrite the table without them, then refresh
    kept = wh.read("requests").where(F.col("created_date") != day).checkpoint(eager=True)
    wh.overwrite(kept, "requests")
    daily.refresh_day(wh, day)
    assert wh.read_day("daily_metrics", day).count() == 0
    assert wh.read_day("daily_totals", day).count() == 0


def test_reruns_add_only_null_keys_and_strict_adds_nothing(spark, odd):
    wh, landed = built(spark, odd, DAY)
    daily.load_day(landed, wh, DAY)
    again = daily.load_day(landed, wh, DAY)
    assert all(r.unique_key is None for r in again.collect())
    strict_wh, landed = built(spark, odd, DAY)
    first = daily.load_day(landed, strict_wh, DAY, strict_keys=True)
    assert first.where(F.col("unique_key").isNull()).count() == 0
    assert first.count() == first.select("unique_key").distinct().count()
    assert daily.load_day(landed, strict_wh, DAY, strict_keys=True).count() == 0


def test_replay_equals_daily_runs(spark, sf001):
    first, last = dt.date(2024, 10, 10), dt.date(2024, 10, 16)
    replayed = daily.daily_replay(spark, sf001, first, last)
    wh, landed = built(spark, sf001, first - dt.timedelta(days=1))
    day = first
    while day <= last:
        daily.run_day(landed, wh, day)
        day += dt.timedelta(days=1)
    stepwise = wh.read("daily_metrics").where(F.col("metric_date").between(first, last))
    assert rows(replayed) == rows(stepwise)


def test_small_batch_does_not_shuffle_the_history(spark, sf001):
    wh, landed = built(spark, sf001, DAY)
    batch = wh.staged(daily.day_batch(landed, DAY), "batch")
    plan = new_keys(batch, wh.read("requests"))._jdf.queryExecution().executedPlan().toString()
    scan = plan.index("BroadcastHashJoin [unique_key", plan.index("LeftAnti") + 1)
    assert "LeftSemi" in plan[scan : scan + 200]


def test_marts_reconcile(spark, sf001):
    wh = Warehouse.fresh(spark, "test-reconcile")
    summary = history.rebuild_all(read_landed(spark, sf001), wh).first()
    check = history.reconciled(wh.read("daily_metrics"), wh.read("daily_totals"))
    assert check.where("NOT matches").count() == 0
    with pytest.raises(ValueError):  # one day lost from a stored mart
        history.reconciled(wh.read("daily_metrics").where(F.col("metric_date") != check.first().date), wh.read("daily_totals"))
    assert summary.totals_rows == wh.read("daily_totals").count()
    assert wh.read("daily_totals").agg(F.sum("total_requests")).first()[0] == summary.requests_rows - summary.undated_rows


def test_days_to_refresh_are_worked_out_once(spark, odd):
    wh, _ = built(spark, odd, DAY)
    asked = spark.sparkContext.accumulator(0)

    def counted(day):
        asked.add(1)
        return day

    days = spark.createDataFrame([(dt.date(2024, 3, 1),)], "day date").select(F.udf(counted, "date").asNondeterministic()("day").alias("day"))
    assert daily.refresh_days(wh, days).count() > 0
    assert asked.value == 1
