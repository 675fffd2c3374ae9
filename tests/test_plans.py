"""Physical plans: no Python in transforms, pruning and pushdown at scans."""

import datetime as dt
import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from civicflow.operators import analytics, marts
from civicflow.operators.requests import typed_requests
from civicflow.plans import feed, history, insights
from civicflow.plans.warehouse import Warehouse
from civicflow.sources.tables import read_landed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_in_transforms(spark, sf001):
    jobs = [
        insights.repeat_address_complaints,
        insights.open_backlog_daily,
        insights.response_time_quantiles,
        insights.approx_distinct_keys_daily,
        feed.api_flatten,
        feed.status_change_log,
        feed.api_paging_completeness,
    ]
    for job in jobs:
        text = plan(job(spark, sf001))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_landed_scan_prunes_columns_and_pushes_filters(spark, sf001):
    landed = read_landed(spark, sf001)
    cutoff = F.lit(dt.datetime(2024, 10, 16)).cast("timestamp_ntz")
    text = plan(marts.daily_metrics(typed_requests(landed.where(F.col("loaded_at") < cutoff))))
    assert "LessThan(loaded_at" in text
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "incident_address" not in read_schema and "descriptor" not in read_schema


def test_daily_read_prunes_month_partitions(spark, sf001):
    wh = Warehouse.fresh(spark, "plan-test")
    history.backfill_requests(read_landed(spark, sf001), wh)
    text = plan(wh.read_day("requests", dt.date(2024, 10, 15)))
    assert "PartitionFilters: [isnotnull(created_date_month" in text
    assert "EqualTo(created_date,2024-10-15)" in text


def test_top_k_is_not_a_global_sort(spark, sf001):
    text = plan(analytics.latest_requests(typed_requests(read_landed(spark, sf001))))
    assert "TakeOrderedAndProject" in text


def test_closure_curves_find_the_latest_versions_once(spark, sf001):
    files = insights.closure_curves(spark, sf001).inputFiles()
    assert files and not any("landed_requests" in name for name in files)
