"""Alerts over requests invented for the tests: any batching, a stop and late
requests give what the whole table gives."""

import datetime as dt
import tempfile

from civicflow.plans.warehouse import Warehouse
from civicflow.schemas import LANDED_COLUMNS, LANDED_SCHEMA
from civicflow.streaming import alerts

DAY = dt.datetime(2024, 5, 2)


def at(hours):
    return DAY + dt.timedelta(hours=hours)


def landed(key, created, loaded, closed=None, kind="Heat", zip_code="10001"):
    def text(hours):
        return None if hours is None else at(hours).strftime("%m/%d/%Y %I:%M:%S %p")

    values = {
        "unique_key_str": str(key), "created_date_str": text(created), "closed_date_str": text(closed), "complaint_type": kind,
        "incident_zip": zip_code, "load_file": "f", "loaded_at": at(loaded),
    }
    return tuple(values.get(name) for name in LANDED_COLUMNS)


def run(spark, job, batches):
    folder, wh = tempfile.mkdtemp(prefix="alerts-"), Warehouse.fresh(spark, "alerts")
    results = []
    for batch in batches:
        spark.createDataFrame(batch, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        results.append(sorted(tuple(r) for r in job(folder, wh).collect()))
    return results


def test_overdue_requests_are_reported_once(spark):
    targets = spark.createDataFrame([(1, "Heat", 24), (2, "Heat", 48)], "target_id bigint, complaint_type string, target_hours int")
    batches = [
        [landed(1, 0, 2), landed(2, 0, 2), landed(3, 0, 2, closed=1), landed(4, 0, 2, kind="Other")],
        [landed(2, 0, 20, closed=19), landed(5, 1, 30)],  # 1 was due at 24, and is known to be late now
        [landed(1, 0, 40, closed=10), landed(6, 39, 60)],  # closed in time, but landed too late to count
    ]

    def job(folder, wh):
        return alerts.overdue_request_stream(spark, folder, targets, wh).select("unique_key", "judged_at")

    steps = run(spark, job, batches)
    assert steps == [[], [(1, at(24))], [(1, at(24)), (5, at(30))]]
    assert run(spark, job, [sum(batches, [])])[-1] == steps[-1]


def test_late_requests_join_bursts(spark):
    batches = [
        [landed(1, 0, 30), landed(2, 6, 30), landed(3, 12, 30), landed(4, 19, 30), landed(5, 25, 30), landed(9, 1, 30, zip_code=None)],
        [landed(6, 18, 31), landed(6, 18, 31)],  # closes the gap before 19
        [landed(3, 99, 29)],  # the row of 3 that landed first: its run falls apart
    ]

    def job(folder, wh):
        return alerts.complaint_burst_stream(spark, folder, wh).select("started_at", "ended_at", "requests")

    steps = run(spark, job, batches)
    assert steps == [[(at(0), at(12), 3)], [(at(0), at(25), 6)], [(at(18), at(25), 3)]]
    assert run(spark, job, [sum(batches, [])])[-1] == steps[-1]
