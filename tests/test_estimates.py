"""Estimating reports against exact answers computed by brute force."""

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from civicflow.operators.requests import typed_requests
from civicflow.plans import insights
from civicflow.sources.tables import read_landed


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.01"


def test_quantiles_within_rank_error(spark, sf01):
    got = {r.complaint_type: r for r in insights.response_time_quantiles(spark, sf01).collect()}
    values = defaultdict(list)
    for r in typed_requests(read_landed(spark, sf01)).where(F.col("response_time_hours").isNotNull()).select(
        "complaint_type", "response_time_hours"
    ).collect():
        values[r.complaint_type].append(r.response_time_hours)
    assert set(got) == set(values)
    for group, vals in values.items():
        vals.sort()
        row = got[group]
        assert row.n == len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            share = bisect.bisect_right(vals, v) / len(vals)
            assert vals[0] <= v <= vals[-1]
            if len(vals) == 1:
                assert v == vals[0]
            else:
                assert abs(share - q) <= 0.01 + 1.0 / len(vals), (group, q, share)


def test_distinct_keys_within_error(spark, sf01):
    got = {r.created_date: r for r in insights.approx_distinct_keys_daily(spark, sf01).collect()}
    exact = (
        typed_requests(read_landed(spark, sf01))
        .where(F.col("created_date").isNotNull())
        .groupBy("created_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("unique_key").alias("keys"))
        .collect()
    )
    assert len(got) == len(exact)
    close = 0
    for r in exact:
        est = got[r.created_date]
        assert est.rows == r.rows
        err = abs(est.distinct_keys - r.keys) / max(r.keys, 1)
        assert err <= 0.05
        close += err <= 0.02
    assert close >= 0.95 * len(exact)
