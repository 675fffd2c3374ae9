"""Each job against a DuckDB statement of what it returns, on the small
tables and on the copy with nulls, repeats and repeated keys."""

import pytest

from civicflow.plans import daily, feed, forecasting, history, insights, quality
from tests.compare import assert_same, duck


ZONE_CASES = [
    (history.requests_backfill, history.REQUESTS_BACKFILL_SQL),
    (feed.api_flatten, feed.API_FLATTEN_SQL),
    (quality.late_arrival_days, quality.LATE_ARRIVAL_DAYS_SQL),
    (insights.repeat_address_complaints, insights.REPEAT_ADDRESS_COMPLAINTS_SQL),
    (insights.hourly_volume_profile, insights.HOURLY_VOLUME_PROFILE_SQL),
    (forecasting.backtest_metrics, forecasting.BACKTEST_METRICS_SQL),
    (daily.daily_etl, daily.DAILY_ETL_SQL),
]


@pytest.mark.parametrize("job,sql", ZONE_CASES, ids=[c[0].__name__ for c in ZONE_CASES])
def test_session_zone_changes_nothing(spark, data_root, job, sql):
    folder = f"{data_root}/odd"
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(job(spark, folder), duck(folder), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
