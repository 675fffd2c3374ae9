"""The command line runs a backfill, a day and a forecast on one warehouse."""

import tempfile

from civicflow.__main__ import main


def test_backfill_daily_forecast(spark, sf001):
    wh = tempfile.mkdtemp(prefix="cli-wh-")
    first = main(["backfill", "--landing", sf001, "--warehouse", wh])
    assert first["requests_rows"] > 0 and first["totals_rows"] > 0
    day = main(["daily", "--landing", sf001, "--warehouse", wh, "--day", "2024-10-15"])
    assert day["run_day"] == "2024-10-15" and day["totals_rows"] in (0, 1)
    scores = main(["forecast", "--warehouse", wh])
    assert scores["forecast_rows"] == 14 and scores["mae"] <= scores["rmse"]
