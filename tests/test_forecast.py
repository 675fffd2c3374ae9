"""The forecast model against a direct least-squares solve, and the backtest
and scoring rules."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.operators import forecast as fc


def series(spark, days, seed=7, gaps=()):
    rng = np.random.default_rng(seed)
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        if i in gaps:
            continue
        y = 50 + 0.3 * i + 8 * (d.isoweekday() >= 6) + rng.normal(0, 2)
        rows.append((d, int(round(y))))
    return spark.createDataFrame(rows, "target_date date, total_requests long")


def test_fit_matches_least_squares(spark):
    totals = series(spark, 120, gaps={5, 6, 40})
    pdf = totals.orderBy("target_date").toPandas()
    t = np.array([(d - dt.date(1970, 1, 1)).days for d in pdf.target_date], dtype=float)
    g = np.array([d.isoweekday() for d in pdf.target_date])
    y = pdf.total_requests.to_numpy(dtype=float)
    x = np.column_stack([t] + [(g == k).astype(float) for k in range(1, 8)])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    future_days = [pdf.target_date.max() + dt.timedelta(days=k) for k in range(1, 15)]
    ft = np.array([(d - dt.date(1970, 1, 1)).days for d in future_days], dtype=float)
    fg = np.array([d.isoweekday() for d in future_days])
    expected = coef[0] * ft + coef[fg]
    model = fc.fit(fc.split_series(totals, fc.holdout_window(totals, 1)))
    got = fc.predict(model, 14).orderBy("ts").collect()
    assert [r.ts.date() for r in got] == future_days
    assert np.allclose([r.forecast for r in got], expected, atol=1e-6)
    resid = y - x @ coef
    sigma = np.sqrt(resid @ resid / (len(y) - 7 - 1))
    assert model.first().sigma == pytest.approx(sigma, rel=1e-6)
    for r in got:
        assert r.lower_bound <= r.forecast <= r.upper_bound


def test_noise_free_trend_is_recovered(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 10 + 2 * i) for i in range(30)]
    totals = spark.createDataFrame(rows, "target_date date, total_requests long")
    got = fc.predict(fc.fit(fc.split_series(totals, fc.holdout_window(totals, 1))), 3).orderBy("ts").collect()
    assert [round(r.forecast, 6) for r in got] == [70.0, 72.0, 74.0]


def test_holdout_values_do_not_change_predictions(spark):
    totals = series(spark, 200)
    changed = totals.withColumn(
        "total_requests",
        F.when(F.col("target_date") >= dt.date(2024, 6, 1), F.col("total_requests") * 3).otherwise(F.col("total_requests")),
    )
    config = fc.holdout_window(totals, 60)
    a = sorted(fc.backtest_predictions(totals, 60, config).collect())
    b = sorted(fc.backtest_predictions(changed, 60, config).collect())
    assert a == b and len(a) == 60


def test_gap_before_holdout_shifts_steps(spark):
    totals = series(spark, 100, gaps={38, 39})  # 2024-02-08 and 2024-02-09 are missing
    config = fc.holdout_window(totals, 60)
    assert config.first().test_start == dt.date(2024, 2, 10)
    preds = fc.backtest_predictions(totals, 60, config).agg(F.min("date"), F.max("date")).first()
    assert preds[0] == dt.date(2024, 2, 8) and preds[1] == dt.date(2024, 4, 7)


def test_error_metrics_example(spark):
    pairs = spark.createDataFrame(
        [(100, 110.0), (200, 180.0), (0, 5.0), (50, None)], "actual_requests long, predicted_requests double"
    )
    r = fc.error_metrics(pairs).first()
    assert r.n_days == 3
    assert r.mae == pytest.approx(11.666667, abs=1e-6)
    assert r.rmse == pytest.approx(13.228757, abs=1e-6)
    assert r.mape_percent == pytest.approx(10.0)
    assert r.mae <= r.rmse


def test_rolling_origins_and_series_keys(spark):
    totals = series(spark, 150)
    origins = fc.rolling_origin_backtest(totals, 6, 14).orderBy("origin_date").collect()
    assert len(origins) == 6 and all(r.n_days == 14 for r in origins)
    assert origins[-1].origin_date == dt.date(2024, 5, 29) - dt.timedelta(days=14)
    two = series(spark, 60).withColumn("borough", F.lit("A")).unionByName(
        series(spark, 40, seed=3).withColumn("borough", F.lit("B"))
    )
    s = two.select("borough", F.col("target_date").cast("timestamp_ntz").alias("target_ts"), "total_requests")
    out = fc.forecast_by_series(s, ["borough"], 14)
    counts = {r.borough: r["count"] for r in out.groupBy("borough").count().collect()}
    assert counts == {"A": 14, "B": 14}
    single = fc.predict(fc.fit(s.where("borough = 'B'")), 14).orderBy("ts").collect()
    joint = out.where("borough = 'B'").orderBy("ts").collect()
    assert np.allclose([r.forecast for r in single], [r.forecast for r in joint])


def test_prediction_prefix_and_repeatability(spark):
    totals = series(spark, 90)
    model = fc.fit(fc.split_series(totals, fc.holdout_window(totals, 1))).checkpoint(eager=True)
    fourteen = fc.predict(model, 14).orderBy("ts").collect()
    again = fc.predict(model, 14).orderBy("ts").collect()
    seven = fc.predict(model, 7).orderBy("ts").collect()
    assert fourteen == again
    assert fourteen[:7] == seven
    assert all(r.lower_bound <= r.forecast <= r.upper_bound for r in fourteen)
