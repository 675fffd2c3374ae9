"""Range summaries against exact figures, shifts against all divisions, and
the laws of reconciled forecasts."""

import datetime as dt
import itertools
import math

import duckdb
import numpy as np
import pytest

from civicflow.operators import shifts, summaries
from civicflow.plans import demand, history
from civicflow.plans.warehouse import Warehouse
from tests.compare import duck

METRICS = "metric_date date, borough string, complaint_type string, requests_count bigint"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_trailing_ranges_within_the_error(spark, data_root, which):
    folder = f"{data_root}/{which}"
    rows = duck(folder).execute(
        f"SELECT created_date, unique_key, response_time_hours FROM ({history.REQUESTS_BACKFILL_SQL}) WHERE created_date IS NOT NULL"
    ).fetchall()
    by_day = {}
    for day, key, hours in rows:
        by_day.setdefault(day, []).append((key, hours))
    got = {r.range_end: r for r in demand.range_statistics(spark, folder).collect()}
    assert len(got) == (max(by_day) - min(by_day)).days + 1
    for end, found in got.items():
        held = [x for k in range(28) for x in by_day.get(end - dt.timedelta(days=k), [])]
        keys, hours = {k for k, _ in held if k is not None}, np.array([h for _, h in held if h is not None])
        assert found.requests == len(held) and abs(found.distinct_requests - len(keys)) <= 0.05 * len(keys)
        for q, value in ((0.5, found.p50_hours), (0.9, found.p90_hours)):
            if not len(hours):
                assert value is None
                continue
            assert value in hours and (hours < value).mean() <= q + 0.02 and (hours <= value).mean() >= q - 0.02


def test_ranges_without_requests(spark):
    schema = "created_date date, unique_key bigint, response_time_hours double"
    day = dt.date(2024, 5, 1)
    stored = summaries.day_summaries(spark.createDataFrame([(day, None, None), (None, 3, 1.0), (day, 4, None)], schema))
    ranges = spark.createDataFrame([(day, day), (dt.date(2024, 6, 1), dt.date(2024, 6, 3))], "range_start date, range_end date")
    got = {r.range_start: tuple(r)[2:] for r in summaries.range_statistics(stored, ranges).collect()}
    assert got == {day: (2, 1, None, None), dt.date(2024, 6, 1): (0, 0, None, None)}
    none = stored.limit(0)
    assert summaries.range_statistics(none, summaries.trailing_ranges(none, 28)).count() == 0


def by_all_divisions(values, shortest):
    """The cheapest division among all there are."""
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2
    options = []
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(1, n), k):
            runs = [values[a:b] for a, b in zip([0, *cuts], [*cuts, n])]
            if min(map(len, runs)) >= shortest:
                options.append((sum(((r - r.mean()) ** 2).sum() for r in runs) + 3 * math.log(n) * noise * k, k, cuts))
    least = min(o[0] for o in options)
    return list(min(o[1:] for o in options if o[0] <= least * (1 + 1e-9) + 1e-12)[1])


def test_cuts_equal_all_divisions():
    rng = np.random.default_rng(5)
    found = 0
    for n in (1, 5, 6, 11, 14, 17):
        for _ in range(40):
            values = rng.poisson(rng.choice([2, 9, 30], 3).repeat(6)[:n]).astype(float)
            cuts = shifts.best_cuts(values, shortest=3)
            assert cuts == (by_all_divisions(values, 3) if n >= 6 else [])
            assert cuts == shifts.best_cuts(2 * values, shortest=3)
            found += len(cuts)
    assert found
    assert shifts.best_cuts(np.full(60, 7.3)) == []
    even = np.tile([0.0, 0, 0, 8, 8, 8], 3)  # ties between divisions
    assert shifts.best_cuts(even, 3) == by_all_divisions(even, 3)


def test_planted_shift_is_found(spark):
    # weekly counts made up for the test: Noise doubles in week 20, Rats stays, Tree has a gap; dates begin on a Wednesday
    start, rows = dt.date(2024, 1, 3), []
    for day in range(300):
        date = start + dt.timedelta(days=day)
        rows += [(date, "X", "Noise", 10 if day < 5 + 140 else 20), (date, None, "Rats", 5), (date, "Y", None, day)]
        rows += [(date, "X", "Tree", 4)] if day % 7 == 2 and not 100 <= day < 200 else []
    got = shifts.demand_shifts(spark.createDataFrame(rows, METRICS)).orderBy("complaint_type", "shift_week").collect()
    assert [tuple(r) for r in got[:1]] == [("Noise", dt.date(2024, 1, 8) + dt.timedelta(weeks=20), 70.0, 140.0)]
    assert [(r.complaint_type, r.mean_before, r.mean_after) for r in got[1:]] == [("Tree", 4.0, 0.0), ("Tree", 0.0, 4.0)]
    assert shifts.demand_shifts(spark.createDataFrame([], METRICS)).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_shifts_of_the_tables(spark, data_root, which):
    folder = f"{data_root}/{which}"
    weeks = duck(folder).execute(f"""
        WITH m AS ({history.DAILY_METRICS_MART_SQL}), w AS (
          SELECT w::DATE AS week FROM (SELECT min(metric_date) AS lo, max(metric_date) AS hi FROM m),
            generate_series(date_trunc('week', lo), hi, INTERVAL 7 DAY) AS s(w) WHERE w >= lo AND w + INTERVAL 6 DAY <= hi)
        SELECT complaint_type, week, coalesce(sum(requests_count) FILTER (date_trunc('week', metric_date) = week), 0)
        FROM m, w WHERE complaint_type IS NOT NULL GROUP BY ALL ORDER BY ALL""").fetchall()
    want = set()
    for name, series in itertools.groupby(weeks, lambda r: r[0]):
        series = list(series)
        cuts = shifts.best_cuts(np.array([float(r[2]) for r in series]))
        want |= {(name, series[c][1]) for c in cuts}
    assert {(r.complaint_type, r.shift_week) for r in demand.demand_shifts(spark, folder).collect()} == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_boroughs_add_up_to_the_city(spark, data_root, which):
    got = demand.reconciled_forecast(spark, f"{data_root}/{which}").toPandas()
    con = duckdb.connect()
    wrong = con.execute("""
        SELECT forecast_date FROM got GROUP BY forecast_date
        HAVING abs(sum(CASE level WHEN 'city' THEN predicted_requests ELSE -predicted_requests END)) > 1e-6
            OR count(predicted_requests) < count(*) OR count(base_requests) < count(*)""").fetchall()
    series = len(got[["level", "borough"]].drop_duplicates())
    assert not wrong and len(got) == 14 * series and series > 5
    assert (abs(got.predicted_requests - got.base_requests) > 1e-6).any()


def test_agreeing_forecasts_stay(spark):
    # counts made up for the test: parts of equal shape agree already; a third series has a single early point
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=k) for k in range(140)]
    rows = [(d, b, "Noise", (k % 7 + 1) * n) for k, d in enumerate(days) for b, n in (("X", 2), (None, 3))]
    wh = Warehouse.fresh(spark, "agree")
    got = demand.run_reconciled_forecast(spark.createDataFrame(rows, METRICS), wh).collect()
    assert len(got) == 3 * 14 and all(abs(r.base_requests - r.predicted_requests) < 1e-6 for r in got)
    errors = spark.read.parquet(wh.path("reconciled_errors")).collect()
    assert {(r.level, r.borough, r.n_days) for r in errors} == {("city", None, 60), ("borough", "X", 60), ("borough", None, 60)}
    late = demand.run_reconciled_forecast(spark.createDataFrame([*rows, (days[3], "Z", "Noise", 50)], METRICS), wh).collect()
    assert len(late) == 4 * 14 and all(r.predicted_requests is not None for r in late)
    assert {r.forecast_date for r in late} == {days[-1] + dt.timedelta(days=k) for k in range(1, 15)}
