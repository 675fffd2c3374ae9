"""Lasting changes of level in weekly demand.

A series of weeks is cut into runs, each described by its mean. The best cuts
have the smallest sum of squared differences from the runs' means plus a price
per cut, which grows with the series' own week-to-week noise. They are found
exactly, by dynamic programming over prefix sums, one series to a group: a
series holds one number per week, however many requests there are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIE = 1e-9  # relative difference up to which costs count as equal


def weekly_series(daily_metrics: DataFrame) -> DataFrame:
    """(complaint_type, week, requests, first_week, weeks): requests per type
    and whole week from Monday to Sunday, weeks without any left out, and the
    first and number of all whole weeks that the mart covers."""
    span = daily_metrics.agg(F.min("metric_date").alias("first"), F.max("metric_date").alias("last"))
    span = span.select(
        F.trunc(F.date_add("first", 6), "week").alias("first_week"), F.trunc(F.date_add("last", 1), "week").alias("end")
    ).select("first_week", F.floor(F.datediff("end", "first_week") / 7).cast("int").alias("weeks"))
    typed = daily_metrics.where(F.col("complaint_type").isNotNull())
    weekly = typed.groupBy("complaint_type", F.trunc("metric_date", "week").alias("week")).agg(F.sum("requests_count").alias("requests"))
    whole = (F.col("week") >= F.col("first_week")) & (F.col("week") < F.date_add("first_week", F.col("weeks") * 7))
    return weekly.join(F.broadcast(span), whole)  # one row


def best_cuts(values: np.ndarray, shortest: int = 8, price: float = 3.0) -> list[int]:
    """Where the runs of the cheapest division begin, the first left out.

    Runs have at least ``shortest`` values; a cut costs ``price`` * ln(n) * half
    the mean squared difference between neighbours. Of equal divisions those
    with the fewest cuts win, then the one with the earliest cuts."""
    n = len(values)
    if n < 2 * shortest:
        return []
    x = np.asarray(values, float) - values[0]  # a constant series costs exactly nothing
    per_cut = price * math.log(n) * np.mean(np.diff(x) ** 2) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    begin, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None, :]
    length = end - begin
    spread = squares[None, :] - squares[:, None] - (sums[None, :] - sums[:, None]) ** 2 / np.maximum(length, 1)
    cost = np.where(length >= shortest, np.maximum(spread, 0.0), np.inf)
    # rest[k][i]: the least cost of everything from i on with k cuts
    rest = [cost[:, n]]
    for _ in range(n // shortest - 1):
        rest.append((cost + rest[-1]).min(axis=1) + per_cut)
    limit = min(r[0] for r in rest) * (1 + TIE)
    left = next(k for k, r in enumerate(rest) if r[0] <= limit)
    cuts, at, spent = [], 0, 0.0
    while left:
        total = spent + cost[at] + per_cut + rest[left - 1]
        cut = int(np.argmax(total <= max(limit, total.min())))
        spent += cost[at, cut] + per_cut
        cuts.append(cut)
        at, left = cut, left - 1
    return cuts


def demand_shifts(daily_metrics: DataFrame, shortest: int = 8, price: float = 3.0) -> DataFrame:
    """The weeks in which a complaint type's weekly requests moved to a lasting
    new level, with the means of the runs before and after. Weeks without
    requests count as 0; requests without a type are left out."""

    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        first, weeks = series["first_week"].iloc[0], int(series["weeks"].iloc[0])
        values = np.zeros(weeks)
        values[[(week - first).days // 7 for week in series["week"]]] = series["requests"]
        cuts = best_cuts(values, shortest, price)
        means = [values[a:b].mean() for a, b in zip([0, *cuts], [*cuts, weeks])]
        return pd.DataFrame({
            "complaint_type": pd.Series([series["complaint_type"].iloc[0]] * len(cuts), dtype=object),
            "first_week": pd.Series([first] * len(cuts), dtype=object),
            "cut": np.array(cuts, np.int32),
            "mean_before": means[:-1],
            "mean_after": means[1:],
        })

    schema = "complaint_type string, first_week date, cut int, mean_before double, mean_after double"
    found = weekly_series(daily_metrics).groupBy("complaint_type").applyInPandas(shifts, schema)
    shift_week = F.date_add("first_week", F.col("cut") * 7).alias("shift_week")
    return found.select("complaint_type", shift_week, "mean_before", "mean_after")
