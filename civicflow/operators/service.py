"""Reports on how requests are served: volume and closures for staffing,
closing targets met, and how long requests stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.parsing import clean_borough, parse_request_key
from civicflow.operators.analytics import epoch_seconds

DAY_SECONDS = 86_400


def _dated(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("created_date").isNotNull())


def weekly_volume_by_agency(requests: DataFrame) -> DataFrame:
    """Requests and the share closed per agency and week of creation, weeks
    starting on Monday."""
    weeks = _dated(requests).groupBy("agency", F.trunc("created_date", "week").alias("week_start"))
    counts = weeks.agg(F.count(F.lit(1)).alias("requests"), F.count_if("is_closed").alias("closed"))
    return counts.withColumn("closed_share", F.col("closed") / F.col("requests"))


def response_time_sla(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Per creation month, the share of requests closed within their complaint
    type's target hours, by type and overall. Of several targets for a type the
    smallest applies; types without one are left out; open requests count as
    not within it."""
    limits = targets.groupBy("complaint_type").agg(F.min("target_hours").alias("target_hours"))
    within = F.count_if(F.col("response_time_hours") <= F.col("target_hours"))
    by_type = (
        _dated(requests)
        .join(limits, "complaint_type")
        .groupBy(F.trunc("created_date", "month").alias("month_start"), "complaint_type")
        .agg(F.count(F.lit(1)).alias("requests"), within.alias("within_target"))
    )
    levels = by_type.groupingSets(
        [["month_start", "complaint_type"], ["month_start"]], "month_start", "complaint_type"
    ).agg(
        F.when(F.grouping("complaint_type") == 1, "all").otherwise("complaint_type").alias("level"),
        F.sum("requests").alias("requests"),
        F.sum("within_target").alias("within_target"),
    )
    share = (F.col("within_target") / F.col("requests")).alias("within_share")
    return levels.select("month_start", "level", "complaint_type", "requests", "within_target", share)


def borough_complaint_mix(requests: DataFrame) -> DataFrame:
    """Each cleaned borough's requests of a complaint type in a creation month,
    and its share of that type's requests in the month."""
    counts = (
        _dated(requests)
        .groupBy(F.trunc("created_date", "month").alias("month_start"), "complaint_type", clean_borough("borough").alias("borough"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    of_type = Window.partitionBy("month_start", "complaint_type")  # one row per borough
    return counts.withColumn("share", F.col("requests") / F.sum("requests").over(of_type))


def closure_curves(latest: DataFrame, days: tuple[int, ...] = (1, 3, 7, 14, 30, 90)) -> DataFrame:
    """The share of each complaint type's requests still open after ``days``.

    This is the product-limit estimate: at every closing time, the share closed
    of those still under watch. Requests not closed yet are under watch until
    their row was landed. ``latest``: one row per request with complaint_type,
    created_at, closed_at and loaded_at; negative durations are left out.

    Rows are first counted per second of age, and everything past the last day
    counts as one. Windows then hold the seconds of one day of age, or one row
    for each such day, however many requests a complaint type has."""
    end = F.coalesce("closed_at", "loaded_at")
    seconds = (epoch_seconds(end) - epoch_seconds("created_at")).alias("seconds")
    lived = latest.select("complaint_type", F.col("closed_at").isNotNull().alias("closed"), seconds).where("seconds >= 0")
    lived = lived.withColumn("seconds", F.least("seconds", F.lit(max(days) * DAY_SECONDS + 1)))
    counts = (
        lived.withColumn("day", F.ceil(F.col("seconds") / DAY_SECONDS))
        .groupBy("complaint_type", "day", "seconds")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if("closed").alias("closed"))
    )
    older = Window.partitionBy("of_type").orderBy(F.desc("of_day")).rowsBetween(Window.unboundedPreceding, -1)
    per_day = counts.groupBy(F.col("complaint_type").alias("of_type"), F.col("day").alias("of_day")).agg(F.sum("requests").alias("n"))
    per_day = per_day.select("of_type", "of_day", F.coalesce(F.sum("n").over(older), F.lit(0)).alias("older"))

    same_day = F.col("complaint_type").eqNullSafe(F.col("of_type")) & (F.col("day") == F.col("of_day"))
    in_day = Window.partitionBy("complaint_type", "day").orderBy(F.desc("seconds"))
    watched = F.col("older") + F.sum("requests").over(in_day)
    steps = counts.join(per_day, same_day).withColumn("left_open", 1 - F.col("closed") / watched)
    by_day = steps.groupBy("complaint_type", "day").agg(F.product("left_open").alias("left_open"), F.sum("requests").alias("requests"))

    def open_after(d: int):
        return F.coalesce(F.product(F.when(F.col("day") <= d, F.col("left_open"))), F.lit(1.0))

    points = F.array(*[F.struct(F.lit(d).alias("days"), open_after(d).alias("open_share")) for d in days])
    curves = by_day.groupBy("complaint_type").agg(F.sum("requests").alias("requests"), points.alias("points"))
    return curves.select("complaint_type", "requests", F.inline("points")).select(
        "complaint_type", "days", "requests", "open_share"
    )


def landing_gaps(fetched: DataFrame, landed: DataFrame) -> DataFrame:
    """Requests of the feed that need repair: 'missing' if no landed row has
    their key, 'stale' if the feed shows them closed and every landed row has
    them open. ``fetched``: (fetch_day, unique_key as text, status)."""

    def closed_by_key(rows: DataFrame, text: str, *by: str) -> DataFrame:
        keyed = rows.select(*by, parse_request_key(text).alias("key"), F.coalesce(F.col("status") == "Closed", F.lit(False)).alias("closed"))
        return keyed.where(F.col("key").isNotNull()).groupBy(*by, "key").agg(F.max("closed").alias("closed"))

    feed = closed_by_key(fetched, "unique_key", "fetch_day").withColumnRenamed("closed", "feed_closed")
    both = feed.join(closed_by_key(landed, "unique_key_str"), "key", "left")
    gap = F.when(F.col("closed").isNull(), "missing").when(F.col("feed_closed") & ~F.col("closed"), "stale")
    return both.select("fetch_day", F.col("key").alias("unique_key"), gap.alias("gap")).where(F.col("gap").isNotNull())
