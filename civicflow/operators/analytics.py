"""Analytical reports over typed requests and the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.parsing import clean_borough, zip5
from civicflow.schemas import REQUESTS_COLUMNS

def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds of a wall-clock timestamp since 1970-01-01 00:00:00."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return ((F.col(ts) if isinstance(ts, str) else ts) - epoch).cast("long")


def response_time_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile response hours per complaint type,
    from mergeable quantile sketches (rank error about 1/accuracy), next to
    the exact count of values."""
    q = F.percentile_approx("response_time_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        requests.where(F.col("response_time_hours").isNotNull())
        .groupBy("complaint_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("complaint_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_distinct_keys_daily(requests: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact rows and estimated distinct keys per creation date, from
    mergeable HLL sketches (about 1.04 / sqrt(2^lg_config_k) relative error;
    0.8% at the default). Small days keep an exact list of hashed keys inside
    the sketch, so their counts are exact up to hash collisions."""
    sketch = F.hll_sketch_agg("unique_key", lg_config_k)
    return (
        requests.where(F.col("created_date").isNotNull())
        .groupBy("created_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_estimate(sketch).alias("distinct_keys"))
    )


def top_complaint_types_daily(requests: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent complaint types of each creation date; ties by
    complaint type in code-point order. Counts are aggregated first, so each
    ranking window holds one row per type of one day."""
    counts = (
        requests.where(F.col("created_date").isNotNull() & F.col("complaint_type").isNotNull())
        .groupBy("created_date", "complaint_type")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = Window.partitionBy("created_date").orderBy(F.col("requests").desc(), F.col("complaint_type").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("created_date", F.col("rank").cast("int").alias("rank"), "complaint_type", "requests")
    )


def open_backlog_daily(requests: DataFrame) -> DataFrame:
    """Opened, closed and still-open requests for every calendar day from the
    first creation date to the last creation or closing date.

    One scan emits a creation event and a closing event per row into one
    per-day aggregate. The running sums then run over the days (one row per
    day, so the window is bounded by the date span, not by the data); days
    before the first creation date (closures dated earlier) stay in the sums
    and are dropped afterwards."""
    dated = requests.where(F.col("created_date").isNotNull())
    events = dated.select(
        F.explode(
            F.array(
                F.struct(F.col("created_date").alias("day"), F.lit(1).alias("o"), F.lit(0).alias("c")),
                F.struct(F.col("closed_date").alias("day"), F.lit(0).alias("o"), F.lit(1).alias("c")),
            )
        ).alias("e")
    ).select("e.*")
    per_day = events.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.sum("o").alias("opened"), F.sum("c").alias("closed")
    )
    bounds = per_day.agg(F.min(F.when(F.col("opened") > 0, F.col("day"))).alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    days = calendar.unionByName(per_day.select("day")).distinct()
    filled = days.join(per_day, "day", "left").fillna(0, ["opened", "closed"]).crossJoin(F.broadcast(bounds))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = filled.withColumn("backlog", F.sum("opened").over(w) - F.sum("closed").over(w))
    return running.where(F.col("day") >= F.col("lo")).select(
        "day",
        F.col("opened").cast("long").alias("opened"),
        F.col("closed").cast("long").alias("closed"),
        F.col("backlog").cast("long").alias("backlog"),
    )


def rolling_volume_7d(daily_metrics_df: DataFrame) -> DataFrame:
    """Per cleaned borough, every calendar day of its range with its request
    count (0 when none) and the sum over that day and the six before it."""
    per_day = (
        daily_metrics_df.where(F.col("borough").isNotNull())
        .groupBy("borough", F.col("metric_date").alias("day"))
        .agg(F.sum("requests_count").alias("requests"))
    )
    ranges = per_day.groupBy("borough").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = ranges.select("borough", F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = calendar.join(per_day, ["borough", "day"], "left").fillna(0, ["requests"])
    w = Window.partitionBy("borough").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return filled.select(
        "borough",
        "day",
        F.col("requests").cast("long").alias("requests"),
        F.sum("requests").over(w).cast("long").alias("rolling_7d"),
    )


def grid_cell_density(requests: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Requests and distinct complaint types per grid cell of the coordinates."""
    scale = 1.0 / cell_degrees
    located = requests.where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~F.isnan("latitude")
        & ~F.isnan("longitude")
    )
    return located.groupBy(
        F.floor(F.col("latitude") * scale).cast("long").alias("lat_cell"),
        F.floor(F.col("longitude") * scale).cast("long").alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("complaint_type").alias("complaint_types"))


def repeat_address_complaints(requests: DataFrame, window_hours: int = 24) -> DataFrame:
    """Per (address, complaint type): all its requests, and the repeats, i.e.
    rows with another row of the same pair created strictly earlier and at
    most ``window_hours`` earlier.

    Rows are first collapsed to distinct creation seconds with their counts
    (combined map-side; rows of one second are never repeats of each other).
    The look-back then runs per (address, type, time bucket of
    ``window_hours``), each bucket also seeing a copy of the bucket before
    it, so a window partition holds at most two buckets' distinct seconds of
    one pair, however many rows an address has, and no pairs of rows are
    ever formed."""
    span = window_hours * 3600
    rows = requests.where(
        F.col("created_at").isNotNull() & F.col("incident_address").isNotNull() & F.col("complaint_type").isNotNull()
    ).select("incident_address", "complaint_type", epoch_seconds("created_at").alias("t"))
    seconds = rows.groupBy("incident_address", "complaint_type", "t").agg(F.count(F.lit(1)).alias("n"))
    seconds = seconds.withColumn("bucket", F.floor(F.col("t") / span))
    own = seconds.withColumn("own", F.lit(True))
    halo = seconds.withColumn("bucket", F.col("bucket") + 1).withColumn("own", F.lit(False))
    w = Window.partitionBy("incident_address", "complaint_type", "bucket").orderBy("t").rangeBetween(-span, -1)
    flagged = own.unionByName(halo).withColumn("earlier", F.count(F.lit(1)).over(w)).where("own")
    return (
        flagged.groupBy("incident_address", "complaint_type")
        .agg(
            F.sum("n").alias("requests"),
            F.sum(F.when(F.col("earlier") > 0, F.col("n")).otherwise(F.lit(0))).alias("repeats"),
        )
        .where(F.col("repeats") > 0)
        .select("incident_address", "complaint_type", F.col("requests").cast("long"), F.col("repeats").cast("long"))
    )


def agency_closure_rates(requests: DataFrame) -> DataFrame:
    """Per agency and creation month: requests, closed, closed share and mean
    response hours."""
    return (
        requests.where(F.col("created_date").isNotNull())
        .groupBy("agency", F.trunc("created_date", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("is_closed")).alias("closed"),
            F.avg("response_time_hours").alias("avg_response_hours"),
        )
        .withColumn("closed_share", F.col("closed") / F.col("requests"))
        .select("agency", "month_start", "requests", "closed", "closed_share", "avg_response_hours")
    )


def zip_volume(requests: DataFrame) -> DataFrame:
    """Requests, closures and mean response hours per five-digit postal code."""
    return requests.groupBy(zip5("incident_zip").alias("zip5")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("is_closed")).alias("closed"),
        F.avg("response_time_hours").alias("avg_response_hours"),
    )


def latest_rows(df: DataFrame, order: list[Column], n: int, rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-k: each task keeps
    its own ``n`` best, then they are merged), optionally numbered 1..n."""
    top = df.orderBy(*order).limit(n)
    if rank_col is None:
        return top
    w = Window.orderBy(*order)  # over the n kept rows only
    return top.withColumn(rank_col, F.row_number().over(w).cast("int")).select(rank_col, *df.columns)


def latest_requests(requests: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest requests: creation time descending with undated rows
    first, then key ascending, then the other columns ascending, NULL last."""
    rest = [c for c in REQUESTS_COLUMNS if c not in ("created_at", "unique_key")]
    order = [F.col("created_at").desc_nulls_first(), F.col("unique_key").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in rest
    ]
    return latest_rows(requests.select(*REQUESTS_COLUMNS), order, n, rank_col="rank")


def borough_texts(landed: DataFrame) -> DataFrame:
    """Each distinct raw borough text with its cleaned value and row count."""
    return (
        landed.groupBy(F.col("borough").alias("borough_raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("borough_raw", clean_borough("borough_raw").alias("borough_clean"), "rows")
    )


def hourly_volume_profile(requests: DataFrame) -> DataFrame:
    """Requests per ISO weekday and hour of creation over the whole history,
    with the mean per day of that weekday: a demand heat map for staffing."""
    dated = requests.where(F.col("created_at").isNotNull()).select(
        (F.weekday("created_date") + 1).cast("int").alias("dow_iso"),
        F.hour("created_at").cast("int").alias("hour"),
        "created_date",
    )
    days = dated.groupBy("dow_iso").agg(F.count_distinct("created_date").alias("_days"))
    counts = dated.groupBy("dow_iso", "hour").agg(F.count(F.lit(1)).alias("requests"))
    return counts.join(days, "dow_iso").select(
        "dow_iso", "hour", "requests", (F.col("requests") / F.col("_days")).alias("mean_per_day")
    )


def open_request_aging(requests: DataFrame, as_of=None) -> DataFrame:
    """Requests still open at the end of ``as_of`` (default: the latest
    creation date), by agency and age band in days: created on or before the
    day and not closed by its end."""
    dated = requests.where(F.col("created_date").isNotNull())
    day = F.lit(as_of).cast("date") if as_of is not None else None
    if day is None:
        latest = dated.agg(F.max("created_date").alias("_as_of"))
        dated = dated.crossJoin(F.broadcast(latest))
    else:
        dated = dated.withColumn("_as_of", day)
    still_open = dated.where(
        (F.col("created_date") <= F.col("_as_of"))
        & (F.col("closed_date").isNull() | (F.col("closed_date") > F.col("_as_of")))
    )
    age = F.datediff("_as_of", "created_date")
    band = (
        F.when(age <= 1, F.lit("0-1"))
        .when(age <= 7, F.lit("2-7"))
        .when(age <= 30, F.lit("8-30"))
        .when(age <= 90, F.lit("31-90"))
        .otherwise(F.lit("91+"))
    )
    return still_open.groupBy("agency", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("open_requests"), F.max(age).alias("oldest_days")
    )
