"""As-of join: for each observation the version that was valid at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_at(observations: DataFrame, versions: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """The observations with the struct ``version``: all other columns of the
    version of the same key with the latest ``since`` at or before ``at``; null
    if there was none. Of versions of one time the largest counts.

    Both sides are sorted together by key and time, and each observation takes
    the last version above it, so no pairs are made."""
    values = [c for c in versions.columns if c != key]
    order = F.struct(since, *(c for c in values if c != since))
    held = versions.groupBy(key, F.col(since).alias("__time")).agg(F.max(order).alias("version"))
    seen = observations.withColumn("__time", F.col(at)).withColumn("__row", F.struct(*observations.columns))
    both = held.withColumn("__row", F.lit(None).cast(seen.schema["__row"].dataType)).unionByName(
        seen.select(key, "__time", F.lit(None).cast(held.schema["version"].dataType).alias("version"), "__row")
    )
    before = Window.partitionBy(key).orderBy("__time", F.col("__row").isNotNull())
    valid = F.last("version", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("version", valid).where("__row is not null").select("__row.*", "version")
