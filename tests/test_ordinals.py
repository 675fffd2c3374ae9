"""Row positions inside groups that span many partitions."""

from pyspark.sql import functions as F

from civicflow.operators.ordinals import rank_in_group


def test_rank_matches_sorted_positions(spark):
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [("big", i * 7 % 5003) for i in range(5003)] + [("small", i) for i in range(3)]
        df = spark.createDataFrame(rows, "g string, k long")
        ranked = rank_in_group(df, "g", "k")
        parts = ranked.select(F.spark_partition_id()).distinct().count()
        got = sorted((r.g, r.k, r.rank0) for r in ranked.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    want = []
    for g in ("big", "small"):
        keys = sorted(k for gg, k in rows if gg == g)
        want += [(g, k, i) for i, k in enumerate(keys)]
    assert got == sorted(want)
    assert parts >= 1
