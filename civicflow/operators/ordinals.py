"""Positions of rows inside groups, without a window over a whole group.

Rows are range-partitioned by (group, order) and sorted inside each
partition, so a large group spans several partitions and is numbered by
several tasks. A row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the high bits, position
in the low bits); counts of each group's rows in earlier partitions come from
a small table with one row per (group, partition)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def rank_in_group(df: DataFrame, group: str, order: str, name: str = "rank0") -> DataFrame:
    """Adds ``name``: the 0-based position of each row in its ``group`` by
    ``order`` (ties keep their partition order). The ranked rows are
    checkpointed, so both uses of the numbering see one evaluation."""
    laid = df.repartitionByRange(group, order).sortWithinPartitions(group, order)
    laid = laid.withColumns(
        {"_pid": F.spark_partition_id(), "_pos": F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))}
    ).checkpoint(eager=True)
    pieces = laid.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    ranked = laid.join(pieces.select(group, "_pid", "_first", "_before"), [group, "_pid"])
    return ranked.withColumn(name, F.col("_before") + F.col("_pos") - F.col("_first")).drop(
        "_pid", "_pos", "_first", "_before"
    )
