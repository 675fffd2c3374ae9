"""Mixing sources to target weights by repeating or thinning their documents.

Each source's target is its weight's share of the mix, but no more than a
fixed multiple of what the source holds; what it cannot take goes to the
others by weight. A document is then taken floor(rate) times, rate being the
target over the source's size, and once more if its hash falls below a limit.
The limit is set where the words below it make up the rest of the target, so
a document's chance is the rate's fraction, and the source still meets its
target when few long documents hold much of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.storage import read_documents, stored

BINS = 1 << 16  # steps of the hash; a source's words per step are its limit's error


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[float], total_share: float, most: float) -> DataFrame:
    """(source, source_size, target) of each source. Sources in code point
    order, null last, have the given weights in turn."""
    # windows over one row per source
    everything = Window.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "nth", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("nth") % len(weights) + 1).cast("int"))
    capped = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
    # Sources reach their cap in order of cap per weight. A source is capped if
    # the share left by those before it would lift it to its cap.
    order = Window.orderBy(F.col("most") / F.col("weight"), "nth")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) * F.lit(float(total_share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = capped.withColumn("level", rest / open_weight)
    level = level.withColumn("capped", F.col("most") <= F.col("level") * F.col("weight"))
    shared = F.first(F.when(~F.col("capped"), F.col("level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.when(F.col("capped"), F.col("most")).otherwise(shared * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def _draw(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(BINS)).cast("int")


def source_limits(docs: DataFrame, weights: list[float], total_share: float, most: float, seed: int) -> DataFrame:
    """For each source (known_source) its source_size, target, rate, and the
    limit up to which a document's draw gives it one more copy."""
    sizes = docs.select("source", word_count().alias("size"), _draw(seed).alias("draw"))
    # at most BINS rows for a source
    steps = stored(sizes.groupBy("source", "draw").agg(F.sum("size").alias("size")), "source-sizes")
    targets = source_targets(steps, weights, total_share, most).withColumnRenamed("source", "known_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = stored(targets.withColumn("rate", rate), "source-targets")

    upto = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    wanted = (F.col("rate") - F.floor("rate")) * F.col("source_size")
    reached = (F.col("upto") - F.col("size") / 2 <= wanted) & (F.col("rate") > F.floor("rate"))
    limits = (
        steps.withColumn("upto", upto)
        .join(targets, F.col("source").eqNullSafe(F.col("known_source")))
        .groupBy("known_source", "source_size", "target", "rate")
        .agg(F.coalesce(F.max(F.when(reached, F.col("draw"))), F.lit(-1)).alias("limit"))
    )
    return stored(limits, "source-limits")


def _copies(seed: int) -> Column:
    return F.floor("rate") + (_draw(seed) <= F.col("limit")).cast("bigint")


def copies(
    docs: DataFrame, weights: list[float], total_share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document.

    docs: needs doc_id, text and source; other columns are ignored. Returns
    one row per row: doc_id, size (words), source_size, target (words its
    source should give) and copies. A null text has no words; documents
    without a source are one source. Rows alike in doc_id and text are taken
    alike. Without rows nothing is returned. total_share: words of the mix
    over words there are. most: largest repetition rate of a source."""
    limits = source_limits(docs, weights, total_share, most, seed)
    joined = docs.select("doc_id", "text", "source").join(limits, F.col("source").eqNullSafe(F.col("known_source")))
    return joined.select("doc_id", word_count().alias("size"), "source_size", "target", _copies(seed).alias("copies"))


def mixed(docs: DataFrame, weights: list[float], total_share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The documents with their own columns, each as often as `copies` says."""
    limits = source_limits(docs, weights, total_share, most, seed)
    limits = limits.select(*(F.col(c).alias(f"__mix_{c}") for c in ("known_source", "rate", "limit")))
    drawn = docs.withColumn("__mix_draw", _draw(seed)).join(limits, F.col("source").eqNullSafe(F.col("__mix_known_source")))
    times = (F.floor("__mix_rate") + (F.col("__mix_draw") <= F.col("__mix_limit")).cast("bigint")).cast("int")
    return drawn.withColumn("__mix_copy", F.explode(F.array_repeat(F.lit(0), times))).select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixes all documents with weights 5, 2 and 1 in turn into half as many
    words again; `taken` is the words the mix takes from each document."""
    mix = copies(read_documents(spark, tables_dir), weights=[5, 2, 1])
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
