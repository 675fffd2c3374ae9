"""Differently written addresses that likely mean the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.parsing import zip5

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def address_words(places: DataFrame) -> DataFrame:
    """(zip5, address, house, words): each different address of a postal code
    with its first word and its sorted different words, in lower case. Rows
    without a postal code or a word are left out."""
    different = places.select(zip5("incident_zip").alias("zip5"), F.col("incident_address").alias("address")).distinct()
    words = F.transform(F.regexp_extract_all("address", F.lit(WORD), F.lit(0)), F.lower)
    split = different.where(F.col("zip5").isNotNull()).withColumn("words", words).where(F.size("words") > 0)
    return split.select("zip5", "address", F.col("words")[0].alias("house"), F.array_sort(F.array_distinct("words")).alias("words"))


def _rarest(spellings: DataFrame, percent: int) -> DataFrame:
    """(zip5, house, word, words): each set of words under its rarest ones, as
    many as it takes for two sets that are alike enough to share one. The house
    number, which all sets of a group hold, counts as the most frequent."""
    single = spellings.select("zip5", "house", "words", F.explode("words").alias("word"))
    among = Window.partitionBy("zip5", "house", "word")  # word sets of one house number
    common = single.withColumn("seen", F.when(F.col("word") == F.col("house"), F.lit(2**62)).otherwise(F.count(F.lit(1)).over(among)))
    rank = F.row_number().over(Window.partitionBy("zip5", "house", "words").orderBy("seen", "word"))
    enough = F.size("words") - F.ceil(F.size("words") * percent / 100) + 1
    return common.withColumn("rank", rank).where(F.col("rank") <= enough).select("zip5", "house", "word", "words")


def address_variants(places: DataFrame, percent: int = 70) -> DataFrame:
    """Pairs of address texts (incident_address) of one postal code that begin
    with the same word and share ``percent`` of their different words or more.

    Texts with equal words are compared once, as one set of words, and two sets
    meet only if they share one of their rarest words."""
    texts = address_words(places)
    sets = _rarest(texts.select("zip5", "house", "words").distinct(), percent)
    other = sets.withColumnRenamed("words", "other")
    near = sets.join(other, ["zip5", "house", "word"]).where(
        (F.col("words") <= F.col("other"))
        & (F.least(F.size("words"), F.size("other")) * 100 >= F.greatest(F.size("words"), F.size("other")) * percent)
    )
    both, either = F.size(F.array_intersect("words", "other")), F.size(F.array_union("words", "other"))
    alike = near.select("zip5", "house", "words", "other").distinct().where(both * 100 >= either * percent)
    alike = alike.withColumn("similarity", both / either)
    pairs = alike.join(texts.withColumnRenamed("address", "a"), ["zip5", "house", "words"]).join(
        texts.select("zip5", "house", F.col("words").alias("other"), F.col("address").alias("b")), ["zip5", "house", "other"]
    )
    pairs = pairs.where((F.col("words") != F.col("other")) | (F.col("a") < F.col("b")))
    return pairs.select("zip5", F.least("a", "b").alias("address_a"), F.greatest("a", "b").alias("address_b"), "similarity")
