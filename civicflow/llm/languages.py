"""Which languages a document is written in, and in what shares.

Each language is a distribution over hashed byte trigrams, counted from
labelled documents. A document is a mixture of them: expectation-maximisation
finds the shares under which its trigrams are likeliest. Languages are added
while they raise the likelihood by more than a penalty, so one stray name or
quotation does not make a text multilingual.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.storage import read_documents
from civicflow.llm.words import small_batches, text_bytes

BUCKETS = 1 << 14
UNKNOWN = "und"

# Letters' bytes in lower case, all else a space: words and their edges remain.
FOLDED = np.full(256, 32, np.uint8)
FOLDED[128:] = np.arange(128, 256)
for _letter in range(26):
    FOLDED[[65 + _letter, 97 + _letter]] = 97 + _letter


def spaced(texts: pa.Array) -> pa.Array:
    """The texts with a space at both ends, so that every letter is the middle
    of a trigram, even in a text of one letter."""
    return pa.compute.binary_join_element_wise("", texts, "", " ")


def trigrams(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every trigram with a letter in the middle."""
    folded = FOLDED[raw].astype(np.uint32)
    codes = folded[:-2] << np.uint32(16) | folded[1:-1] << np.uint32(8) | folded[2:]
    inside = folded[1:-1] != 32
    edges = offsets[1:-1]
    for edge in (edges - 1, edges - 2):  # trigrams that reach into the next text
        inside[edge[(edge >= 0) & (edge < len(inside))]] = False
    at = np.flatnonzero(inside)
    buckets = (codes[at] * np.uint32(2654435761)) >> np.uint32(32 - 14)
    return buckets.astype(np.int64), np.searchsorted(offsets, at, side="right") - 1


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of labelled documents, and each one's smoothed chances of
    the trigram buckets. Rows without text or lang are passed over.

    Tasks add up their own counts; what reaches the driver is one number per
    language and bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            raw, offsets = text_bytes(spaced(batch["text"]))
            if len(raw) < 3:
                continue
            buckets, owner = trigrams(raw, offsets)
            names, codes = np.unique(np.array(batch["lang"].to_pylist(), object).astype(str), return_inverse=True)
            counts = np.bincount(codes[owner] * BUCKETS + buckets, minlength=len(names) * BUCKETS)
            for name, row in zip(names.tolist(), counts.reshape(-1, BUCKETS)):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(row[at])], names=["lang", "bucket", "n"]
            )

    counted = docs.where("text is not null and lang is not null").select("text", "lang")
    rows = (
        counted.mapInArrow(count, "lang string, bucket bigint, n bigint")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    names = sorted(rows["lang"].unique())
    table = np.full((len(names), BUCKETS), 0.5)
    table[np.searchsorted(names, rows["lang"]) if names else [], rows["bucket"].astype(int)] += rows["n"]
    return names, table / table.sum(1, keepdims=True)


def mixture(chances: np.ndarray, counts: np.ndarray, begin: np.ndarray, allowed: np.ndarray, rounds: int = 12):
    """Shares of the allowed languages in each text and the log-likelihood.

    chances: a row per (text, bucket) pair with each language's chance;
    counts: how often the pair occurs; begin: each text's first pair;
    allowed: texts by languages."""
    owner = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    total = np.add.reduceat(counts, begin[:-1])
    shares = allowed / allowed.sum(1, keepdims=True)
    for last in [False] * (rounds if (allowed.sum(1) > 1).any() else 0) + [True]:
        joint = chances * shares[owner]
        sums = joint.sum(1)
        if last:
            return shares, np.add.reduceat(counts * np.log(sums), begin[:-1])
        shares = np.add.reduceat(joint * (counts / sums)[:, None], begin[:-1]) / total[:, None]


def language_sets(chances: np.ndarray, counts: np.ndarray, begin: np.ndarray, penalty: float, most: int) -> np.ndarray:
    """Each text's language shares, zero outside the set chosen for it."""
    languages = chances.shape[1]
    everything, ceiling = mixture(chances, counts, begin, np.ones((len(begin) - 1, languages)))
    alone = np.add.reduceat(np.log(chances) * counts[:, None], begin[:-1])
    best, found = np.eye(languages)[alone.argmax(1)], alone.max(1)
    needed = penalty * np.log(np.add.reduceat(counts, begin[:-1]) + 1)
    # no set is likelier than all languages together, which settles most texts
    open_texts = np.flatnonzero(ceiling - needed > found)
    if not len(open_texts):
        return best
    sizes = np.diff(begin)[open_texts]
    begin_open = np.concatenate([[0], np.cumsum(sizes)])
    rows = np.arange(begin_open[-1]) + np.repeat(begin[open_texts] - begin_open[:-1], sizes)
    order = np.argsort(-everything[open_texts], 1, kind="stable")
    for size in range(2, min(most, languages) + 1):
        allowed = np.zeros((len(open_texts), languages))
        np.put_along_axis(allowed, order[:, :size], 1.0, 1)
        shares, likelihood = mixture(chances[rows], counts[rows], begin_open, allowed)
        value = likelihood - needed[open_texts] * (size - 1)
        better = value > found[open_texts]
        best[open_texts[better]], found[open_texts[better]] = shares[better], value[better]
    return best


def language_of(text: str, names: list[str], table: np.ndarray, penalty: float = 3.0, most: int = 3) -> Column:
    """A column (languages, lang_pred, score) for a text column: a map from
    language to share, the language with the largest share, and that share. A
    text that is null, has no letter, or meets an empty table is `und` with
    score 0."""
    weights = np.ascontiguousarray(table.T)

    @F.arrow_udf("languages map<string,double>, lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found: list[dict[str, float]] = [{} for _ in range(len(texts))]
        for cut in range(0, len(texts) if names else 0, 250):
            raw, offsets = text_bytes(spaced(texts.slice(cut, 250)))
            if len(raw) < 3:
                continue
            buckets, owner = trigrams(raw, offsets)
            pairs, counts = np.unique(owner * BUCKETS + buckets, return_counts=True)
            owners, begin = np.unique(pairs // BUCKETS, return_index=True)
            if len(owners):
                chances = weights[pairs % BUCKETS]
                shares = language_sets(chances, counts.astype(float), np.append(begin, len(pairs)), penalty, most)
                for text, row in zip(owners, shares):
                    found[cut + text] = {names[k]: float(row[k]) for k in np.flatnonzero(row > 0)}
        top = [max(x, key=x.get) if x else UNKNOWN for x in found]
        columns = [
            pa.array([list(x.items()) for x in found], pa.map_(pa.string(), pa.float64())),
            pa.array(top, pa.string()),
            pa.array([min(x.get(t, 0.0), 1.0) for x, t in zip(found, top)], pa.float64()),
        ]
        return pa.StructArray.from_arrays(columns, names=["languages", "lang_pred", "score"])

    return predict(F.when(F.col(text).rlike(r"\p{L}"), F.col(text)))


def held_out() -> Column:
    """A fixed quarter of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learns from the documents that are not held out and identifies all."""
    docs = read_documents(spark, tables_dir)
    found = docs.select("doc_id", language_of("text", *learn(docs.where(~held_out()))).alias("found"))
    return found.select("doc_id", held_out().alias("held_out"), "found.lang_pred", "found.score", "found.languages")


def with_known_language(docs: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """The rows whose text is in some language of the table, all columns kept."""
    found = docs.withColumn("__language", language_of("text", names, table)["lang_pred"])
    return found.where(F.col("__language") != UNKNOWN).select(*docs.columns)
