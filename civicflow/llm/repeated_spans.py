"""Removing passages that repeat across documents, sentence by sentence.

Every run of several consecutive sentences is hashed and the hashes are
grouped over all documents. Of the runs that occur more than once, the first
stays, and each sentence that any later one covers is removed. Long sentences
are cut at places that their own words choose, so a passage is cut alike
wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.storage import read_documents, stored
from civicflow.llm.words import small_batches, span_hashes, text_bytes, word_spans

STOPS = np.zeros(256, bool)
STOPS[list(b".!?")] = True
LONG_RUN = 28  # words that make a run of fewer sentences
HOT = 10_000  # a span with more than this part of all runs is hot, so there are fewer hot ones than this


def chosen_cuts(words: np.ndarray, sentence: np.ndarray, longest: int) -> np.ndarray:
    """Whether a sentence is cut after each word: in every `longest` words of
    one sentence, after the one with the smallest hash (the last of equal ones)."""
    reach = np.ones(len(words), np.int64)
    for step in (-1, 1):
        least = np.ones(len(words), bool)
        for k in range(1, min(longest, len(words))):
            here, there = (slice(k, None), slice(None, -k)) if step < 0 else (slice(None, -k), slice(k, None))
            smaller = words[here] <= words[there] if step < 0 else words[here] < words[there]
            least[here] &= smaller & (sentence[here] == sentence[there])
            least[:k] &= step > 0
            least[-k:] &= step < 0
            reach += least
    return reach >= longest


def sentences(raw: np.ndarray, offsets: np.ndarray, longest: int) -> tuple[np.ndarray, ...]:
    """Start and end byte and number of words of each sentence, the first
    sentence's number of each text, and whether each is the last part of its
    sentence. A sentence ends at a word that ends in a stop and at a line
    break; one of `longest` words or more is cut into parts of at most that
    many, which count as sentences here."""
    starts, ends, first = word_spans(raw, offsets)
    if not len(starts):
        return starts, ends, starts, first, starts > 0
    lines = np.concatenate([[0], np.cumsum(raw == 10)])
    opens = np.ones(len(starts), bool)
    opens[1:] = STOPS[raw[ends[:-1] - 1]] | (lines[starts[1:]] > lines[ends[:-1]])
    opens[first[:-1][first[:-1] < len(starts)]] = True
    whole = np.append(opens[1:], True)
    opens[1:] |= chosen_cuts(span_hashes(raw, starts, ends), np.cumsum(opens), longest)[:-1]
    heads = np.flatnonzero(opens)
    tails = np.append(heads[1:], len(starts))
    return starts[heads], ends[tails - 1], tails - heads, np.searchsorted(heads, first), whole[tails - 1]


def run_ends(words: np.ndarray, closes: np.ndarray, run: int, least_words: int) -> np.ndarray:
    """For each sentence, the number of the one after the run that begins with
    it, which may lie beyond the text. A run goes on until it has `run` whole
    sentences and `least_words` words, or LONG_RUN words."""
    total, closed = (np.concatenate([[0], np.cumsum(x, dtype=np.int64)]) for x in (words, closes))
    both = np.maximum(np.searchsorted(closed, closed[:-1] + run), np.searchsorted(total, total[:-1] + least_words))
    return np.minimum(both, np.searchsorted(total, total[:-1] + LONG_RUN))


def spans(docs: DataFrame, run: int, least_words: int, longest: int) -> DataFrame:
    """(doc_id, at, span): the hash of the run from sentence number `at` on."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            raw, offsets = text_bytes(batch["text"])
            starts, ends, words, first, closes = sentences(raw, offsets, longest)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            after = run_ends(words, closes, run, least_words)
            at = np.flatnonzero(after <= first[owner + 1])
            ids = batch["doc_id"].to_numpy()[owner[at]]
            hashes = span_hashes(raw, starts[at], ends[after[at] - 1]).view(np.int64)
            places = (at - first[owner[at]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(places), pa.array(hashes)], names=["doc_id", "at", "span"]
            )

    return docs.where("doc_id is not null").mapInArrow(hashed, "doc_id bigint, at int, span bigint")


def joined_by_span(runs: DataFrame, per_span: DataFrame, hot: DataFrame) -> DataFrame:
    """Runs with their span's row. Rows of hot spans come to the runs, so no
    task receives all runs of one; only the other runs are shuffled."""
    few = F.broadcast(hot)  # fewer than HOT
    with_hot = runs.join(F.broadcast(per_span.join(few, "span", "left_semi")), "span")
    return with_hot.unionByName(runs.join(few, "span", "left_anti").join(per_span, "span"))


def without_repeats(docs: DataFrame, run: int = 4, least_words: int = 12, longest: int = 12) -> DataFrame:
    """Removes sentences covered by a repeated run that is not its first.

    docs: needs doc_id and text; other columns are ignored. The first of equal
    runs is the one with the smallest doc_id, then the earliest in its text.
    A run has `run` sentences, or more until it holds `least_words` words, or
    fewer once it holds LONG_RUN words. A sentence of `longest` words or more
    counts as several, so any repeated passage of 2 * longest + LONG_RUN - 1
    words or more is found however it is punctuated; a few words at its ends may stay.
    Returns doc_id, n_sentences, removed (numbers of the removed sentences from
    0, null if none) and text. A null text stays null, a row without doc_id
    keeps its text, and rows that repeat a doc_id count as one document."""
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    runs = stored(spans(docs, run, least_words, longest), "sentence-runs")
    place = F.struct("doc_id", "at")
    # few runs repeat, so only their places are compared
    repeated = stored(runs.groupBy("span").count().where("count > 1"), "repeated-spans")
    hot = stored(repeated.where(F.col("count") * HOT > runs.count()).select("span"), "hot-spans")
    repeated = stored(joined_by_span(runs, repeated.select("span"), hot), "repeated-runs")
    firsts = stored(repeated.groupBy("span").agg(F.min(place).alias("first")), "first-runs")
    later = joined_by_span(repeated, firsts, hot).where(place > F.col("first"))
    covered = later.groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("at"))
    joined = docs.join(covered, "doc_id", "left")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            raw, offsets = text_bytes(batch["text"])
            starts, _, words, first, closes = sentences(raw, offsets, longest)
            after = run_ends(words, closes, run, least_words)
            gone = np.zeros(len(starts) + 1, np.int64)
            for k, at in enumerate(batch["at"]):
                if at.is_valid:
                    begin = first[k] + at.values.to_numpy()
                    begin = begin[begin < first[k + 1]]
                    begin = begin[after[begin] <= first[k + 1]]
                    np.add.at(gone, begin, 1)
                    np.add.at(gone, after[begin], -1)
            gone = np.cumsum(gone)[:-1] > 0
            texts, removed = batch["text"].to_pylist(), [None] * batch.num_rows
            for k in np.unique(np.searchsorted(first, np.flatnonzero(gone), side="right") - 1):
                own = gone[first[k] : first[k + 1]]
                edges = [offsets[k], *starts[first[k] : first[k + 1]][1:], offsets[k + 1]]
                texts[k] = b"".join(raw[a:b] for a, b, out in zip(edges, edges[1:], own) if not out).decode()
                removed[k] = np.flatnonzero(own).tolist()
            columns = [batch["doc_id"], pa.array(np.diff(first)), pa.array(removed, pa.list_(pa.int32())), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_sentences", "removed", "text"])

    return joined.mapInArrow(cleaned, "doc_id bigint, n_sentences bigint, removed array<int>, text string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated passages."""
    return without_repeats(read_documents(spark, tables_dir))
