"""Document fingerprints from closed syncmers.

A run of 24 bytes is an anchor if, of the 8-byte strings inside it, the first
or the last has the smallest hash. Whether a run is an anchor depends on
nothing outside it, so an edit leaves all anchors elsewhere in place. The
fingerprint keeps, in text order, every anchor with a small hash, so it grows
with its text and two long texts can be matched by a single passage. Two
fingerprints are matched by the anchors they share in the same order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.storage import id_bounds, range_number, read_documents, shuffle_partitions
from civicflow.llm.words import mix, small_batches, span_hashes, text_bytes

INNER, INNERS = 8, 17  # bytes of an inner string, and how many an anchor holds
RUN = INNER + INNERS - 1
SMALL = np.uint32(2**29)  # anchors with a hash up to this one are kept: one in eight
LEAST = 48  # anchors that are kept anyway, those with the smallest hashes
FIRST_ID = np.iinfo(np.int64).min


def anchors(texts: pa.Array) -> list[np.ndarray]:
    """The fingerprint of each text: 32-bit anchor hashes in text order, each
    once. A text shorter than an anchor has one, its own hash; an empty or
    null text has none."""
    raw, offsets = text_bytes(texts)
    size = len(raw)
    whole = np.zeros(size // 8 * 8 + 40, np.uint8)
    whole[:size] = raw
    eights = np.empty(len(whole) - 8, np.uint64)
    for shift in range(8):
        part = eights[shift::8]
        part[:] = np.frombuffer(whole, "<u8", len(part), shift)
    inner = ((eights ^ (eights >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)
    least = inner
    for shift in (1, 2, 4, 8, 1):
        least = np.minimum(least[:-shift], least[shift:])
    at = np.flatnonzero((least == inner[: len(least)]) | (least == inner[INNERS - 1 :][: len(least)]))
    owner = np.searchsorted(offsets, at, side="right") - 1
    inside = (owner < len(texts)) & (at + RUN <= offsets[np.minimum(owner + 1, len(texts))])
    at = at[inside]
    hashes = mix(mix(mix(eights[at]) + eights[at + 8]) + eights[at + 16]).astype(np.uint32)
    begin = np.searchsorted(at, offsets)
    short = np.diff(offsets) < RUN
    own = np.zeros(len(texts), np.uint32)
    own[short] = span_hashes(raw, offsets[:-1][short], offsets[1:][short]).astype(np.uint32) if size else 0
    found = []
    for k, (a, b) in enumerate(zip(begin, begin[1:])):
        if offsets[k] == offsets[k + 1]:
            found.append(hashes[:0])
        elif a == b:
            found.append(own[k : k + 1])
        else:
            values, first = np.unique(hashes[a:b], return_index=True)
            kept = max(LEAST, np.searchsorted(values, SMALL, side="right"))
            order = np.argsort(first[:kept])
            found.append(values[:kept][order])
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of anchors that two fingerprints have in common in the same order,
    from 0 to 1. Only hashes up to which both keep every anchor are compared."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    limit = min(max(x.max(), SMALL) if len(x) >= LEAST else np.uint32(0xFFFFFFFF) for x in (a, b))
    a, b = a[a <= limit], b[b <= limit]
    place = dict(zip(b.tolist(), range(len(b))))
    rising: list[int] = []
    for at in (place[x] for x in a.tolist() if x in place):
        k = bisect_left(rising, at)
        rising[k : k + 1] = [at]
    return 2 * len(rising) / (len(a) + len(b))


def with_next(docs: DataFrame) -> DataFrame:
    """Rows dealt out in ascending doc_id order, one range to a task.
    Each range ends with the row that follows it (`guard`), which
    after the last range is the very first row."""
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(FIRST_ID)).alias("doc_id"), "text")
    bounds = id_bounds(docs, shuffle_partitions(docs.sparkSession))
    lowest = docs.agg(F.min("doc_id")).first()[0]
    part = range_number(bounds)
    opens = F.when(F.col("doc_id").isin(bounds) & (part > 0), part - 1)
    wraps = F.when(F.col("doc_id") == F.lit(lowest), F.lit(len(bounds)))
    places = F.array(
        F.struct(part.alias("part"), F.lit(False).alias("guard")),
        F.struct(opens.alias("part"), F.lit(True).alias("guard")),
        F.struct(wraps.alias("part"), F.lit(True).alias("guard")),
    )
    dealt = docs.select("doc_id", "text", F.inline(F.filter(places, lambda p: p["part"].isNotNull())))
    return dealt.repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions("guard", "doc_id", "text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints every text and an edited copy, to show how far an edit
    moves a fingerprint.

    docs: needs doc_id and text; other columns are ignored. The edited copy has
    the last floor(n_chars / 2) characters replaced by the first as many (or
    all) of the next document by doc_id, which for the last is the first. Rows
    that repeat an id follow each other by text; a null id comes first; a null
    text counts as empty. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (eight hexadecimal digits per anchor), near_edited and
    near_next (likeness to the edited copy and to the next document)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, guards = [], [], []
        for batch in small_batches(batches):
            ids += batch["doc_id"].to_pylist()
            texts += [x or "" for x in batch["text"].to_pylist()]
            guards += batch["guard"].to_pylist()
            done = guards.index(True) if True in guards else len(ids) - 1
            if done > 0:
                yield compared(ids[:done], texts[: done + 1])
            ids, texts, guards = ids[done:], texts[done:], guards[done:]

    def compared(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:])]
        own, new = anchors(pa.array(texts, pa.large_string())), anchors(pa.array(edited, pa.large_string()))
        columns = {
            "doc_id": pa.array([None if i == FIRST_ID else i for i in ids], pa.int64()),
            "n_chars": pa.array([len(x) for x in texts[:-1]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
            "fingerprint": pa.array([x.astype(">u4").tobytes().hex() for x in own[:-1]]),
            "edited_fingerprint": pa.array([x.astype(">u4").tobytes().hex() for x in new]),
            "near_edited": pa.array(map(likeness, own, new), pa.float64()),
            "near_next": pa.array(map(likeness, own, own[1:]), pa.float64()),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = (
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    return with_next(docs).mapInArrow(rows, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints all documents."""
    return fingerprint_documents(read_documents(spark, tables_dir))
