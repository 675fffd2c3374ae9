"""Packing documents into token sequences of equal length.

A document longer than a sequence is cut into full sequences and a rest. The
rests are packed by shortest-pack-first over the histogram of their lengths:
lengths are placed longest first, each time into the packs that have the
least in them, and packs that hold the same lengths are kept as one pattern
with a count. The work on the histogram depends on the sequence length alone;
the patterns are then joined back to the documents by each piece's rank among
the pieces of its length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.storage import read_documents, stored
from civicflow.llm.tokens import encoder
from civicflow.llm.words import small_batches

PIECES = (
    "doc_id bigint, start bigint, length int, doc_tokens bigint, part int, nth_in_part bigint, ids binary"
)


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that add up to at most `size`, and how many packs
    have each pattern. counts: how many pieces there are of each length."""
    open_packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)  # by tokens in the pack
    full: list[tuple[tuple[int, ...], int]] = []

    def put(pattern: tuple[int, ...], used: int, count: int) -> None:
        if used == size:
            full.append((pattern, count))
        else:
            open_packs[used][pattern] = open_packs[used].get(pattern, 0) + count

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            used = min(open_packs, default=size)
            if used + length > size:
                # nothing open has room: each new pack takes as many as fit
                each = size // length
                if left >= each:
                    put((length,) * each, length * each, left // each)
                if left % each:
                    put((length,) * (left % each), length * (left % each), 1)
                break
            pattern, packs = open_packs[used].popitem()
            if not open_packs[used]:
                del open_packs[used]
            each = min((size - used) // length, max(1, left // packs))
            taken = min(packs, left // each)
            put(pattern + (length,) * each, used + length * each, taken)
            if packs > taken:
                put(pattern, used, packs - taken)
            left -= taken * each
    return full + [x for patterns in open_packs.values() for x in patterns.items()]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, first sequence, offset): pieces of
    that length from the rank on go one each to the sequences from there on."""
    slots: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    placed: dict[int, int] = defaultdict(int)
    sequence = 0
    for pattern, packs in patterns:
        offset = 0
        for length in pattern:
            slots[length].append((placed[length], sequence, offset))
            placed[length] += packs
            offset += length
        sequence += packs
    return {length: np.array(rows, np.int64) for length, rows in slots.items()}


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int, keeps_spaces: bool) -> DataFrame:
    """Pieces of at most `size` token ids, `end_id` after each document, with
    each piece's number among those of its length in the same task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        tokens = encoder(tokenizer, keeps_spaces)
        seen: dict[int, int] = defaultdict(int)
        for batch in small_batches(batches):
            rows = []
            for doc_id, packed in zip(batch["doc_id"].to_pylist(), tokens.encode(batch["text"].to_pylist())):
                ids = np.append(np.frombuffer(packed, tokens.dtype).astype("<u4"), np.uint32(end_id))
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    rows.append((doc_id, start, len(piece), len(ids), part, seen[len(piece)], piece.tobytes()))
                    seen[len(piece)] += 1
            columns = zip(*rows)
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            names = [x.split()[0] for x in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096, keeps_spaces: bool = False
) -> DataFrame:
    """Packs every document's token ids into sequences of `size` tokens.

    docs: needs doc_id and text; other columns are ignored. A null or empty
    text is its end id alone; rows that repeat an id are packed each for
    itself, and a null id stays null; without rows nothing is returned. One
    row per piece: doc_id, start (its document's ids before it), length,
    doc_tokens, sequence_id, offset (its place in the sequence) and ids as
    little-endian unsigned 32-bit integers. A sequence's pieces follow each
    other without gaps from offset 0; what is left at its end is padding."""
    pieces = stored(cut_documents(docs, tokenizer, end_id, size, keeps_spaces), "pieces")
    counts = stored(pieces.groupBy("part", "length").count(), "piece-counts")
    # at most one row for each length up to `size`
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = _slots(pack_histogram(histogram, size))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["first_rank"].to_numpy() + batch["nth_in_part"].to_numpy()
            lengths = batch["length"].to_numpy()
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                rows = slots[int(length)]
                slot = rows[np.searchsorted(rows[:, 0], rank[at], side="right") - 1]
                sequence[at], offset[at] = slot[:, 1] + rank[at] - slot[:, 0], slot[:, 2]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["length"].cast(pa.int64()), batch["doc_tokens"], pa.array(sequence), pa.array(offset), batch["ids"]],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    placed = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    return pieces.join(firsts, ["part", "length"]).mapInArrow(place, placed)


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Packs all documents into sequences of 4096 tokens and returns each
    piece's place with the CRC-32 of its ids."""
    tokenizer = tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = pack_documents(read_documents(spark, tables_dir), tokenizer, end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
