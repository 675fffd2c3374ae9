"""Byte-level BPE encoding and decoding from a file of merge ranks.

A text is split into pre-tokens, and inside each the adjacent pair of lowest
rank, the leftmost among equals, merges until no pair has a rank. The pairs
wait in a queue of buckets, one for each rank, which hold the pairs' positions
in a linked list of tokens. A bitmap in three levels marks the filled buckets,
so the next rank is found by taking the lowest set bit three times, however
long the pre-token is. A position whose pair has changed since it was queued
is skipped when its turn comes. All new pre-tokens of a batch share one list
and one queue: separators keep them from merging into each other.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.storage import read_documents

# The pre-tokens of the vocabularies this module is used with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TEXTS_AT_ONCE = 500
LONGEST_KEPT = 64  # bytes of a pre-token whose ids a worker remembers

_loaded: dict[tuple[str, str], BytePairs] = {}


class RankQueue:
    """Positions waiting by rank, lowest rank first."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.low = [0] * (ranks // 64 + 1)
        self.middle = [0] * (ranks // 4096 + 1)
        self.top = 0

    def put(self, rank: int, positions: list[int]) -> None:
        waiting = self.buckets.get(rank)
        if waiting is not None:
            waiting += positions
            return
        self.buckets[rank] = positions
        self.low[rank >> 6] |= 1 << (rank & 63)
        self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def take(self) -> tuple[int, list[int]]:
        """The lowest rank and its positions from left to right."""
        block = (self.top & -self.top).bit_length() - 1
        middle = self.middle[block]
        word = block << 6 | (middle & -middle).bit_length() - 1
        low = self.low[word]
        rank = word << 6 | (low & -low).bit_length() - 1
        self.low[word] = low & (low - 1)
        if not self.low[word]:
            self.middle[block] = middle & (middle - 1)
            if not self.middle[block]:
                self.top &= self.top - 1
        positions = self.buckets.pop(rank)
        positions.sort()
        return rank, positions


class BytePairs:
    """Encoder and decoder of one vocabulary.

    path: lines of a base64 token and its rank, which is also its id.
    pattern: a regular expression whose matches are the pre-tokens; what lies
    between matches is dropped. cache_words: how many pre-tokens' ids a worker
    remembers; those not met again make room for others."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN, cache_words: int = 1_200_000):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.split = regex.compile(pattern).findall
        self.tokens = dict(zip(ranks.values(), ranks))
        self.separator = max(self.tokens) + 1  # its pairs have no rank
        self.scale = self.separator + 1
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self.pairs: dict[int, int] = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left * self.scale + right] = rank
        keys = self.bytes[:, None] * self.scale + self.bytes
        self.byte_pairs = np.array([self.pairs.get(key, -1) for key in keys.ravel().tolist()])
        self.cache_words = cache_words
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def merged(self, words: list[bytes]) -> list[bytes]:
        """The ids of each pre-token as little-endian unsigned 32-bit integers."""
        data = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
        ends = np.cumsum([0, *(len(word) + 1 for word in words)])
        ranks = self.byte_pairs[data[:-1].astype(int) << 8 | data[1:]]
        ranks[ends[:-1]] = ranks[ends[1:] - 1] = -1
        ids = self.bytes[data]
        ids[ends] = self.separator
        queue = RankQueue(self.separator)
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0) :]
        for group in np.split(order, np.flatnonzero(np.diff(ranks[order])) + 1):
            if len(group):
                queue.put(int(ranks[group[0]]), group.tolist())

        ids, rank_at = ids.tolist(), [*ranks.tolist(), -1]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        scale, rank_of, put, waiting, none = self.scale, self.pairs.get, queue.put, queue.buckets, self.separator
        while queue.top:
            rank, positions = queue.take()
            start = rank * scale
            for left in positions:
                if rank_at[left] != rank:
                    continue  # stale: this pair has changed or is gone
                right = after[left]
                beyond = after[right]
                ids[left], ids[right], rank_at[right] = rank, -1, -1
                after[left], before[beyond] = beyond, left
                previous = before[left]
                new = rank_at[left] = rank_of(start + ids[beyond], none)
                older = rank_at[previous] = rank_of(ids[previous] * scale + rank, none)
                if new != none:
                    if new in waiting:
                        waiting[new].append(left)
                    else:
                        put(new, [left])
                if older != none:
                    if older in waiting:
                        waiting[older].append(previous)
                    else:
                        put(older, [previous])
                if new < rank or older < rank:  # these go first
                    put(rank, positions[positions.index(left) + 1 :])
                    break
        left = np.array(ids)
        left = left[left >= 0]
        cuts = np.flatnonzero(left == self.separator).tolist()
        raw = left.astype("<u4").tobytes()
        return [raw[4 * a + 4 : 4 * b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; none for a null or empty text."""
        split = [self.split(text) if text else [] for text in texts]
        if len(self.known) > self.cache_words // 2:
            self.known, self.earlier = {}, self.known
        known, earlier = self.known, self.earlier
        missing = set().union(*split).difference(known)
        known.update((word, earlier[word]) for word in missing.intersection(earlier))
        new = list(missing.difference(earlier))
        known.update(zip(new, self.merged([word.encode() for word in new])))
        ids = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONGEST_KEPT:
                del known[word]
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _vocabulary(path: str, pattern: str) -> BytePairs:
    """This worker's encoder for a file of ranks."""
    key = (path, pattern)
    if key not in _loaded:
        _loaded[key] = BytePairs(path, pattern)
    return _loaded[key]


def token_ids(text: Column | str, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The ids of a text column, packed as little-endian unsigned 32-bit
    integers; empty for a null or empty text. Every machine needs the file of
    ranks at its path. Letters and digits are those of the installed Unicode
    tables."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks_path, pattern)
        parts = (texts.slice(at, TEXTS_AT_ONCE).to_pylist() for at in range(0, len(texts), TEXTS_AT_ONCE))
        return pa.array([ids for part in parts for ids in vocabulary.encode(part)], pa.binary())

    return encode(text)


def token_bytes(ids: Column | str, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that a column of packed ids stands for (UTF-8, if the ids are
    those of a whole text); null for null, an error for an unknown id."""

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks_path, pattern)
        return pa.array([None if x is None else vocabulary.decode(x) for x in packed.to_pylist()], pa.binary())

    return decode(ids)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes all documents, and returns digests of both."""
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    encoded = read_documents(spark, tables_dir).select("doc_id", token_ids("text", path).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(token_bytes("ids", path), 256).alias("decoded_sha256"),
    )
