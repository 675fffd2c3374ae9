"""Byte-pair encoding against the plain rule, a public encoder and a round trip."""

import base64
import hashlib
import os
import random
import struct

import pytest

from civicflow.llm.byte_pairs import SPLIT_PATTERN, BytePairs, RankQueue, token_bytes, token_ids

TEXTS = [
    None, "", " ", "a", "Don't   stop\n\n 12 34!?", "aaaaaaaaaaaaa", "x" * 5000, "ab" * 3000, "日本語のテキスト" * 200,
    "\x00\x01 \x85\xa0 z", "<|endoftext|>", "👩‍👩‍👧 café é", "Don't   stop\n\n 12 34!?",
]


def plainly_merged(word, ranks):
    """Merges the leftmost pair of lowest rank until none is left."""
    parts = [bytes([b]) for b in word]
    while True:
        found = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not found:
            return [ranks[part] for part in parts]
        _, i = min(found)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def test_queue_gives_lowest_rank_first():
    queue, rng = RankQueue(300_000), random.Random(1)
    ranks = [rng.randrange(300_000) for _ in range(500)]
    for position, rank in enumerate(ranks):
        queue.put(rank, [position])
    taken = []
    while queue.top:
        rank, positions = queue.take()
        taken += [(rank, p) for p in positions]
    assert taken == sorted((rank, p) for p, rank in enumerate(ranks))


def test_merges_of_any_ranks_follow_the_plain_rule(tmp_path):
    # ranks in no learned order, so that a merge can make a pair of lower rank
    rng = random.Random(2)
    for trial in range(30):
        tokens = {bytes([b]) for b in range(256)}
        while len(tokens) < 400:
            tokens.add(bytes(rng.choices(b"abc", k=rng.randint(2, 6))))
        order = sorted(tokens)
        rng.shuffle(order)
        ranks = {token: rank for rank, token in enumerate(order)}
        path = tmp_path / f"{trial}.ranks"
        path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % r for t, r in ranks.items()))
        words = [bytes(rng.choices(b"abc", k=rng.randint(1, 40))) for _ in range(50)]
        merged = BytePairs(str(path)).merged(words)
        assert [list(struct.unpack(f"<{len(m) // 4}I", m)) for m in merged] == [plainly_merged(w, ranks) for w in words]


def test_columns_match_a_public_encoder(spark):
    tiktoken = pytest.importorskip("tiktoken")
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    path = f"{folder}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoder = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").repartition(3)
    rows = table.select("doc_id", token_ids("text", path).alias("ids")).select("*", token_bytes("ids", path).alias("back")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        want = encoder.encode_ordinary(text)
        assert hashlib.sha256(row.ids).digest() == hashlib.sha256(struct.pack(f"<{len(want)}I", *want)).digest()
        assert row.back == text.encode()
    assert table.limit(0).select(token_ids("text", path)).count() == 0
