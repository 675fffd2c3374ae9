"""Conversation repair and the trie of beginnings, on turns made up for the tests."""

import random

from civicflow.llm import conversation_repair, prefix_trie
from civicflow.llm.digests import joined_sha256
from pyspark.sql import functions as F

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, key int"


def all_edits(codes):
    """Every edit string of a short conversation, by trying them all."""
    found = []

    def go(at, state, cost, letters, inserted):
        if at == len(codes) and state in (0, 3):
            found.append((cost, letters))
        if inserted < 3:
            go(at, conversation_repair.NEXT_ROLE[state], cost + 5, letters + "I", inserted + 1)
        if at < len(codes):
            for after, more, letter in conversation_repair.moves(state, codes[at]):
                if len(letter) == 1:
                    go(at + 1, after, cost + more, letters + letter, 0)

    go(0, 0, 0, "", 0)
    return min(found)


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(4)
    for _ in range(300):
        codes = bytes(rng.choices(range(16), k=rng.randint(0, 5)))
        assert conversation_repair.cheapest_edits(codes) == all_edits(codes)


def test_repair_of_odd_rows(spark):
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes?"), (1, 5, "assistant", "Yes?"),  # a repeated turn
        (2, None, "assistant", "So."), (2, 1, None, None), (2, 2, "tool", "42."),
        (3, 1, "system", "Be kind."), (3, 2, "user", "cut off"), (3, 2, "user", "cut off"),
        (None, 2**62, "user", "A."), (None, -(2**62), "user", "B."),
        (4, None, "", ""),
    ]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    found = conversation_repair.audits(table)
    assert {tuple(r) for r in found.collect()} == {
        (1, 2, 0, 1, 0, 1, 2, "KKD"), (2, 0, 1, 0, 0, 2, 4, "RDR"),
        (3, 0, 0, 1, 1, 1, 6, "DDD"), (None, None, 0, 0, 0, 1, 1, "KR"), (4, 0, 1, 0, 0, 0, 2, "D"),
    }
    turns = conversation_repair.repaired(table, found)
    assert [tuple(r)[1:] for r in turns.where("conv_id = 2").collect()] == [(1, "user", "So."), (2, "assistant", "42.")]
    digests = joined_sha256(turns, "conv_id", F.col("text"), "\n")
    assert digests.count() == 3
    assert conversation_repair.audits(table.limit(0)).count() == 0


def test_trie_of_odd_rows(spark):
    rows = [
        (1, 1, "user", "a b"), (1, 2, "user", "c"), (2, None, "user", "a b"), (3, 7, "user", "a b"), (3, 8, None, None),
        (None, 1, "user", "a b"), (4, 1, "user", "a b"), (4, 2, "", ""),
    ]
    paths = prefix_trie.turn_paths(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    found = prefix_trie.prefix_nodes(paths).drop("ends_sha256")
    assert {tuple(r) for r in found.collect()} == {
        (1, 0, None, 4, 1, 2, 6), (1, 1, 1, 4, 2, 2, 6), (1, 2, 1, 1, 0, 1, 0), (3, 2, 1, 2, 0, 1, 0),
    }
    alone = spark.createDataFrame([(9, [], [])], "conv_id bigint, path array<binary>, words array<bigint>")
    assert [tuple(r)[:7] for r in prefix_trie.prefix_nodes(alone).collect()] == [(9, 0, None, 1, 0, 1, 0)]
    assert prefix_trie.prefix_nodes(paths.limit(0)).count() == 0


def test_a_shared_beginning_over_many_batches(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ROWS_AT_ONCE", 4)
    rows = [(c, t, "user", "same words" if t < 3 else f"own {c % 40}") for c in range(120) for t in range(4)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    nodes = {(r.conv_id, r.depth): r for r in prefix_trie.prefix_nodes(prefix_trie.turn_paths(table)).collect()}
    assert len(nodes) == 4 + 40
    assert (nodes[0, 3].n_convs, nodes[0, 3].n_children, nodes[0, 3].n_leaves) == (120, 40, 40)
    assert nodes[0, 1].saved_tokens == 3 * 119 * 2 + 40 * 2 * 2
    assert {r.parent_conv_id for r in nodes.values() if r.depth == 4} == {0}
