"""Repairs the order of roles in conversations at the least cost.

A sound conversation may open with a system turn, and then user and assistant
turns alternate, the user first and the assistant last. Rows can be kept,
given the other role, or deleted, and empty turns can be inserted; the
cheapest edits win, and of those the ones whose letters come first.

Every row is reduced to one byte, its role and its fault, so a conversation
of any length meets in one task as no more bytes than its list of edits has
letters. The edits are found by divide and conquer: costs for the four states
that a conversation can be in are carried forward to the middle row and
backward from the end, the state where they meet is settled, and both halves
are solved alone. Only four costs are held at a time, never a table of all
rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = {"s": 1, "u": 2, "a": 3}  # by first letter; 0 for any other role
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
STEP = {(0, 1): 1, (0, 2): 2, (1, 2): 2, (3, 2): 2, (2, 3): 3}  # (state, role) to the state after it
NEXT_ROLE = {0: 2, 1: 2, 2: 3, 3: 2}  # the one role that can be inserted or assigned
INSERT_COST, DELETE_COST, REROLE_COST, TRUNCATED_COST = 5, 2, 1, 5
NEVER = 1 << 60
CLOSING = (0, 2 * INSERT_COST, INSERT_COST, 0)  # of turns still missing at the end
LEGAL = {(1, 2), (2, 3), (3, 2)}
WHITE_SPACE = " \t\n\x0b\x0c\r"


@lru_cache(None)
def moves(state: int, code: int) -> list[tuple[int, int, str]]:
    """(next state, cost, letters) of each way to pass a row, with up to two
    turns inserted before it."""
    fault, role = divmod(code, 4)
    found, inserted = [], 0
    for count in range(3):
        ways = [(state, DELETE_COST, "D")]
        if fault in (SOUND, TRUNCATED):
            extra = TRUNCATED_COST * (fault == TRUNCATED)
            ways.append((NEXT_ROLE[state], REROLE_COST + extra, "R"))
            if (state, role) in STEP:
                ways.append((STEP[state, role], extra, "K"))
        found += [(after, inserted + cost, "I" * count + letter) for after, cost, letter in ways]
        state, inserted = NEXT_ROLE[state], inserted + INSERT_COST
    return found


@lru_cache(100_000)
def forward(costs: tuple, order: tuple, code: int) -> tuple[tuple, tuple, int]:
    """Costs of the four states after one more row, the alphabetical order of
    the cheapest edits that lead to each, and what all costs have in common.
    Edits that end with a row are never the beginning of one another, so their
    order is settled by the state they come from or else by their last letters."""
    best = [(NEVER, 4, "")] * 4
    for state in range(4):
        if costs[state] < NEVER:
            for after, cost, letters in moves(state, code):
                best[after] = min(best[after], (costs[state] + cost, order[state], letters))
    least = min(best)[0]
    ranked = sorted(range(4), key=lambda state: best[state][1:])
    return (
        tuple(min(cost - least, NEVER) if cost < NEVER else NEVER for cost, _, _ in best),
        tuple(ranked.index(state) for state in range(4)),
        least,
    )


@lru_cache(100_000)
def backward(costs: tuple, code: int) -> tuple:
    """Costs from the four states to the end, with one more row before it, less
    what they have in common."""
    found = [min(min(cost + costs[after], NEVER) for after, cost, _ in moves(state, code)) for state in range(4)]
    return tuple(cost - min(found) if cost < NEVER else NEVER for cost in found)


def _forward_from(state: int, codes: bytes) -> tuple[tuple, tuple, int]:
    costs, order, total = tuple(0 if s == state else NEVER for s in range(4)), (0, 1, 2, 3), 0
    for code in codes:
        costs, order, least = forward(costs, order, code)
        total += least
    return costs, order, total


def _edits_between(codes: bytes, start: int, end: int) -> str:
    """The letters of the cheapest edits that lead from one state to another."""
    if len(codes) == 1:
        return min((cost, letters) for after, cost, letters in moves(start, codes[0]) if after == end)[1]
    middle = len(codes) // 2
    costs, order, _ = _forward_from(start, codes[:middle])
    rest = tuple(0 if s == end else NEVER for s in range(4))
    for code in reversed(codes[middle:]):
        rest = backward(rest, code)
    crossing = min(range(4), key=lambda s: (costs[s] + rest[s], order[s]))
    return _edits_between(codes[:middle], start, crossing) + _edits_between(codes[middle:], crossing, end)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the edits that repair a conversation of row codes."""
    if not codes:
        return 0, ""
    costs, order, total = _forward_from(0, codes)
    end = min(range(4), key=lambda s: (costs[s] + CLOSING[s], order[s]))
    return total + costs[end] + CLOSING[end], _edits_between(codes, 0, end) + "I" * (CLOSING[end] // INSERT_COST)


def judge_codes(codes: bytes) -> tuple[int, int, int, int, int, str]:
    """Blank, duplicate, truncated and misplaced rows, cost and edits."""
    faults = np.bincount(np.frombuffer(codes, np.uint8) >> 2, minlength=4)
    pairs = zip(codes, codes[1:])
    illegal = sum((a & 3, b & 3) not in LEGAL for a, b in pairs)
    return *(int(faults[f]) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(codes)


_judged_short = lru_cache(200_000)(judge_codes)


def _filled(rows: DataFrame) -> DataFrame:
    """Conversation rows without null texts or roles, and what orders them."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = rows.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role.alias("role"), text.alias("text"))
    key = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    return rows.select("*", F.substring("text", 1, 16).alias("opening"), key.alias("key"))


ORDER = ["conv_id", "turn", "role", "opening", "key"]  # nulls first


def _code(first: Column) -> Column:
    role = F.coalesce(*(F.when(F.substring("role", 1, 1) == letter, n) for letter, n in ROLES.items()), F.lit(0))
    fault = F.when(F.col("last") == "", BLANK).when(~first, DUPLICATE).when(F.col("last").isin(".", "!", "?"), SOUND)
    return (role + 4 * fault.otherwise(TRUNCATED)).cast("int")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows as blocks: a conversation's codes, and its turns' range and number."""
    place = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids = batch["conv_id"].fill_null(0).to_numpy(zero_copy_only=False)
        unknown = batch["conv_id"].is_null().to_numpy(zero_copy_only=False)
        new = np.flatnonzero((ids[1:] != ids[:-1]) | (unknown[1:] != unknown[:-1])) + 1
        codes, repeats, copies = (batch[c].to_numpy().astype(t) for c, t in (("code", "u1"), ("repeat", "u1"), ("copies", "i8")))
        blocks = []
        for start, end in zip([0, *new.tolist()], [*new.tolist(), len(ids)]):
            if start == end:
                continue
            row = np.stack([codes[start:end], repeats[start:end]], 1).ravel()
            count = np.stack([np.ones(end - start, "i8"), copies[start:end] - 1], 1).ravel()
            turns = batch["turn"].slice(start, end - start).drop_null().to_numpy()
            low, high = (int(turns[0]), int(turns[-1])) if len(turns) else (None, None)
            number = int((turns[1:] != turns[:-1]).sum()) + 1 if len(turns) else 0
            blocks.append((batch["conv_id"][start].as_py(), place, np.repeat(row, count).tobytes(), low, high, number))
            place += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*blocks), BLOCK_TYPES)] if blocks
            else [pa.array([], kind) for kind in BLOCK_TYPES],
            names=["conv_id", "place", "codes", "low", "high", "turns"],
        )


BLOCK_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
AUDIT = "low bigint, high bigint, turns bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _judged(conversations: pa.Array) -> pa.Array:
    """Joins a conversation's blocks and judges it."""
    found = []
    for blocks in conversations.to_pylist():
        codes = b"".join(block["codes"] for block in blocks)
        timed = [block for block in blocks if block["turns"]]
        shared = sum(a["high"] == b["low"] for a, b in zip(timed, timed[1:]))
        ends = (timed[0]["low"], timed[-1]["high"]) if timed else (None, None)
        judge = _judged_short if len(codes) <= 16 else judge_codes
        found.append((*ends, sum(block["turns"] for block in timed) - shared, *judge(codes)))
    names = [column.split()[0] for column in AUDIT.split(", ")]
    columns = zip(*found) if found else [[]] * len(names)
    kinds = [pa.int64()] * 8 + [pa.string()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def audits(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how to repair it.

    rows: conv_id, turn, role, text; other columns are ignored. Rows count in
    the order of turn (null first), then role and text; a null role or text is
    one space, and rows without conv_id are one conversation. Returns one row
    per conversation: gaps (missing turn numbers; null if beyond 64 bits),
    rows that are blank, duplicate or truncated (the first that applies),
    illegal (neighbours whose roles may not follow each other), cost, and
    audit: a letter for each edit in order, K keep, R change the role, D
    delete, I insert. No rows give no rows."""
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1).alias("last")
    alike = _filled(rows).select(*ORDER, last).groupBy(*ORDER, "last").agg(F.count("*").alias("copies"))
    opener = alike.groupBy("conv_id", "key").agg(F.min(F.struct("turn")).alias("opener"))
    opener = opener.select(*(F.col(c).alias(f"{c}_") for c in ("conv_id", "key")), F.col("opener.turn").alias("turn_"))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in ("conv_id", "turn", "key")]
    flagged = alike.join(opener, same[0] & same[1] & same[2], "left").withColumn("first", F.col("key_").isNotNull())
    coded = flagged.select(*ORDER, _code(F.col("first")).alias("code"), _code(F.lit(False)).alias("repeat"), "copies")
    blocks = coded.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).select("conv_id", "turn", "code", "repeat", "copies")
    blocks = blocks.mapInArrow(_packed, "conv_id bigint, place bigint, codes binary, low bigint, high bigint, turns bigint")
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "codes", "low", "high", "turns"))).alias("blocks"))
    found = whole.select("conv_id", F.arrow_udf(_judged, AUDIT)("blocks").alias("x")).select("conv_id", "x.*")
    span = F.try_subtract(F.try_add(F.try_subtract("high", "low"), F.lit(1)), F.col("turns"))
    gaps = F.when(F.col("turns") == 0, F.lit(0)).otherwise(span).cast("bigint")
    return found.select("conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies each conversation's audit, which comes before its rows."""
    names, kinds = ["conv_id", "position", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string()]
    roles = {2: "user", 3: "assistant"}
    conversation = audit = None
    at = state = position = 0
    for batch in batches:
        out: list[tuple] = []

        def insert() -> None:
            nonlocal at, state, position
            while audit[at : at + 1] == "I":
                state, at, position = NEXT_ROLE[state], at + 1, position + 1
                out.append((conversation, position, roles[state], ""))

        for conv_id, given, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if given is not None:
                conversation, audit, at, state, position = conv_id, given, 0, 0, 0
                insert()
                continue
            letter, at = audit[at], at + 1
            if letter != "D":
                state = NEXT_ROLE[state] if letter == "R" else STEP[state, ROLES[role[0]]]
                position += 1
                out.append((conv_id, position, roles[state] if letter == "R" else role, text))
            insert()
        columns = zip(*out) if out else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def repaired(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The conversations after the edits that `audits` found for the same rows:
    conv_id, position (from 1), role, text. A conversation's rows lie together
    in order in one partition, and are streamed, not held."""
    texts = _filled(rows).select(*ORDER, "text", F.lit(None).cast("string").alias("audit"))
    heads = found.select("conv_id", *(F.lit(None).cast(texts.schema[c].dataType).alias(c) for c in (*ORDER[1:], "text")), "audit")
    order = ["conv_id", F.col("audit").isNull(), *ORDER[1:]]
    together = texts.unionByName(heads).repartition("conv_id").sortWithinPartitions(*order)
    return together.select("conv_id", "audit", "role", "text").mapInArrow(_edited, "conv_id bigint, position bigint, role string, text string")
