"""The trie of conversation beginnings, with what sharing them would save.

Conversations are sorted by their turns, so those that begin alike are
neighbours, and the number of turns that neighbours share tells how far. A
beginning belongs to the conversations around it that all share at least its
depth: their first and last one are found by binary search over a table of
minima of power-of-two ranges, each beginning for itself and all at once. Sums
over these members are differences of running totals.

The sorted conversations are worked through in batches, and beginnings that
reach over the end of a batch give partial counts, which Spark adds up. So
neither a beginning shared by most conversations nor a conversation that is
repeated all over meets in one task. Texts are replaced by digests at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.digests import joined_sha256
from civicflow.llm.storage import stored
from civicflow.plans.warehouse import shared_root

DIGEST = np.dtype([("high", "<u8"), ("low", "<u8")])
EMPTY_SHA256 = hashlib.sha256().hexdigest()
ROWS_AT_ONCE = 10_000
WORD = r"[^ \t-\r]+"

NODES = (
    "span binary, parent_span binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends array<bigint>"
)


def turn_paths(rows: DataFrame) -> DataFrame:
    """Each conversation as (conv_id, path, words): its turns' digests in order
    and their numbers of words.

    rows: conv_id, turn, role, text; other columns are ignored. Turns are in
    the order of turn (null first), then role and text; a null role or text is
    empty; rows without conv_id are left out."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(
        F.col("turn").cast("bigint").alias("turn"), role.alias("role"), F.substring(text, 1, 16).alias("opening"),
        key.alias("key"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
    )
    turns = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
    turns = turns.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.col("turns.key").alias("path"), F.col("turns.words").alias("words"))


def minima(values: np.ndarray) -> list[np.ndarray]:
    """Least values of all ranges whose length is a power of two, by start."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def extents(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last conversation that share `depth` turns with each of `at`,
    from minima of what each conversation shares with the one before it."""
    count = len(table[0])
    left, right = at.copy(), at.copy()
    for level in range(len(table) - 1, -1, -1):
        step, least = 1 << level, table[level]
        start = np.minimum(right + 1, len(least) - 1)
        right = np.where((right + step < count) & (least[start] >= depth), right + step, right)
        start = np.maximum(left - step + 1, 0)
        left = np.where((left >= step) & (least[np.minimum(start, len(least) - 1)] >= depth), left - step, left)
    return left, right


def range_least(table: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Least value between each left and right, both included."""
    level = np.log2(right - left + 1).astype(int)
    found = np.empty(len(left), table[0].dtype)
    for k in range(len(table)):
        here = level == k
        found[here] = np.minimum(table[k][left[here]], table[k][right[here] - (1 << k) + 1])
    return found


class Batch:
    """Sorted conversations with their turns end to end."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch["conv_id"].to_numpy()
        path, words = batch["path"], batch["words"]
        self.begin = path.offsets.to_numpy().astype(np.int64) - path.offsets[0].as_py()
        self.turns = np.frombuffer(b"".join(path.flatten().to_pylist()), DIGEST)
        self.words = np.concatenate([[0], np.cumsum(words.flatten().to_numpy())]).astype(np.int64)
        self.sizes = np.diff(self.begin)

    def path(self, i: int) -> np.ndarray:
        return self.turns[self.begin[i] : self.begin[i + 1]]

    def shared_before(self) -> np.ndarray:
        """How many turns each conversation shares with the one before it; -1 for the first."""
        owner = np.repeat(np.arange(len(self.ids)), self.sizes)
        place = np.arange(len(self.turns)) - self.begin[owner]
        earlier = np.maximum(owner - 1, 0)
        other = np.minimum(self.begin[earlier] + place, max(len(self.turns) - 1, 0))
        differs = (place >= self.sizes[earlier]) | (self.turns != self.turns[other])
        shared = self.sizes.copy()
        np.minimum.at(shared, owner[differs], place[differs])
        shared[:1] = -1
        return shared


def shared_turns(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    differs = np.flatnonzero(a[:size] != b[:size])
    return int(differs[0]) if len(differs) else size


def batch_nodes(batch: Batch, before: int, after: int) -> pa.RecordBatch:
    """The beginnings in a batch. `before` and `after`: how many turns its first
    and last conversation share with their neighbours outside; -1 without one."""
    count, sizes, begin = len(batch.ids), batch.sizes, batch.begin
    inside = batch.shared_before()
    table = minima(inside)
    fresh = sizes - inside  # beginnings not seen in this batch before
    first = np.concatenate([[0], np.cumsum(fresh)])
    at = np.repeat(np.arange(count), fresh)
    depth = np.arange(first[-1]) - first[at] + inside[at] + 1
    left, right = extents(table, at, depth)
    members = right - left + 1
    smallest = range_least(minima(batch.ids), left, right)

    known = np.append(inside, after)  # shared with the one before, wherever that is
    known[0] = before
    total = batch.words[begin[1:]] - batch.words[begin[:-1]]
    added = total - (batch.words[begin[:-1] + np.maximum(known[:-1], 0)] - batch.words[begin[:-1]])
    all_words, new_words = (np.concatenate([[0], np.cumsum(x)]) for x in (total, added))
    above = batch.words[begin[at] + np.maximum(depth - 1, 0)] - batch.words[begin[at]]
    own = np.where(known[left] < depth, total[left] - above, added[left])
    saved = all_words[right + 1] - all_words[left] - members * above - (new_words[right + 1] - new_words[left + 1]) - own
    closed = np.concatenate([[0], np.cumsum(known[1:] < sizes)])
    leaves = closed[right + 1] - closed[left]

    # a beginning's parent was met with the first conversation that shares it
    parent_left, _ = extents(table, at, depth - 1)
    parent = first[parent_left] + depth - 2 - inside[parent_left]
    parent[depth == 0] = -1
    children = np.bincount(parent[(depth > 0) & (known[at] < depth)], minlength=len(at))

    opens = (left == 0) & (before >= depth) | (right == count - 1) & (after >= depth)
    names: dict[tuple[int, int], bytes] = {}
    for i in {0, count - 1}:
        running = hashlib.md5()
        names[i, 0] = running.digest()
        for d, turn in enumerate(batch.path(i)[: max(before, after, 0)], 1):
            running.update(turn.tobytes())
            names[i, d] = running.digest()
    spans = np.full(len(at), None, object)
    for k in np.flatnonzero(opens):
        spans[k] = names[0 if left[k] == 0 else count - 1, int(depth[k])]

    has_parent = parent >= 0
    parent_ids = pa.array(smallest[parent], mask=~has_parent | opens[parent])
    parent_spans = np.where(has_parent, spans[parent], None)
    same = (sizes == inside) & (np.append(0, sizes[:-1]) == sizes)  # equal to the one before
    runs = np.append(np.flatnonzero(~same), count)
    run_end = np.repeat(runs[1:], np.diff(runs))
    ends = np.where(sizes[left] == depth, run_end[left] - left, 0)  # shorter ones come first
    offsets = np.concatenate([[0], np.cumsum(ends)])
    listed = np.arange(offsets[-1]) - np.repeat(offsets[:-1], ends) + np.repeat(left, ends)
    columns = [
        pa.array(spans, pa.binary()), pa.array(parent_spans, pa.binary()), pa.array(smallest), pa.array(depth), parent_ids,
        pa.array(members), pa.array(children), pa.array(leaves), pa.array(saved),
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(batch.ids[listed])),
    ]
    return pa.RecordBatch.from_arrays(columns, names=[column.split()[0] for column in NODES.split(", ")])


def _partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last path of a partition, if it has rows."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first, last = first or batch["path"].slice(0, 1), batch["path"].slice(batch.num_rows - 1, 1)
    if first is not None:
        part = pa.array([TaskContext.get().partitionId()], pa.int32())
        yield pa.RecordBatch.from_arrays([part, first, last], names=["part", "first", "last"])


def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    def turns(path):
        return np.frombuffer(b"".join(path), DIGEST)

    return pa.array([None if y is None else shared_turns(turns(x), turns(y)) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int64())


def _all_nodes(paths: DataFrame) -> DataFrame:
    """The nodes of all batches; those with a span are parts of larger ones."""
    shared_root(paths.sparkSession)  # checkpoints need a folder
    order = ["path", "conv_id"]
    laid_out = paths.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    edges = laid_out.select("path").mapInArrow(_partition_edges, "part int, first array<binary>, last array<binary>")
    edges = edges.withColumn("earlier", F.lag("last").over(Window.orderBy("part")))
    joints = edges.select("part", F.arrow_udf(_shared, "bigint")("first", "earlier").alias("shared")).orderBy("part").collect()
    before = {row.part: -1 if row.shared is None else row.shared for row in joints}
    after = {a.part: b.shared for a, b in zip(joints, joints[1:])}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), None
        shared = before.get(part, -1)
        for rows in batches:
            for at in range(0, rows.num_rows, ROWS_AT_ONCE):
                batch = Batch(rows.slice(at, ROWS_AT_ONCE))
                if held is not None:
                    joint = shared_turns(held.path(len(held.ids) - 1), batch.path(0))
                    yield batch_nodes(held, shared, joint)
                    shared = joint
                held = batch
        if held is not None:
            yield batch_nodes(held, shared, after.get(part, -1))

    return laid_out.mapInArrow(work, NODES)


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one
    included.

    paths: as from `turn_paths`, one row per conversation; an empty path is a
    conversation without turns. Returns conv_id (the smallest that begins so),
    depth (turns), parent_conv_id (null for the empty beginning), n_convs,
    n_children, n_leaves (beginnings below it, or itself, that none continues),
    saved_tokens (words that need no second computation if all beginnings below
    it are computed once) and ends_sha256, a digest of the ids, in order and
    joined by commas, of the conversations that end there. No conversations
    give no rows."""
    found = stored(_all_nodes(paths), "trie-nodes")
    parts = found.where("span is not null")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    opened = parts.groupBy("span").agg(
        F.min("parent_span").alias("parent_span"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in sums),
    )
    ends = parts.select("span", F.explode("ends").alias("id")).repartition("span").sortWithinPartitions("span", "id")
    opened = opened.join(joined_sha256(ends, "span", F.col("id").cast("string"), ","), "span", "left")
    opened = stored(opened.withColumn("ends_sha256", F.coalesce("sha256", F.lit(EMPTY_SHA256))).drop("sha256"), "trie-joints")
    listed = F.concat_ws(",", F.col("ends").cast("array<string>"))
    whole = found.where("span is null").withColumn("ends_sha256", F.sha2(listed, 256)).drop("ends")
    nodes = whole.unionByName(opened.withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    parents = opened.select(F.col("span").alias("parent_span"), F.col("conv_id").alias("opened_parent"))
    return nodes.join(parents, "parent_span", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "opened_parent").alias("parent_conv_id"), *sums, "ends_sha256"
    )
