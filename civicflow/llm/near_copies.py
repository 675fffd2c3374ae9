"""Groups of near-identical documents, found with SetSketch registers.

A document is the set of its lower-cased word shingles. Each register holds
the smallest of the set's exponentially distributed hashes on a logarithmic
scale, so registers of two sets agree about as often as the sets overlap, and
the registers of a union are the larger of each pair. Documents that agree in
a whole band of registers become candidates; the joint likelihood of their
registers sorts out most of the unlike ones, and the full sets decide.

No group emits all of its pairs. Equal sets count as one from the start. In
each band, members are first compared with one lead, which joins most of a
group of copies. Bands whose members are still in different components are
then settled inside a task, which holds their full sets and returns only the
links that join components, so a large group of loosely similar documents
gives no more rows than it has members.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.graph import components
from civicflow.llm.storage import read_documents, shuffle_partitions, stored
from civicflow.llm.words import shingle_sets, small_batches

REGISTERS = 288
BAND_SIZE = 6  # registers in a band, or fewer where too many bands would be needed
MISSED = 1 / 2_000_000  # chance that a pair just similar enough shares no band
LOG_BASE = math.log(1.1)
BLOCK = 1024  # members of one band compared with each other in one group

_RNG = np.random.default_rng(7)
FACTORS = _RNG.integers(1, 2**32, REGISTERS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
MASKS = _RNG.integers(1, 2**32, REGISTERS, dtype=np.uint64).astype(np.uint32)


def registers(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One row of registers for each set; zeros for an empty set."""
    values = np.zeros((len(begin) - 1, REGISTERS), np.uint8)
    filled = np.diff(begin) > 0
    if filled.any():
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for k in range(REGISTERS):
            least = np.minimum.reduceat((short ^ MASKS[k]) * FACTORS[k], begin[:-1][filled])
            exponential = -np.log1p(-(least + 0.5) / 2**32)
            # 0 is for empty sets; the scale is cut off where one hash in 60 lies
            values[filled, k] = np.clip(np.floor(16 - np.log(exponential) / LOG_BASE), 1, 255)
    return values


def band_plan(percent: int) -> tuple[int, int]:
    """Number of bands and registers in each, so that pairs with a similarity
    of `percent` / 100 are missed no more often than MISSED."""
    for size in range(BAND_SIZE, 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log1p(-((min(percent, 99) / 100) ** size)))
        if bands * size <= REGISTERS:
            return bands, size
    raise ValueError(f"{REGISTERS} registers can't find pairs that are {percent} % alike")


def likely_similar(a: np.ndarray, b: np.ndarray, size_a, size_b, cut: float) -> np.ndarray:
    """Whether the maximum-likelihood Jaccard similarity of each pair of
    register rows is at least `cut`, which is when the likelihood still rises
    there. Sizes are the sets' exact sizes."""
    above, below = (a > b).sum(-1), (a < b).sum(-1)
    equal = REGISTERS - above - below
    u = size_a / (size_a + size_b)
    v = 1 - u
    step = 1 - math.exp(-LOG_BASE)

    def chance(x):  # that one side's register is the larger, and its slope
        rest = 1 - np.maximum(x, 1e-9) * step
        return -np.log(rest) / LOG_BASE, step / LOG_BASE / rest

    (p, dp), (q, dq) = chance(u - v * cut), chance(v - u * cut)
    slope = equal * (v * dp + u * dq) / (1 - p - q) - above * v * dp / p - below * u * dq / q
    return slope >= 0


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_key, registers) of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, begin = shingle_sets(batch["text"], words)
            rows = pa.array([x.tobytes() for x in registers(hashes, begin)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(np.diff(begin)), _set_keys(hashes, begin), rows],
                names=["doc_id", "text_key", "n_shingles", "set_key", "registers"],
            )

    schema = "doc_id bigint, text_key bigint, n_shingles bigint, set_key binary, registers binary"
    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(sign, schema)


def _set_keys(hashes: np.ndarray, begin: np.ndarray) -> pa.Array:
    return pa.array([hashlib.blake2b(hashes[a:b], digest_size=16).digest() for a, b in zip(begin, begin[1:])], pa.binary())


def _similar_sizes(a: str, b: str, percent: int):
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int, cut: float) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets are similar enough."""
    first, second = (sets.select(*(F.col(c).alias(f"{c}_{side}") for c in sets.columns)) for side in "ab")
    joined = pairs.join(first, F.col("a") == F.col("node_a")).join(second, F.col("b") == F.col("node_b"))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [
                np.frombuffer(b"".join(batch[f"registers_{side}"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
                for side in "ab"
            ]
            sizes = [batch[f"n_shingles_{side}"].to_numpy() for side in "ab"]
            found = likely_similar(*rows, *sizes, cut)
            for k in np.flatnonzero(found):
                x, y = (np.frombuffer(batch[f"hashes_{side}"][int(k)].as_buffer(), np.uint64) for side in "ab")
                both = len(np.intersect1d(x, y, assume_unique=True))
                found[k] = 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.select(["a", "b"]).filter(pa.array(found))

    columns = ["a", "b", *(f"{c}_{s}" for s in "ab" for c in ("registers", "n_shingles", "hashes"))]
    return joined.select(*columns).mapInArrow(test, "a bigint, b bigint")


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key in turn, from rows sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if held and held[-1][key][0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def shared_counts(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many elements of a sorted set each of the other sets holds."""
    begin = np.cumsum([0, *(len(x) for x in others[:-1])])
    values = np.concatenate(others)
    at = np.minimum(one.searchsorted(values), len(one) - 1)
    return np.add.reduceat((one[at] == values).astype(np.int64), begin)


def joining_links(members: DataFrame, percent: int, cut: float, band_size: int) -> DataFrame:
    """Links (a, b) that connect the members of a band which lie in different
    components. members: (band, number, in_band, node, component, n_shingles,
    registers, hashes), `in_band` being how many members the band has. A pair
    is compared in the first band it shares, and only while its members are
    still apart."""
    blocks = F.ceil(F.col("in_band") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    group = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other"))
    dealt = dealt.select(group.alias("group"), "own", "node", "component", "n_shingles", "registers", "hashes", "number")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "group"):
            node, part, own, size = (table[c].to_numpy().copy() for c in ("node", "component", "own", "n_shingles"))
            rows = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["hashes"]]
            earlier = int(table["number"][0].as_py()) * band_size
            within = (own == own[0]).all()
            found = []
            for i in range(len(node) - 1):
                j = i + 1 + np.flatnonzero(
                    (part[i + 1 :] != part[i])
                    & (within | (own[i + 1 :] != own[i]))
                    & (100 * np.minimum(size[i + 1 :], size[i]) >= percent * np.maximum(size[i + 1 :], size[i]))
                )
                if len(j):
                    j = j[likely_similar(rows[i], rows[j], size[i], size[j], cut)]
                if len(j) and earlier:
                    shared = (rows[j, :earlier] == rows[i, :earlier]).reshape(len(j), -1, band_size).all(-1).any(-1)
                    j = j[~shared]
                if len(j):
                    both = shared_counts(sets[i], [sets[k] for k in j])
                    for k in j[100 * both >= percent * (size[i] + size[j] - both)]:
                        if part[k] != part[i]:
                            found.append((node[i], node[k]))
                            part[part == part[k]] = part[i]
            a, b = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    parts = shuffle_partitions(members.sparkSession)
    return dealt.repartition(parts, "group").sortWithinPartitions("group").mapInArrow(compare, "a bigint, b bigint")


def _grouped(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, component, component_id) of every row; the
    component is null for rows that can't be linked."""
    cut = percent / 100 - 4.5 * math.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)
    signed = stored(signatures(docs, words), "signatures")
    alike = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
    firsts = alike.agg(*(F.min(c).alias(c) for c in ("doc_id", "n_shingles", "registers")))
    classes = stored(firsts.withColumn("node", F.xxhash64("set_key")), "set-classes")

    bands, band_size = band_plan(percent)
    number = F.explode(F.sequence(F.lit(0), F.lit(bands - 1)))
    band = F.xxhash64("number", F.expr(f"substring(registers, number * {band_size} + 1, {band_size})"))
    banded = classes.select("node", "n_shingles", "registers", number.alias("number")).withColumn("band", band)
    ends = banded.groupBy("band").agg(
        F.min(F.struct("node", "n_shingles")).alias("lead"), F.max("node").alias("last"), F.count("*").alias("in_band")
    )
    shared = stored(ends.where("last > lead.node").drop("last"), "shared-bands")
    members = stored(
        banded.select("band", "number", "node", "n_shingles").join(shared, "band"), "band-members"
    )

    needed = classes.join(members.select("node").distinct(), "node", "left_semi")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(needed, "doc_id")
    sets = stored(_hashed(texts, words), "compared-sets")

    leads = members.where(_similar_sizes("n_shingles", "lead.n_shingles", percent) & (F.col("node") > F.col("lead.node")))
    leads = leads.select(F.col("lead.node").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(confirmed(leads, sets, percent, cut), "links")
    found = components(links)

    labelled = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    unsettled = labelled.join(mixed.where("low < high").select("band"), "band").drop("n_shingles").join(sets, "node")
    more = stored(joining_links(unsettled, percent, cut, band_size), "links")
    if more.limit(1).count():
        found = components(links.union(more))

    linked = classes.select("node", "doc_id").join(found, "node")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    reached = classes.select("set_key", "node", F.col("doc_id").alias("own_id")).join(found, "node", "left").join(smallest, "component", "left")
    reached = reached.select(
        "set_key", F.coalesce("component", "node").alias("component"), F.coalesce("component_id", "own_id").alias("component_id")
    )
    return signed.drop("registers").join(reached, "set_key", "left").drop("set_key")


def near_copy_groups(docs: DataFrame, percent: int = 85, words: int = 5) -> DataFrame:
    """Links documents whose shingle sets have a Jaccard similarity of at least
    `percent` / 100 and returns each row's group.

    docs: needs doc_id and text; other columns are ignored. Returns one row
    per row: doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links, itself included) and kept (doc_id = component_id). A null text
    or one without words is linked with nothing and kept. Rows that repeat a
    doc_id are linked by their texts alone. A row without doc_id takes part in
    no link: its component_id is that of equal texts, or null, and it is kept
    if null."""
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return _grouped(docs, percent, words).select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def _hashed(texts: DataFrame, words: int) -> DataFrame:
    """(node, n_shingles, registers, hashes): the full shingle set of the texts
    that have the set their node stands for."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, begin = shingle_sets(batch["text"], words)
            rows = pa.array([hashes[a:b].tobytes() for a, b in zip(begin, begin[1:])], pa.binary())
            kept = [batch[c] for c in ("node", "n_shingles", "registers")]
            found = pa.RecordBatch.from_arrays([*kept, rows], names=["node", "n_shingles", "registers", "hashes"])
            yield found.filter(pa.compute.equal(batch["set_key"], _set_keys(hashes, begin)))

    return texts.mapInArrow(sets, "node bigint, n_shingles bigint, registers binary, hashes binary")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return near_copy_groups(read_documents(spark, tables_dir))


def without_near_copies(docs: DataFrame, percent: int = 85, words: int = 5) -> DataFrame:
    """One document of each near-copy group, all columns kept: the one with the
    smallest doc_id. Texts without words all stay, and so do rows without
    doc_id. Of rows equal in doc_id and text one stays; other texts under the
    same doc_id are judged alone. An empty table stays empty."""
    rows = _grouped(docs, percent, words).where("doc_id is not null")
    first = F.min(F.struct("doc_id", "text_key")).alias("first")
    chosen = rows.where("component is not null").groupBy("component").agg(first).select("first.*")
    chosen = chosen.union(rows.where("component is null").select("doc_id", "text_key").distinct())
    chosen = chosen.toDF("__kept_id", "__kept_text")
    known = docs.where("doc_id is not null").withColumn("__text", F.xxhash64("text"))
    known = known.join(chosen, (F.col("doc_id") == F.col("__kept_id")) & (F.col("__text") == F.col("__kept_text")), "left_semi")
    return known.dropDuplicates(["doc_id", "__text"]).drop("__text").unionByName(docs.where("doc_id is null"))
