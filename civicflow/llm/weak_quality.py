"""Document quality from rules that vote, without labelled documents.

Each rule looks at one measure of a text and votes good, bad or not at all.
Expectation-maximisation finds the accuracies that best explain which votes
occur together, and gives each pattern of votes the probability that a document
with it is good. The accuracies have narrow bounds: a vote for bad is taken as
nearly always right, so one is mostly enough to reject a text, and votes for
good hardly count against it. Votes alone can't tell a defect that comes
without others from a harmless trait such as the symbols in program code.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.storage import read_documents, stored
from civicflow.llm.words import small_batches, span_hashes, text_bytes, window_hashes, word_spans

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_distinct"]


@dataclass(frozen=True)
class Rule:
    """Votes good (1) or bad (0) where the SQL condition holds, else abstains."""

    name: str
    holds: str
    vote: int


RULES = [
    Rule("symbols among the words", "n_symbols > 0.1 * n_words", 0),
    Rule("repeated word runs", "n_repeat_words > 0.2 * n_words", 0),
    Rule("repeated lines", "n_dup_lines > 0.3 * n_lines", 0),
    Rule("mostly capital letters", "n_upper > 0.4 * word_chars", 0),
    Rule("run-together words", "word_chars > 20 * n_words", 0),
    Rule("ordinary word length", "word_chars between 3 * n_words and 10 * n_words", 1),
    Rule("varied words", "n_distinct > 0.4 * n_words", 1),
]


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each hash, how many equal ones of its owner come before it, plus
    the same count after it as a second row."""
    order = np.lexsort((np.arange(len(hashes)), hashes, owner))
    same = np.zeros(len(hashes) + 1, bool)
    same[1:-1] = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    found = np.zeros((2, len(hashes)), bool)
    found[0, order], found[1, order] = same[:-1], same[1:]
    return found


def _sums(flags: np.ndarray, begin: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[begin[1:]] - total[begin[:-1]]


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text.

    word_chars: characters in words. n_symbols: characters of #*$%&|<>.
    n_dup_lines: lines with a word that equal an earlier line. n_repeat_words:
    words inside five-word runs that occur twice or more in the text.
    n_distinct: different words."""
    raw, offsets = text_bytes(texts)
    starts, ends, first = word_spans(raw, offsets)
    words = span_hashes(raw, starts, ends)
    runs, begin = window_hashes(words, first, 5)
    run_owner = np.repeat(np.arange(len(texts)), np.diff(begin))
    repeated = _repeats(runs, run_owner).any(0)
    covered = np.zeros(len(words) + 1, np.int64)
    at = (np.arange(len(runs)) - begin[run_owner] + first[run_owner])[repeated]
    np.add.at(covered, at, 1)
    np.add.at(covered, at + 5, -1)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))

    breaks = np.flatnonzero(raw == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(raw)]
    line_ends = np.minimum(np.append(line_starts[1:], len(raw)), len(raw))
    line_ends = line_ends - (raw[line_ends - 1] == 10) if len(raw) else line_ends
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_owner = np.searchsorted(offsets, line_starts, side="right") - 1
    line_begin = np.searchsorted(line_starts, offsets)

    letters = (raw & 0xC0) != 0x80  # the first byte of a character
    inside = np.concatenate([[0], np.cumsum(letters)])
    word_chars = np.concatenate([[0], np.cumsum(inside[ends] - inside[starts])])
    return {
        "n_words": np.diff(first),
        "word_chars": word_chars[first[1:]] - word_chars[first[:-1]],
        "n_symbols": _sums(SYMBOLS[raw], offsets),
        "n_dup_lines": _sums(_repeats(span_hashes(raw, line_starts, line_ends), line_owner)[0], line_begin),
        "n_repeat_words": _sums(np.cumsum(covered)[:-1] > 0, first),
        "n_lines": np.diff(line_begin),
        "n_upper": _sums((raw >= 65) & (raw <= 90), offsets),
        "n_distinct": _sums(~_repeats(words, owner)[0], first),
    }


def measured(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = measure_texts(batch["text"])
            columns = [batch["doc_id"], *(pa.array(found[m], pa.int64()) for m in MEASURES)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *MEASURES])

    schema = ", ".join(f"{c} bigint" for c in ["doc_id", *MEASURES])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(measure, schema)


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 200, least_right: float = 0.98) -> np.ndarray:
    """Probability that a document with each vote pattern is good.

    votes: one row per pattern, 1, 0 or nan (no vote) for each rule. A rule's
    accuracy is how often it votes on the documents it should speak for and how
    often on the others. An abstention counts too, so a rule that votes on
    nearly everything says little. A rule for bad names a definite defect, so
    `least_right` of its votes are right at least; without that, the model would
    call only the most common kind of defect bad. Rules for good are hints: they
    never vote more often on bad documents than on good ones, and can't
    outweigh the assumption that 70 % or more of the documents are good, so a
    text without a defect is kept."""
    cast = ~np.isnan(votes)
    defect = (votes == 0).any(0)
    on_good, on_bad, share = np.where(defect, 0.01, 0.8), np.where(defect, 0.3, 0.6), 0.8
    for _ in range(rounds):
        by_vote, by_silence = np.log(on_good / on_bad), np.log((1 - on_good) / (1 - on_bad))
        evidence = np.where(cast, by_vote, by_silence)
        evidence[:, ~defect] = np.clip(evidence[:, ~defect], -0.4, 0.4)
        odds = np.log(share / (1 - share)) + evidence.sum(1)
        posterior = 1 / (1 + np.exp(-odds))
        good, bad = posterior * counts, (1 - posterior) * counts
        share = float(np.clip(good.sum() / max(counts.sum(), 1), 0.7, 0.99))
        on_good = np.clip((good @ cast + 1) / (good.sum() + 2), 1e-6, 0.999)
        on_bad = np.clip((bad @ cast + 1) / (bad.sum() + 2), 0.001, 0.999)
        allowed = on_bad * (1 - share) / share * (1 - least_right) / least_right
        on_good, on_bad = (
            np.where(defect, np.minimum(on_good, allowed), on_good),
            np.where(defect, on_bad, np.minimum(on_bad, on_good)),
        )
    return posterior


def judge(docs: DataFrame, rules: list[Rule] = RULES, least: float = 0.5) -> DataFrame:
    """Measures every text and keeps those that are probably good.

    docs: needs doc_id and text; other columns are ignored. One row per row:
    doc_id, the measures, `quality` (probability of being good), base_failed
    (under ten words, or more than a fifth of them in repeated runs) and kept
    (quality of at least `least`, and not base_failed). A null text counts as
    empty and fails; repeated rows are judged alike; without rows nothing is returned."""
    table = stored(measured(docs), "measures")
    names = [f"vote_{k}" for k in range(len(rules))]
    voted = table.select("*", *(F.when(F.expr(rule.holds), rule.vote).alias(n) for rule, n in zip(rules, names)))
    # at most 2 ** len(rules) patterns, whatever the number of documents
    patterns = voted.where("n_words > 0").groupBy(*names).count().toPandas()
    known = docs.sparkSession.createDataFrame([], ", ".join(f"{n}_ int" for n in names) + ", quality double")
    if len(patterns):
        found = fit_votes(patterns[names].to_numpy(float), patterns["count"].to_numpy(float))
        rows = [
            (*(None if np.isnan(v) else int(v) for v in row), float(q))
            for row, q in zip(patterns[names].to_numpy(float), found)
        ]
        known = docs.sparkSession.createDataFrame(rows, known.schema)
    same = [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names]
    judged = voted.join(known, same, "left").withColumn("quality", F.coalesce("quality", F.lit(0.0)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = judged.withColumn("base_failed", failed)
    return judged.select(
        "doc_id", *MEASURES, "quality", "base_failed", (~F.col("base_failed") & (F.col("quality") >= least)).alias("kept")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges all documents."""
    found = judge(read_documents(spark, tables_dir))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
