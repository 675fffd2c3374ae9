"""Finding personal data by form and, from there, by context.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
They are the seeds of a bootstrap: the words in front of them become patterns,
a pattern is trusted as far as what follows it, ordinary words included, is
already known to be personal data, and other identifiers (words with digits in them) that follow trusted
patterns are taken as personal data too, which in turn may support further
patterns. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.storage import read_documents, stored

# Repeats are over single characters and tried only from where a match can
# begin, so texts of any length are read in linear time and bounded stack.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@(?=[A-Za-z0-9-]+\.[A-Za-z0-9-])"
    r"(?:[A-Za-z0-9.-](?<!\.\.))+(?<=[A-Za-z0-9-])",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[0-9\x20-](?<![\x20-]{2}))+(?<=[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "id": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+",
}
KINDS = list(FORMS)
BASE = KINDS[:4]
CONTEXT = r"\p{L}+[^\p{L}\p{N}+]*"  # a word and what stands between it and the next; phone numbers begin with +
CERTAINTY = 1.28  # standard deviations below the measured rate; a rate is lower than that in one case of ten
NEEDS = {"email": "@", "phone": "+"}  # a text without this character has no match


def _events(kind: str) -> Column:
    """Matches of one kind in text order, each with the length and the end of
    the text between it and the match before it."""
    form = F.lit(FORMS[kind])
    text = F.when(F.contains("text", F.lit(NEEDS[kind])), F.col("text")) if kind in NEEDS else F.col("text")
    found = F.zip_with(
        F.split(text, FORMS[kind], -1),
        F.regexp_extract_all(text, form, F.lit(0)),
        lambda gap, match: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            F.length(gap).alias("gap"),
            F.right(gap, F.lit(40)).alias("before"),
            match.alias("match"),
        ),
    )
    return F.filter(F.coalesce(found, F.array()), lambda x: x["match"].isNotNull())


def _valid() -> Column:
    digits = F.regexp_replace("match", "[^0-9]", "")
    count = F.length(digits)
    parts = F.split("match", r"\.")
    small = F.forall(parts, lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    kind = F.col("kind")
    return (
        F.when(kind == KINDS.index("ip"), small)
        .when(kind == KINDS.index("card"), count.between(13, 19) & F.call_function("luhn_check", digits))
        .when(kind == KINDS.index("phone"), count.between(9, 15))
        .otherwise(kind.isNotNull())
    )


def occurrences(docs: DataFrame) -> DataFrame:
    """Every match with its place in the text, and one row with no kind for a
    text without any. `row` numbers the rows of docs."""
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), F.col("text"), F.xxhash64("text").alias("text_key")
    )
    # rows are numbered once, in the stored table
    found = rows.select(
        "row", "doc_id", "text_key", F.posexplode_outer(F.concat(*map(_events, KINDS))).alias("nth", "found")
    ).select("row", "doc_id", "text_key", "nth", "found.*")
    found = stored(found, "identifiers").repartition("row")
    upto = Window.partitionBy("row", "kind").orderBy("nth")
    found = found.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(upto))
    found = found.withColumn("start", F.col("end") - F.length("match")).where(_valid() | F.col("kind").isNull() | (F.col("nth") == 0))
    found = found.withColumn("kind", F.when(_valid(), F.col("kind")))

    in_order = Window.partitionBy("row").orderBy("start", "kind")
    base = F.col("kind") < len(BASE)
    before = F.max(F.when(base, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # backwards, for a frame up to the end of the text is computed anew for every row
    backwards = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    after = F.min(F.when(base, F.col("start"))).over(backwards)
    inside = ~base & ((F.coalesce(before, F.lit(0)) > F.col("start")) | (F.coalesce(after, F.col("end")) < F.col("end")))
    found = found.withColumn("kind", F.when(~F.coalesce(inside, F.lit(False)), F.col("kind")))
    # the last word before it, with what stands between
    pattern = F.lower(F.regexp_extract("before", f"({CONTEXT})$", 1))
    return found.select("row", "doc_id", "text_key", "kind", "start", "end", "match", pattern.alias("pattern"))


def lower_bound(rate: Column, seen: Column) -> Column:
    """The least rate that is plausible if `rate` was measured on `seen` things
    (Wilson score)."""
    z = CERTAINTY**2
    return (rate + z / (2 * seen) - CERTAINTY * F.sqrt(rate * (1 - rate) / seen + z / (4 * seen**2))) / (1 + z / seen)


def context_counts(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, times): how often each pattern stands in the texts, whatever follows."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(CONTEXT), F.lit(0))).alias("context"))
    words = words.select(F.lower(F.right("context", F.lit(40))).alias("pattern"))
    return words.join(patterns, "pattern", "left_semi").groupBy("pattern").agg(F.count("*").alias("times"))


def trusted_identifiers(docs: DataFrame, found: DataFrame, rounds: int, trust: float) -> DataFrame:
    """Identifiers (match) that follow trusted patterns.

    A pattern's trust is the lower bound of the share of its occurrences in the
    texts that known personal data follows. The bound rests on the number of
    different identifiers after it, so copies of a text add no certainty. An
    identifier is known as far as its most trusted pattern is trusted, from
    `trust` on."""
    pairs = found.where("kind is not null and pattern != ''").groupBy("pattern", "match")
    pairs = pairs.agg((F.min("kind") < len(BASE)).alias("seed"), F.count("*").alias("times"))
    pairs = stored(pairs, "pattern-pairs")
    followed = pairs.groupBy("pattern").agg(F.count("*").alias("different"), F.sum("times").alias("identifiers"))
    # the others stay below `trust` even if only personal data follows them
    followed = stored(followed.where(lower_bound(F.lit(1.0), F.col("different")) >= trust), "patterns")
    everywhere = context_counts(docs, followed.select("pattern"))
    followed = followed.join(everywhere, "pattern", "left").select(
        "pattern", "different", F.greatest("identifiers", "times").alias("occurrences")
    )
    followed = stored(followed, "pattern-counts")
    known = pairs.where("false").select("match", F.lit(0.0).alias("known"))
    for _ in range(rounds):
        certain = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("known", F.lit(0.0)))
        patterns = pairs.join(known, "match", "left").groupBy("pattern").agg(F.sum(certain * F.col("times")).alias("known_times"))
        rate = F.col("known_times") / F.col("occurrences")
        patterns = patterns.join(followed, "pattern").select("pattern", lower_bound(rate, F.col("different")).alias("trusted"))
        patterns = patterns.where(F.col("trusted") >= trust)
        known = stored(
            pairs.where("not seed").join(patterns, "pattern").groupBy("match").agg(F.max("trusted").alias("known")), "known"
        )
    return known


def find_personal_data(docs: DataFrame, rounds: int = 3, trust: float = 0.8) -> DataFrame:
    """All spans of personal data in each text.

    docs: needs doc_id and text; other columns are ignored. Returns one row per
    row: doc_id, text_key (hash of the text) and spans, an array of (kind,
    start, end, done) sorted by kind and start; kind is a number in KINDS,
    places count characters from 0 with the end exclusive. Spans of different
    kinds may overlap; done is where the spans that start before this one end.
    A null text counts as empty; repeated rows are searched each for itself."""
    found = stored(occurrences(docs), "occurrences")
    known = trusted_identifiers(docs, found, rounds, trust).withColumnRenamed("match", "known_match")
    spans = found.join(known, (F.col("match") == F.col("known_match")) & (F.col("kind") == KINDS.index("id")), "left")
    taken = (F.col("kind") < len(BASE)) | F.col("known").isNotNull()
    spans = spans.withColumn("kind", F.when(taken, F.col("kind"))).repartition("row")
    earlier = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    done = F.coalesce(F.max(F.when(F.col("kind").isNotNull(), F.col("end"))).over(earlier), F.lit(0))
    span = F.when(F.col("kind").isNotNull(), F.struct("kind", "start", "end", done.alias("done")))
    rows = spans.withColumn("span", span).groupBy("row")
    return rows.agg(
        F.first("doc_id").alias("doc_id"), F.first("text_key").alias("text_key"), F.sort_array(F.collect_list("span")).alias("spans")
    ).drop("row")


def without_personal_data(docs: DataFrame, **settings) -> DataFrame:
    """The documents with each span replaced by its kind in brackets, such as
    [email]; n_chars, if there is one, follows the text."""
    found = find_personal_data(docs, **settings).where(F.size("spans") > 0).groupBy(F.col("text_key").alias("__text_key"))
    found = found.agg(F.first("spans").alias("__spans"))
    joined = docs.withColumn("__own_key", F.xxhash64("text")).join(found, F.col("__own_key") == F.col("__text_key"), "left")
    in_order = F.array_sort("__spans", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"]).cast("int"))
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))

    def kept_and_name(s: Column) -> Column:
        kept = F.substring(F.col("text"), (s["done"] + 1).cast("int"), (s["start"] - s["done"]).cast("int"))
        return F.when(s["start"] >= s["done"], F.concat(kept, F.get(names, s["kind"]))).otherwise("")

    last = F.array_max(F.transform("__spans", lambda s: s["end"]))
    rest = F.substring(F.col("text"), (last + 1).cast("int"), F.length("text"))
    text = F.concat(F.array_join(F.transform(in_order, kept_and_name), ""), rest)
    text = F.when(F.col("__spans").isNotNull(), text).otherwise(F.col("text"))
    columns = {"text": text} | ({"n_chars": F.length(text).cast("bigint")} if "n_chars" in docs.columns else {})
    return joined.select(*(columns[c].alias(c) if c in columns else docs[c] for c in docs.columns))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in all documents: how many of each kind found by
    form, a digest of those, and all spans as kind:start:end."""
    found = find_personal_data(read_documents(spark, tables_dir))
    names = F.array(*map(F.lit, KINDS))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        # a second parameter of the lambda would get the place in the array
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")

    counts = [count(kind).alias(f"n_{kind}") for kind in BASE]
    base = text(F.filter("spans", lambda s: s["kind"] < len(BASE)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
