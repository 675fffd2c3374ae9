"""Allowing or blocking URLs by rules and by character language models.

Rules decide the URLs they fit. From those, two models learn how accepted and
rejected URLs are spelled: the chance of each character after the up to three
before it, where every longer context is smoothed by the next shorter one. A
URL without a rule is judged by the difference of its two log-likelihoods per
character, against a limit calibrated on URLs the models have not seen.

Everything runs as DataFrame functions. Characters fall into 32 classes, so a
model has 32^4 entries however many URLs there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.storage import stored

CLASSES = 32
ORDER = 3  # characters of context
KNOWN = "abcdefghijklmnopqrstuvwxyz0/.-"  # classes 1 to 30; 0 is before the start, 31 all others
WEIGHT = 4.0  # of the shorter context's estimate, in observations


@dataclass(frozen=True)
class UrlRule:
    """`where` is a host, which includes its subdomains, and the start of a path."""

    where: str
    allow: bool

    @property
    def host(self) -> str:
        return self.where.partition("/")[0]

    @property
    def path(self) -> str:
        return self.where[len(self.host) :]


RULES = [
    UrlRule("org/", True),
    UrlRule("example.org/es/", False),
    UrlRule("example.org/en/1", False),
    UrlRule("com/fr/", True),
    UrlRule("com/de/", False),
]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_place(url: Column) -> Column:
    """Everything after the first ://, the host in lower case. It determines
    host and path."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit(""))
    return F.concat(url_host(url), rest)


def fitting_rule(rules: list[UrlRule]) -> Column:
    """The longest rule that fits columns host and path; null if none does."""
    fits = [
        F.when(
            ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path),
            F.lit(rule.where),
        )
        for rule in sorted(rules, key=lambda r: -len(r.where))
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def spelling_codes() -> Column:
    """For each character of place, its class and those of the three before it
    as one number."""
    text = F.translate(lower_ascii(F.col("place")), "123456789", "0" * 9)
    known = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(KNOWN), c))
    codes = F.transform(known, lambda k: F.when(k == 0, CLASSES - 1).otherwise(k))
    # each step puts as many classes more in front as every number already holds
    for held in (1, 2):
        before = F.concat(F.array(*[F.lit(0)] * held), codes)
        joined = F.zip_with(before, codes, lambda b, c: b * CLASSES**held + c)
        codes = F.slice(joined, F.lit(1), F.length(text))
    return F.when(text == "", F.array().cast("array<int>")).otherwise(codes)


def spelling_model(codes: DataFrame, judged: DataFrame) -> DataFrame:
    """(code, ratio) of every code that occurs: the log of how much likelier a
    character is after its context in accepted URLs than in rejected ones.
    codes: (codes); judged: (codes, allowed)."""
    seen = judged.select(F.explode("codes").alias("code"), "allowed").groupBy("code").agg(
        F.count_if("allowed").alias("yes"), F.count_if(~F.col("allowed")).alias("no")
    )
    occurring = codes.select(F.explode("codes").alias("code")).distinct()
    seen = stored(occurring.join(seen, "code", "left").na.fill(0, ["yes", "no"]), "url-spelling")
    model = None
    for length in range(ORDER + 1):
        every, shorter = CLASSES ** (length + 1), CLASSES**length
        counts = seen.groupBy((F.col("code") % every).alias("code")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        if model is None:
            counts = counts.withColumn("p_yes", F.lit(1 / CLASSES)).withColumn("p_no", F.lit(1 / CLASSES))
        else:
            counts = counts.withColumn("after", F.col("code") % shorter).join(model.withColumnRenamed("code", "after"), "after")
        context = Window.partitionBy(F.floor(F.col("code") / CLASSES))  # at most CLASSES rows

        def smoothed(n: str, p: str) -> Column:
            return (F.col(n) + WEIGHT * F.col(p)) / (F.sum(n).over(context) + WEIGHT)

        model = counts.select("code", smoothed("yes", "p_yes").alias("p_yes"), smoothed("no", "p_no").alias("p_no"))
    return stored(model.select("code", F.log(F.col("p_yes") / F.col("p_no")).alias("ratio")), "url-model")


def scored(urls: DataFrame, model: DataFrame) -> DataFrame:
    """(place, score) of different URLs: their mean ratio per character."""
    spelled = urls.select("place", F.explode("codes").alias("code"))
    # the model has CLASSES ** 4 rows at most, about a million
    return spelled.join(F.broadcast(model), "code").groupBy("place").agg(F.avg("ratio").alias("score"))


def limit_of(examples: DataFrame) -> DataFrame:
    """One row: the score from which on URLs are allowed, half way between
    the scores where the shares of rightly allowed and rightly blocked URLs add
    up to the most. Without
    examples of both kinds everything is allowed. examples: (score, allowed)."""
    steps = examples.groupBy(F.round("score", 2).alias("step")).agg(
        F.count_if("allowed").alias("yes"), F.count_if(~F.col("allowed")).alias("no")
    )
    # one row per hundredth of a score, which lies between fixed bounds
    below = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocked = F.try_divide(F.coalesce(F.sum("no").over(below), F.lit(0)), F.sum("no").over(everything))
    allowed = 1 - F.try_divide(F.coalesce(F.sum("yes").over(below), F.lit(0)), F.sum("yes").over(everything))
    gap = F.coalesce((F.col("step") + F.lag("step").over(Window.orderBy("step"))) / 2, F.col("step") - 0.005)
    usable = steps.select("step", gap.alias("gap"), (blocked + allowed).alias("right")).where("right is not null")
    return usable.agg(F.coalesce(F.max_by("gap", F.struct("right", -F.col("step"))), F.lit(-1e9)).alias("limit"))


def judge_urls(pages: DataFrame, rules: list[UrlRule] = RULES) -> DataFrame:
    """Allows or blocks every URL.

    pages: needs page_id and url; other columns are ignored. Returns one row
    per row: page_id, host, path, rule (the longest that fits, or null),
    verdict (`allow` or `block`) and, without a rule, score (log-likelihood
    difference per character). The models read the whole URL after ://. A null URL or one without :// has an empty host
    and path, no score, and counts as 0; equal URLs get equal verdicts; without rows nothing is returned."""
    url = F.col("url")
    urls = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), url_place(url).alias("place"))
    urls = urls.withColumn("rule", fitting_rule(rules))
    allowing = F.col("rule").isin([rule.where for rule in rules if rule.allow])
    different = urls.select("place", "rule").distinct().withColumn("codes", spelling_codes())
    different = stored(different.withColumn("allowed", allowing), "urls")
    unseen = F.pmod(F.xxhash64("place"), F.lit(5)) == 0
    ruled, open_urls = different.where("rule is not null"), different.where("rule is null")

    model = spelling_model(different, ruled.where(~unseen))
    examples = scored(ruled.where(unseen), model).join(ruled, "place").select("score", "allowed")
    limit = stored(limit_of(examples), "url-limit")
    scores = scored(open_urls, model)

    by_rule = F.when(F.col("rule").isNotNull(), F.when(allowing, "allow").otherwise("block"))
    by_score = F.when(F.coalesce("score", F.lit(0.0)) >= limit.scalar(), "allow").otherwise("block")
    return urls.join(scores, "place", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_score).alias("verdict"), "score"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges the URLs of all pages."""
    return judge_urls(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"))
