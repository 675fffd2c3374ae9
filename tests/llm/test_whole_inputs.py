"""Nothing is cut off: long texts match by one passage, URLs count with their
query strings, hot passages are handled apart, and forms are found as plain
patterns find them. All texts are made up for the tests."""

import re

import numpy as np
import pyarrow as pa
import pytest

from civicflow.llm import fingerprints, personal_data, repeated_spans, url_filter


def words(rng, count):
    return " ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(count))


def test_long_texts_match_by_one_passage():
    rng = np.random.default_rng(1)
    shared = words(rng, 120)
    texts = [f"{words(rng, 9000)} {shared} {words(rng, 9000)}" for _ in range(2)] + [words(rng, 18000), shared]
    a, b, other, passage = fingerprints.anchors(pa.array(texts, pa.large_string()))
    assert len(a) > 1000 and len(passage) >= fingerprints.LEAST
    assert fingerprints.likeness(a, b) > 0 == fingerprints.likeness(a, other)
    assert fingerprints.likeness(a, passage) > 0 and fingerprints.likeness(a, a) == 1


def test_query_strings_are_judged(spark):
    rows = [(k, f"http://site{k}.org/page{k % 7}?article=story{k}") for k in range(300)]
    rows += [(300 + k, f"http://site{k}.com/de/page{k % 7}?zzz=xxwwqq{k}") for k in range(300)]
    rows += [(900, "http://host.net/page?article=story5"), (901, "http://host.net/page?zzz=xxwwqq5"), (902, "http://host.net/page?zzz=xxwwqq5")]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id int, url string")).collect()}
    assert len(found) == len(rows) and found[900].path == found[901].path == "/page"
    assert (found[900].verdict, found[901].verdict) == ("allow", "block") and found[901].score == found[902].score


def test_hot_passages_change_nothing(spark, monkeypatch):
    rng = np.random.default_rng(2)
    common = ". ".join(words(rng, 6) for _ in range(6)) + "."
    texts = [f"{words(rng, 30)}. {common} {words(rng, 30)}." for _ in range(60)]
    texts += [texts[3], texts[5], words(rng, 50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = []
    for part in (1, 20, 10_000):  # no passage is hot, only the common one, all are
        monkeypatch.setattr(repeated_spans, "HOT", part)
        found.append(sorted((r.doc_id, r.text) for r in repeated_spans.without_repeats(docs).collect()))
    assert found[0] == found[1] == found[2]
    assert common in found[0][0][1] and not any(common in text for _, text in found[0][1:])


FORMS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    for kind, form in enumerate(FORMS):
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            right = (
                True,
                all(int(part) <= 255 for part in m[0].split(".")) if kind == 1 else None,
                13 <= len(digits) <= 19 and luhn(digits),
                9 <= len(digits) <= 15,
            )
            if right[kind]:
                yield kind, m.start(), m.end()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_forms_are_found_as_plain_patterns_find_them(spark, data_root, which):
    docs = spark.read.parquet(f"{data_root}/{which}/documents.parquet").select("doc_id", "text")
    many = " ".join(f"a{k}@b.co 10.0.{k % 300}.1 x{k:09d}" for k in range(6000))
    docs = docs.union(spark.createDataFrame([(-1, many)], "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    total = 0
    for row in personal_data.find_personal_data(docs).collect():
        base = [(s.kind, s.start, s.end) for s in row.spans if s.kind < 4]
        assert base == list(plain_spans(texts[row.doc_id])), row.doc_id
        total += len(base)
    assert total > 11000
