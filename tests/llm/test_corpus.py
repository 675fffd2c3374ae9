"""Corpus operators against plain versions of themselves, on small rows made
up for the tests: nulls, empty texts, repeats, ties and foreign columns."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from civicflow.llm import (
    fingerprints,
    languages,
    mixing,
    near_copies,
    packing,
    personal_data,
    records,
    repeated_spans,
    url_filter,
    weak_quality,
)
from civicflow.llm.graph import components
from civicflow.llm.storage import new_folder
from civicflow.llm.tokens import WordEncoder
from civicflow.llm.words import text_bytes

SCHEMA = "doc_id bigint, text string, source string, lang string, part int, size string, n_words string"
RNG = np.random.default_rng(3)
WORDS = [f"{a}{b}" for a in "bdfgklmnprstvz" for b in ("a", "en", "ou", "ri", "é", "ost")]


def prose(words):
    return " ".join(RNG.choice(WORDS, words)) + "."


BASE_TEXT = prose(300)
TEXTS = [
    *(prose(60) + "\n" + prose(40) for _ in range(30)),
    BASE_TEXT, BASE_TEXT, BASE_TEXT + " und mehr", BASE_TEXT.upper(),
    None, "", " \n\t", "x", "  two   spaces \n\n here", prose(9000), "<|endoftext|> ΣΑΣ İx",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3], "xx", 1, "s", "w") for i, t in enumerate(TEXTS)]
    rows += [rows[3], (None, "no id here", "a", None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    return folder or pytest.skip("TOKENIZER_DIR is not set")


def whole_text_ids(path, text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_records_round_trip(spark, docs, none, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    folder = new_folder(spark, "records")
    index = records.write_records(docs, folder, path, end_id=2, files=3)
    read = records.read_records(spark, folder).collect()
    assert index.count() == len(read) == docs.count()
    for row in read:
        if row.doc_id is not None:
            assert np.frombuffer(row.ids, np.uint16).tolist() == whole_text_ids(path, TEXTS[row.doc_id])
    starts = sorted((r.start, r.n_tokens) for r in records.record_digests(records.read_records(spark, folder), index).collect())
    assert [s for s, _ in starts] == [0, *np.cumsum([n for _, n in starts])[:-1]]
    shuffled = records.read_shuffled(spark, folder, seed=5).collect()
    assert sorted(r.ids for r in shuffled) == sorted(r.ids for r in read)
    empty = new_folder(spark, "records")
    assert records.write_records(none, empty, path, end_id=2).count() == 0
    assert records.read_records(spark, empty).count() == 0


def test_record_checksum_is_the_standard_one():
    crc = 0xE3069283  # CRC-32C of the digits 1 to 9
    masked = ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF
    assert records.masked_crc32c([b"123456789"]).tolist() == [masked]
    with pytest.raises(ValueError):
        records._checked([({"part": 0, "token_bytes": 2}, b"\0" * 40)])


def test_packing_covers_every_token_once(docs, none, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = packing.pack_documents(docs, path, end_id=2, size=256).collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        if row.doc_id is not None:
            ids = np.array(whole_text_ids(path, TEXTS[row.doc_id])[row.start : row.start + row.length], "<u4")
            assert ids.tobytes() == row.ids
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]]
        assert sum(n for _, n in pieces) <= 256
    assert packing.pack_documents(none, path, end_id=2).count() == 0


def test_words_end_where_the_tokenizer_ends_them(tokenizer_dir):
    # every control character, space and separator between, before and after letters and stops
    marks = [chr(c) for c in range(0x3001) if not chr(c).isprintable() or chr(c).isspace()] + [" "]
    texts = [f"ab{mark}cd. {mark}e,{mark}" for mark in marks]
    for name, keeps_spaces in (("word_bpe_49k", False), ("byte_bpe_50k", True)):
        path = f"{tokenizer_dir}/{name}.json"
        words = WordEncoder(path, keeps_spaces)
        got = [np.frombuffer(ids, words.dtype).tolist() for ids in words.encode(texts)]
        plain = words.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert got == [encoding.ids for encoding in plain]


def test_near_copies_match_all_pairs(docs, none):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in TEXTS]
    want = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = max(want[i], want[j]), min(want[i], want[j])
                want = [new if w == old else w for w in want]
    rows = [r for r in near_copies.near_copy_groups(docs).collect() if r.doc_id is not None]
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), want[row.doc_id])
        assert row.kept == (row.doc_id == row.component_id)
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(want)) + 2
    assert near_copies.near_copy_groups(none).count() == 0


def test_pipeline_drops_copies_that_are_four_fifths_alike(spark):
    words = [f"w{i}" for i in range(304)]
    # 300 shingles each; 270 and 265 are shared with the first: 0.818 and 0.791
    texts = [" ".join(words[:304]), " ".join(words[:274] + [f"x{i}" for i in range(30)])]
    texts.append(" ".join([f"y{i}" for i in range(35)] + words[35:]))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert near_copies.without_near_copies(table).count() == 3
    assert {r.doc_id for r in corpus_pipeline.one_of_each(spark, table, "").collect()} == {0, 2}
    assert near_copies.band_plan(85) == (31, 6)
    for percent in (60, 80, 85, 95):
        bands, size = near_copies.band_plan(percent)
        assert (1 - (percent / 100) ** size) ** bands <= near_copies.MISSED


def test_loosely_similar_group_gives_few_links(spark, monkeypatch):
    # one text with ever more words changed: the least changed ones are copies, the rest only look alike
    rng = np.random.default_rng(8)
    texts = []
    for i in range(150):
        words = [f"w{k}" for k in range(200)]
        for k in rng.choice(200, 1 + i // 10, replace=False):
            words[k] = f"x{i}y{k}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(196)} for t in texts]
    want = list(range(150))
    for i in range(150):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                want = [min(want[i], want[j]) if w in (want[i], want[j]) else w for w in want]
    links = []
    monkeypatch.setattr(near_copies, "BLOCK", 16)
    plain = near_copies.joining_links
    monkeypatch.setattr(near_copies, "joining_links", lambda *a: links.append(plain(*a)) or links[-1])
    found = near_copies.near_copy_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), percent=80)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(want))
    assert 1 < len(set(want)) < 150 and links[0].distinct().count() < 3 * 150


def test_different_texts_under_one_id_both_stay(spark):
    texts = [prose(40), prose(40), prose(40)]
    rows = [(1, texts[0], "a"), (1, texts[1], "b"), (1, texts[1], "b"), (2, texts[1], "c"), (3, texts[2], "d"), (3, None, "e")]
    table = spark.createDataFrame(rows, "doc_id int, text string, kept_id string")
    assert sorted(near_copies.without_near_copies(table).select("kept_id").collect()) == [("a",), ("b",), ("d",), ("e",)]


def test_chain_is_one_component(spark):
    order = RNG.permutation(60).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])), "a bigint, b bigint")
    assert {r.component for r in components(links).collect()} == {0}


def test_repeated_passage_stays_once(spark, docs, none):
    passage = "\n".join(prose(8) for _ in range(8))
    texts = [f"{prose(20)}\n{passage}\n{prose(20)}" for _ in range(3)] + [None]
    rows = repeated_spans.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    found = {r.doc_id: r.text for r in rows}
    assert found[0] == texts[0] and found[3] is None
    for k in (1, 2):
        assert found[k] == texts[k].replace(passage + "\n", "")
    assert repeated_spans.without_repeats(docs).count() == docs.count()
    assert repeated_spans.without_repeats(none).count() == 0


def test_repeats_are_found_however_punctuated(spark):
    rng = np.random.default_rng(11)

    def some(count, between=" "):
        return between.join(f"{w}{n}" for w, n in zip(rng.choice(WORDS, count), rng.integers(0, 50, count)))

    for trial in range(300):
        passage = [w + rng.choice(["", ".", "\n"], p=[1 - trial % 7 / 7, trial % 7 / 14, trial % 7 / 14]) for w in some(51).split()]
        texts = [" ".join([some(rng.integers(1, 30)), *passage, some(rng.integers(1, 30))]) for _ in range(2)]
        raw, offsets = text_bytes(pa.array(texts))
        starts, ends, words, first, closes = repeated_spans.sentences(raw, offsets, 12)
        after = repeated_spans.run_ends(words, closes, 4, 12)
        runs = [{raw[starts[i] : ends[after[i] - 1]].tobytes() for i in range(a, b) if after[i] <= b} for a, b in zip(first, first[1:])]
        assert runs[0] & runs[1] and words.max() <= 12

    lines, unstopped = some(60, "\n"), some(80)
    texts = [lines, lines, f"{some(7)} {unstopped} {some(9)}", f"{some(16)} {unstopped} {some(4)}"]
    rows = repeated_spans.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    found = {r.doc_id: r.text for r in rows}
    assert (found[0], found[1], found[2]) == (lines, "", texts[2])
    assert len(found[3].split()) <= 20 + 3 * 12 and found[3].split()[:16] == texts[3].split()[:16]


def test_languages_on_texts_not_learned_from(spark, none):
    kinds = {"aa": ["toki", "pona", "suli"], "bb": ["grem", "zwulk", "strub"]}
    rows = [(lang, " ".join(RNG.choice(words, 40))) for lang, words in kinds.items() for _ in range(20)]
    model = languages.learn(spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string"))
    both = " ".join([*["toki pona suli"] * 40, *["grem zwulk strub"] * 40])
    tests = spark.createDataFrame([(0, "pona suli toki"), (1, "strub grem"), (2, both), (3, None), (4, "12 34"), (5, "")], "doc_id int, text string")
    found = {r.doc_id: r.x for r in tests.select("doc_id", languages.language_of("text", *model).alias("x")).collect()}
    assert [found[k].lang_pred for k in (0, 1, 3, 4, 5)] == ["aa", "bb", "und", "und", "und"]
    assert set(found[2].languages) == {"aa", "bb"} and abs(found[2].languages["aa"] - 0.5) < 0.2
    nothing = tests.select(languages.language_of("text", *languages.learn(none)).alias("x")).collect()
    assert {r.x.lang_pred for r in nothing} == {"und"}


def test_shortest_texts_have_a_language(spark):
    kinds = [("aa", "ok"), ("bb", "zu"), ("cc", "é")] * 30
    model = languages.learn(spark.createDataFrame(kinds, "lang string, text string"))
    table = spark.createDataFrame([(lang, text) for lang, text in kinds] + [("und", "7"), ("und", None)], "want string, text string").coalesce(1)
    assert table.select("want", languages.language_of("text", *model)["lang_pred"].alias("got")).where("want <> got").count() == 0


def test_stages_keep_columns_that_share_their_names(spark):
    # an address invented for this test
    names = ["text_key", "found_spans", "mix_rate", "mix_draw", "rate", "kept_id", "found_language", "node", "component", "kind"]
    columns = ", ".join(f"{name} string" for name in names)
    rows = [(i, f"{prose(30)} me{i}@mail.example", "a", "xx", *[f"own {name}" for name in names]) for i in range(8)]
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, source string, lang string, {columns}")
    stages = [stage for name, stage in corpus_pipeline.STAGES if name != "packing"]
    for stage in stages:
        for table, least in ((docs, 8), (docs.limit(0), 0)):
            kept = stage(spark, table, "")
            found = kept.collect()
            assert kept.columns == docs.columns and len(found) >= least
            assert all(row[name] == f"own {name}" for row in found for name in names)


def test_fingerprints_follow_the_next_document(docs, none):
    rows = fingerprints.fingerprint_documents(docs).collect()
    assert len(rows) == docs.count()
    by_text = {}
    for row in rows:
        if row.doc_id is not None:
            assert row.n_chars == len(TEXTS[row.doc_id] or "")
            by_text.setdefault(TEXTS[row.doc_id] or "", set()).add(row.fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())
    long = next(r for r in rows if r.doc_id == 39)
    assert long.near_edited > 0.5 > long.near_next
    assert fingerprints.fingerprint_documents(none).count() == 0


def test_measures_match_a_plain_count():
    texts = [*TEXTS, "a b c d e f a b c d e\na b\na b\n\n#1 *"]
    found = weak_quality.measure_texts(pa.array(texts, pa.string()))
    for k, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)), len(set(words))
        assert tuple(found[m][k] for m in ("n_words", "word_chars", "n_repeat_words", "n_dup_lines", "n_distinct")) == want


def test_defects_outvote_and_clean_texts_stay(spark, docs, none):
    rows = [(i, prose(50) if i % 5 else " ".join(f"{w}***" for w in prose(50).split())) for i in range(200)]
    judged = weak_quality.judge(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert all(r.kept == bool(r.doc_id % 5) for r in judged)
    assert weak_quality.judge(docs).count() == docs.count() and weak_quality.judge(none).count() == 0


def test_mix_meets_its_targets(spark, none):
    rows = [(i, prose(5 + i % 90), ["a", "b", "c", None][i % 4]) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.copies(table, [5, 2, 1]).toPandas()
    total = found["size"].sum()
    for (size, target), group in found.groupby(["source_size", "target"]):
        assert target <= 2 * size and abs((group["size"] * group["copies"]).sum() - target) < 100
    assert found.drop_duplicates(["source_size", "target"])["target"].sum() == pytest.approx(1.5 * total)
    assert mixing.mixed(table, [5, 2, 1]).count() == found["copies"].sum()
    assert mixing.copies(none, [1]).count() == 0


def test_urls_by_rule_and_by_spelling(spark):
    urls = ["https://A.Example.org/en/1x?q", "http://x.org/a", "x.org/a", None, "http://b.com/de/1", "http://org", "http://x.com/fr/#t"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rows = sorted(url_filter.judge_urls(pages).collect())
    assert [(r.host, r.path, r.rule) for r in rows] == [
        ("a.example.org", "/en/1x", "example.org/en/1"), ("x.org", "/a", "org/"), ("", "", None), ("", "", None),
        ("b.com", "/de/1", "com/de/"), ("org", "", None), ("x.com", "/fr/", "com/fr/"),
    ]
    many = [(i, f"http://h{i}.{'good' if i % 2 else 'evil'}.{['org', 'com/de'][(i + 1) % 2]}/{i}") for i in range(400)]
    unruled = [(900, "http://h7.good.net/7"), (901, "http://h8.evil.net/de/8")]
    rows = {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(many + unruled, "page_id int, url string")).collect()}
    assert (rows[900], rows[901]) == ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_personal_data_by_form_and_context(spark, docs, none):
    # addresses and numbers invented for this test
    lines = [f"{prose(6)} account: user{i}@mail.example and more" for i in range(40)]
    lines += ["account: KX99182734 stays secret", "code KX77777777 is no name", "é +1 (555) 010-0199 at 10.0.0.256 or 10.0.0.25"]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")
    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(table).collect()}
    spans = {k: [(personal_data.KINDS[s.kind], lines[k][s.start : s.end]) for s in v] for k, v in rows.items()}
    assert spans[0] == [("email", "user0@mail.example")]
    assert spans[40] == [("id", "KX99182734")] and spans[41] == []
    assert spans[42] == [("ip", "10.0.0.25"), ("phone", "+1 (555) 010-0199")]
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(table).collect()}
    assert clean[42] == "é [phone] at 10.0.0.256 or [ip]" and clean[41] == lines[41]
    assert personal_data.without_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(none).count() == 0


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # addresses and numbers invented for this test
    texts = [
        "a@mail.example b@mail.example 10.0.0.1, 4111111111111111, +1 (555) 010-0199", "10.0.0.1 and 10.0.0.2", "only a@mail.example",
        "4111111111111111 4111111111111112", "", None,
    ]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data.document_personal_data(spark, str(tmp_path)).collect()
    counts = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows}
    assert counts == {0: (2, 1, 1, 1), 1: (0, 2, 0, 0), 2: (1, 0, 0, 0), 3: (0, 0, 0, 0), 4: (0, 0, 0, 0), 5: (0, 0, 0, 0)}
    digests = {r.doc_id: r.base_sha256 for r in rows}
    assert digests[1] == hashlib.sha256(b"ip:0:8,ip:13:21").hexdigest() and digests[5] == hashlib.sha256(b"").hexdigest()


def test_context_is_judged_by_all_that_follows_it(spark):
    # addresses and numbers invented for this test
    lines = [f"{prose(4)} of user{i}@mail.example" for i in range(40)] + [f"{w} of {w} of {w}" for w in WORDS]
    lines += [f"{prose(4)} kennung: user{i}@mail.example" for i in range(16)]
    common, rare = "part of 4111111111111112", "kennung: KX99182734"
    table = spark.createDataFrame(list(enumerate([common, rare, *lines])), "doc_id int, text string")
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(table).where("doc_id < 2").collect()}
    assert clean == {0: common, 1: "kennung: [id]"}
