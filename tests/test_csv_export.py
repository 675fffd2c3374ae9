"""CSV export jobs on small made-up files, checked against Python's csv
module as a brute-force reader."""

import csv
import gzip
import io
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from civicflow.plans import exports
from civicflow.sources import csv_export

WIDTH = 53
HEADER = [f"Col {i}" for i in range(1, WIDTH + 1)]


def record(key, width=WIDTH, **fields):
    values = [""] * width
    values[0] = key
    for pos, v in fields.items():
        values[int(pos[1:]) - 1] = v
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(values)
    return buf.getvalue()


def write(folder, name, records):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(records) + "\n")


@pytest.fixture()
def folder():
    d = tempfile.mkdtemp(prefix="csv-test-")
    head = record(HEADER[0], **{f"p{i}": HEADER[i - 1] for i in range(2, WIDTH + 1)})
    # Made-up export records: a quoted comma, a doubled quote, a quoted line
    # break, a non-numeric latitude, a short and a long record, an empty one.
    write(d, "a.csv", [
        head,
        record("101", p2="01/02/2024 10:00:00 AM", p6="Noise, Loud", p24="BRONX", p51="40.7", p52="-73.9"),
        record("102", p7='He said "stop"', p51="N/A", p52="-73.8"),
        record("103", p7="line one\nline two", p51="40,7", p52=""),
        "",
        record("104", width=20),
        record("105", width=55),
        record("106", p19="Closed", p24="QUEENS"),
    ])
    write(d, "B.CSV", [head, record("201", p51="40.5", p52="-74.0")])
    write(d, "c.txt", ["not,a,csv"])
    return d


def brute_force(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if not name.lower().endswith(".csv"):
            continue
        with open(os.path.join(folder, name), encoding="utf-8", newline="") as f:
            recs = list(csv.reader(f))
        for no, fields in enumerate(recs[1:], start=1):
            out.append((name, no, fields))
    return out


def test_directory_scan(spark, folder):
    got = {r.file_name: r.records for r in csv_export.directory_scan(spark, folder).collect()}
    assert got == {"a.csv": 6, "B.CSV": 1}
    with pytest.raises(Exception):
        csv_export.directory_scan(spark, folder + "-missing").collect()
    empty = tempfile.mkdtemp(prefix="csv-empty-")
    write(empty, "notes.txt", ["x"])
    assert csv_export.directory_scan(spark, empty).count() == 0


def test_load_and_quarantine_split_records(spark, folder):
    loaded = csv_export.positional_load(spark, folder).orderBy("unique_key_str").collect()
    want = [f for _, _, f in brute_force(folder) if len(f) == WIDTH]
    assert [r.unique_key_str for r in loaded] == sorted(f[0] for f in want)
    by_key = {r.unique_key_str: r for r in loaded}
    assert by_key["101"].complaint_type == "Noise, Loud" and by_key["101"].latitude == 40.7
    assert by_key["102"].descriptor == 'He said "stop"' and by_key["102"].latitude is None
    assert by_key["103"].descriptor == "line one\nline two" and by_key["103"].latitude is None
    assert by_key["103"].longitude is None and by_key["106"].status == "Closed"
    bad = csv_export.malformed_records(spark, folder).orderBy("record_no").collect()
    assert [(r.file_name, r.record_no, r.field_count) for r in bad] == [("a.csv", 5, 20), ("a.csv", 6, 55)]
    non_empty = [x for x in brute_force(folder) if x[2]]
    assert len(loaded) + len(bad) == len(non_empty)


def test_row_numbers_skip_header_and_empty(spark, folder):
    got = sorted((r.file_name, r.row_number_in_file, r.unique_key_str) for r in csv_export.row_numbers(spark, folder).collect())
    assert got == [("B.CSV", 1, "201")] + [("a.csv", i + 1, k) for i, k in enumerate(["101", "102", "103", "104", "105", "106"])]


def test_payload_documents(spark, folder):
    docs = csv_export.payload_documents(spark, folder).select(
        "file_name", "row_number_in_file", F.to_json("raw_payload").alias("j")
    ).collect()
    by = {(r.file_name, r.row_number_in_file): json.loads(r.j) for r in docs}
    assert by[("a.csv", 1)]["Col 6"] == "Noise, Loud" and by[("a.csv", 1)]["Col 3"] == ""
    assert by[("a.csv", 3)]["Col 7"] == "line one\nline two"
    short = by[("a.csv", 4)]
    assert short["Col 20"] == "" and short["Col 21"] is None and "null" not in short
    assert by[("a.csv", 5)]["null"] == ["", ""]


@pytest.mark.parametrize("records,chunks", [(80, 40), (41, 21), (0, 0), (7, 7)])
def test_reshard(spark, records, chunks):
    src = tempfile.mkdtemp(prefix="reshard-src-")
    head = record("Unique Key")
    write(src, "export.csv", [head] + [record(str(i), p7="a\nb" if i % 10 == 0 else "") for i in range(records)])
    dst = tempfile.mkdtemp(prefix="reshard-dst-") + "/out"
    out = exports.csv_reshard(spark, src + "/export.csv", dst, 40)
    got = out.groupBy("chunk").count().collect()
    assert len(got) == chunks and sum(r["count"] for r in got) == records
    if records:
        size = -(-records // 40)
        assert max(r["count"] for r in got) == size
        first = out.where("chunk = 1").orderBy("ordinal_in_chunk").first()
        assert first.record_text == record("0", p7="a\nb") and first.chunk_file == "part_01.csv"
        assert csv_export.directory_scan(spark, dst).count() == chunks
        again = csv_export.read_records(spark, dst).orderBy("file_name", "record_no").collect()
        before = csv_export.read_records(spark, src).orderBy("record_no").collect()
        assert [r.record_text for r in again] == [r.record_text for r in before]
        landed = exports.chunked_export_landing(spark, src + "/export.csv", dst + "-landed", 40)
        assert landed.count() == records
    else:
        assert not os.path.exists(dst)


def test_awkward_files_keep_their_text(spark):
    # made-up files: Windows line ends, a line break of each kind inside quotes,
    # a repeated header name, a header alone, and a quote that is never closed
    folder = tempfile.mkdtemp(prefix="csv-odd-")
    texts = {
        "windows.csv": 'k,v,v\r\n1,"a\r\nb",x\r\n\r\n2,"c\rd\ne",y\r\n',
        "header.csv": "k,v\n",
        "stray.csv": 'k,v\n1,"' + "some words, more\n" * 5000,
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    with gzip.open(os.path.join(folder, "packed.csv.gz"), "wt", encoding="utf-8", newline="") as f:
        f.write("k,v\n7,z\n")
    assert {r.file_name: r.records for r in csv_export.directory_scan(spark, folder).collect()} == {
        "windows.csv": 2, "header.csv": 0, "stray.csv": 1,
    }
    recs = csv_export.read_records(spark, folder).where("file_name = 'windows.csv' AND record_text != ''")
    assert [r.record_text for r in recs.orderBy("record_no").collect()] == ['1,"a\r\nb",x', '2,"c\rd\ne",y']
    places = {c: 2 for c in csv_export.EXPORT_POSITIONS}
    fields = csv_export.positional_fields(recs, places, width=3, keep=["record_no"]).orderBy("record_no")
    assert [r.agency for r in fields.collect()] == ["a\r\nb", "c\rd\ne"]
    docs = csv_export.payload_documents(spark, folder).select("file_name", F.to_json("raw_payload").alias("j")).collect()
    by = {r.file_name: json.loads(r.j) for r in docs if r.file_name != "windows.csv"}
    assert by["stray.csv"]["k"] == "1" and len(by["stray.csv"]["v"]) > 80_000
    assert {json.loads(r.j)["v"] for r in docs if r.file_name == "windows.csv"} == {"x", "y"}
    packed = csv_export.read_records(spark, folder, compressed=True).where("file_name = 'packed.csv.gz'")
    assert [r.record_text for r in packed.collect()] == ["7,z"]


def test_chunk_assignment(spark):
    lines = spark.createDataFrame(
        [("f.csv", i, "x") for i in range(0, 42)] + [("g.csv", i, "y") for i in range(0, 81)],
        "file_name string, record_no long, record_text string",
    )
    got = exports.chunk_assignment(lines, 40)
    per = {r.file_name: r.chunks for r in got.groupBy("file_name").agg(F.countDistinct("chunk").alias("chunks")).collect()}
    assert per == {"f.csv": 21, "g.csv": 40}


def test_records_across_many_splits(spark, folder):
    def snapshot():
        recs = csv_export.read_records(spark, folder)
        return (
            sorted(tuple(r) for r in recs.select("file_name", "record_no", "record_text", "field_count").collect()),
            sorted(tuple(r) for r in csv_export.row_numbers(spark, folder).collect()),
        )

    whole = snapshot()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        lines = csv_export.read_lines(spark, folder)
        assert lines.select("file_name", "_block").distinct().count() > 4
        assert snapshot() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.set("spark.sql.files.openCostInBytes", old_cost)
