"""The wide CSV export: files of comma-separated records, '"'-quoted with
doubled quotes inside, a quoted field possibly holding a line break.

Files are read as text lines, so a file is one scan task per split rather
than one whole-file record. Records are rebuilt from lines by quote parity (a
record ends on the line where its quote count becomes even); only records
spanning several lines are shuffled to be joined. Field counts are taken
outside quotes, and only records with the expected width are parsed into
fields, so the positional load and the quarantine of malformed records split
the non-empty records between them exactly.

Line order inside a file comes from the scan itself: the split's start
offset, then ``monotonically_increasing_id`` taken directly on the scan, which
follows the order of lines inside a split."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions.parsing import parse_decimal_text
from civicflow.schemas import RAW_COLUMNS, RAW_TEXT_COLUMNS

CSV_GLOB = "*.[cC][sS][vV]"
EXPORT_WIDTH = 53
# Reading many lines keeps line breaks inside quotes as they are written.
CSV_OPTIONS = {"escape": '"', "multiLine": "true", "lineSep": "\n"}

# 1-based CSV positions of the fifteen raw columns in the export layout.
EXPORT_POSITIONS = {
    "unique_key_str": 1,
    "created_date_str": 2,
    "closed_date_str": 3,
    "agency": 4,
    "agency_name": 5,
    "complaint_type": 6,
    "descriptor": 7,
    "location_type": 8,
    "incident_zip": 9,
    "incident_address": 10,
    "street_name": 11,
    "status": 19,
    "borough": 24,
    "latitude": 51,
    "longitude": 52,
}


def _quotes(c: str) -> F.Column:
    return F.length(c) - F.length(F.regexp_replace(c, '"', ""))


def read_lines(spark: SparkSession, folder: str, compressed: bool = False) -> DataFrame:
    """Lines of the ``.csv`` files (any letter case, not sub-folders) of
    ``folder`` with their file name and order; with ``compressed`` also those
    of ``.csv.gz`` files, each read by one task. Lines end at a line feed, so
    carriage returns inside quotes stay. A missing folder raises; a folder
    without CSV files gives no rows."""
    names = CSV_GLOB + "{,.gz}" if compressed else CSV_GLOB
    reader = spark.read.option("pathGlobFilter", names).option("recursiveFileLookup", "false")
    raw = reader.option("lineSep", "\n").text(folder)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )


def _split_offsets(per_split: DataFrame, cols: list[str]) -> DataFrame:
    """For each (file, split), the sums of ``cols`` over the file's earlier
    splits. One row per split, so the window is small next to the data."""
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return per_split.select(
        "file_name", "_block", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in cols]
    )


def _without_line_end(text: str | F.Column) -> F.Column:
    """A record without the carriage return of a Windows line end."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def assemble_records(lines: DataFrame) -> DataFrame:
    """Rebuilds records from lines: (file_name, record_no, record_text,
    nonempty_no). Record 0 is the header; ``nonempty_no`` numbers the
    non-empty records from 0. Lines inside a quoted field are joined with the
    line break they were split on.

    Work is done per input split: quote counts and record starts are running
    sums inside a split (a window no larger than the split), and the totals
    of earlier splits of the same file are added from a table with one row
    per split. Only records spanning several lines are shuffled to be joined."""
    in_split = Window.partitionBy("file_name", "_block").orderBy("_id")
    upto_prev = in_split.rowsBetween(Window.unboundedPreceding, -1)
    upto_here = in_split.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    q = lines.withColumn("_q", _quotes("line"))
    q = q.withColumn("_qb", F.coalesce(F.sum("_q").over(upto_prev), F.lit(0)))
    quote_offsets = _split_offsets(q.groupBy("file_name", "_block").agg(F.sum("_q").alias("_qs")), ["_qs"])
    marked = q.join(quote_offsets, ["file_name", "_block"])
    marked = marked.withColumn("_start", (F.col("_qs_before") + F.col("_qb")) % 2 == 0)
    marked = marked.withColumn("_empty", F.col("_start") & F.col("line").isin("", "\r"))
    marked = marked.withColumns(
        {
            "_s": F.sum(F.col("_start").cast("long")).over(upto_here),
            "_e": F.sum((F.col("_start") & ~F.col("_empty")).cast("long")).over(upto_here),
        }
    )
    counts = marked.groupBy("file_name", "_block").agg(
        F.sum(F.col("_start").cast("long")).alias("_ss"),
        F.sum((F.col("_start") & ~F.col("_empty")).cast("long")).alias("_es"),
    )
    numbered = marked.join(_split_offsets(counts, ["_ss", "_es"]), ["file_name", "_block"]).select(
        "file_name",
        "_block",
        "_id",
        "line",
        "_q",
        "_start",
        (F.col("_ss_before") + F.col("_s") - 1).alias("record_no"),
        (F.col("_es_before") + F.col("_e") - 1).alias("nonempty_no"),
    )
    single = F.col("_start") & (F.col("_q") % 2 == 0)
    whole = numbered.where(single).select("file_name", "record_no", _without_line_end("line").alias("record_text"), "nonempty_no")
    pieces = numbered.where(~single).groupBy("file_name", "record_no").agg(
        _without_line_end(
            F.concat_ws(
                "\n",
                F.transform(F.array_sort(F.collect_list(F.struct("_block", "_id", "line"))), lambda p: p["line"]),
            )
        ).alias("record_text"),
        F.min("nonempty_no").alias("nonempty_no"),
    )
    return whole.unionByName(pieces)


def field_count(record_text: str = "record_text") -> F.Column:
    """Fields of a record: commas outside quoted sections, plus one."""
    unquoted = F.regexp_replace(record_text, '"[^"]*"', "")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1).cast("int")


def read_records(spark: SparkSession, folder: str, compressed: bool = False) -> DataFrame:
    """Data records of a folder of CSV files: (file_name, record_no,
    record_text, field_count), header excluded."""
    recs = assemble_records(read_lines(spark, folder, compressed))
    return recs.where(F.col("record_no") > 0).withColumn("field_count", field_count())


def _fields_schema(width: int) -> str:
    return ", ".join(f"f{i} string" for i in range(1, width + 1))


def positional_fields(
    records: DataFrame, positions: dict[str, int] | None = None, width: int = EXPORT_WIDTH, keep: list[str] = ()
) -> DataFrame:
    """Records of exactly ``width`` fields to the fifteen raw columns: text
    fields as written (empty is NULL), coordinates as doubles when the text
    is a plain decimal number. ``keep`` names record columns carried along."""
    positions = positions or EXPORT_POSITIONS
    good = records.where(F.col("field_count") == width)
    parsed = good.withColumn("_f", F.from_csv("record_text", _fields_schema(width), CSV_OPTIONS))

    def text(name: str) -> F.Column:
        return F.nullif(F.col("_f")[f"f{positions[name]}"], F.lit(""))

    cols = [text(c).alias(c) for c in RAW_TEXT_COLUMNS]
    cols += [parse_decimal_text(text(c)).alias(c) for c in ("latitude", "longitude")]
    return parsed.select(*cols, *keep)


def positional_load(spark: SparkSession, folder: str, positions: dict[str, int] | None = None) -> DataFrame:
    """The bulk load: every well-formed data record of the folder's CSV files
    as a raw landing row; malformed and empty records are skipped."""
    return positional_fields(read_records(spark, folder), positions).select(*RAW_COLUMNS)


def malformed_records(spark: SparkSession, folder: str, width: int = EXPORT_WIDTH) -> DataFrame:
    """Non-empty data records whose field count is not ``width``."""
    recs = read_records(spark, folder)
    return recs.where((F.col("record_text") != "") & (F.col("field_count") != width)).select(
        "file_name", "record_no", "field_count", "record_text"
    )


def directory_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV file of the folder: its non-empty data records, 0 for a file
    that holds only a header."""
    recs = assemble_records(read_lines(spark, folder))
    data = (F.col("record_no") > 0) & (F.col("record_text") != "")
    return recs.groupBy("file_name").agg(F.count_if(data).alias("records"))


def numbered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty data records with their 1-based number in the file (header
    and empty records take no number)."""
    recs = read_records(spark, folder).where(F.col("record_text") != "")
    return recs.withColumn("row_number_in_file", F.col("nonempty_no").cast("long"))


def _unquote(field: F.Column) -> F.Column:
    return F.when(
        field.rlike(r'(?s)\A".*"\z'), F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    ).otherwise(field)


def first_field(record_text: str = "record_text") -> F.Column:
    """A record's first field as written (unquoted; '' when empty)."""
    return _unquote(F.regexp_extract(record_text, r'^("(?:[^"]++|"")*+"|[^,]*)', 1))


def row_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, row_number_in_file, unique_key_str = first field as written)."""
    recs = numbered_records(spark, folder)
    return recs.select("file_name", "row_number_in_file", first_field().alias("unique_key_str"))


# A comma and the field after it: plain and quoted sections. A quote that is
# never closed runs to the end. Nothing is tried twice, so length is no limit.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def split_fields(record_text: str = "record_text") -> F.Column:
    """All fields of a record as text, unquoted (doubled quotes made single);
    empty fields stay ''."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record_text), F.lit(_FIELD), F.lit(1))
    return F.transform(fields, _unquote)


def payload_documents(spark: SparkSession, folder: str, load_date: dt.date | None = None) -> DataFrame:
    """Each non-empty data record as one JSON document mapping every header
    name to its field text, with load date, file name and row number. Of a
    repeated header name the last field counts. Empty fields stay ''; in a short record the missing names map to null; in a
    long record the extra values form a list under the key 'null'."""
    recs = numbered_records(spark, folder)
    heads = assemble_records(read_lines(spark, folder)).where(F.col("record_no") == 0)
    heads = heads.select("file_name", split_fields().alias("names"))
    named_later = lambda i: F.array_contains(F.slice("names", i + 1, F.size("names")), F.get("names", i - 1))
    heads = heads.withColumn("_places", F.filter(F.sequence(F.lit(1), F.size("names")), lambda i: ~named_later(i)))
    j = recs.join(heads, "file_name").withColumn("_vals", split_fields())
    width = F.size("names")
    named = F.to_json(
        F.map_from_arrays(
            F.transform("_places", lambda i: F.get("names", i - 1)), F.transform("_places", lambda i: F.get("_vals", i - 1))
        )
    )
    extra = F.slice("_vals", width + 1, F.greatest(F.size("_vals") - width, F.lit(1)))
    with_extra = F.concat(F.expr("substring(" + "_named" + ", 1, length(_named) - 1)"), F.lit(',"null":'), F.to_json(extra), F.lit("}"))
    doc = F.when(F.size("_vals") > width, with_extra).otherwise(F.col("_named"))
    day = F.lit(load_date).cast("date") if load_date else F.current_date()
    return j.withColumn("_named", named).select(
        day.alias("load_date"),
        "file_name",
        "row_number_in_file",
        F.parse_json(doc).alias("raw_payload"),
    )
