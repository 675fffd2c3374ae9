"""Pages of the paged JSON feed: validation, choice of the pages that count,
and flattening of their records into raw landing rows.

A page is one stored response: (page_id, feed, fetch_day, page_offset,
page_limit, fetched_at, http_status, body). Bodies are parsed with the JVM's
JSON functions; a page is one row, so a large page is handled by one task and
pages spread over all tasks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.parsing import iso_to_us_text, parse_numeric_text
from civicflow.schemas import RAW_COLUMNS

VERDICTS = ("ok", "http_error", "no_body", "not_json", "not_array")

# Raw text columns fed by the record field of the same name (the key is
# 'unique_key' in the feed, 'unique_key_str' in the landing table).
_TEXT_FIELDS = {
    "unique_key_str": "unique_key",
    "agency": "agency",
    "agency_name": "agency_name",
    "complaint_type": "complaint_type",
    "descriptor": "descriptor",
    "location_type": "location_type",
    "incident_zip": "incident_zip",
    "incident_address": "incident_address",
    "street_name": "street_name",
    "status": "status",
    "borough": "borough",
}


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Adds ``verdict`` and ``records`` (array length for 'ok' pages).

    'http_error' when the status is not 200, else 'no_body' when the body is
    NULL, else 'ok' for a JSON array, 'not_array' for other valid JSON and
    'not_json' for text that does not parse (a cut-off array included)."""
    body = F.col("body")
    length = F.json_array_length(body)
    # as a member's value, a body followed by anything else does not parse
    whole = F.size(F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}")))) == 1
    is_json = whole & (F.expr("try_parse_json(body)").isNotNull() | F.json_object_keys(body).isNotNull())
    verdict = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(body.isNull(), F.lit("no_body"))
        .when(length.isNotNull() & whole, F.lit("ok"))
        .when(is_json, F.lit("not_array"))
        .otherwise(F.lit("not_json"))
    )
    return pages.withColumn("verdict", verdict).withColumn(
        "records", F.when(F.col("verdict") == "ok", length.cast("long"))
    )


def ok_pages(pages: DataFrame) -> DataFrame:
    """Status-200 pages whose body is a JSON array."""
    return page_verdicts(pages).where(F.col("verdict") == "ok")


def counted_pages(pages: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Per (feed, fetch_day, page_offset), the valid page fetched last; failed,
    cut or non-array responses never count. ``day`` limits to one fetch day
    (a pushed-down filter on the stored pages).

    The winner is a grouped ``max`` of (fetched_at, page_id), combined
    map-side, so an offset retried many times costs one row per task; the
    pages themselves are then kept by a semi-join on their unique id."""
    if day is not None:
        pages = pages.where(F.col("fetch_day") == F.lit(day).cast("date"))
    valid = ok_pages(pages)
    latest = valid.groupBy("feed", "fetch_day", "page_offset").agg(
        F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id")
    )
    return valid.join(latest.select("page_id"), "page_id", "left_semi")


# A location written as text that begins with a brace or an escaped character.
_LOCATION_TEXT = r'"location"\s*:\s*"\s*[{\\]'


def _without_location_text(records: Column) -> Column:
    """The page's records, ``location`` kept only where it is a JSON object."""
    elements = F.from_json("body", "array<string>")
    typed = F.transform(elements, lambda e: F.from_json(e, "location map<string,string>")["location"])
    return F.zip_with(
        records,
        typed,
        lambda record, location: F.when(location.isNotNull(), record).otherwise(
            F.map_filter(record, lambda name, _: name != "location")
        ),
    )


def page_records(pages: DataFrame, keep_text: bool = False) -> DataFrame:
    """One row per object element of each page: the page columns, ``position``
    (1-based in its array) and ``rec`` (its fields as a text map; a nested
    object stays JSON text). Non-object elements are skipped but keep their
    place in the numbering. ``keep_text`` also keeps ``element``, the
    object's JSON text.

    A page whose elements are all objects is parsed once, straight to maps;
    only pages mixing in other values are parsed element by element. A
    ``location`` that is text holding JSON, and so would look like an object in
    ``rec``, is left out of it."""
    cols = [c for c in pages.columns if c != "body"]
    if keep_text:
        exploded = pages.select(*cols, F.posexplode(F.from_json("body", "array<string>")).alias("_pos", "element"))
        exploded = exploded.withColumn("rec", F.from_json("element", "map<string,string>"))
    else:
        maps = F.coalesce(
            F.from_json("body", "array<map<string,string>>"),
            F.transform(F.from_json("body", "array<string>"), lambda e: F.from_json(e, "map<string,string>")),
        )
        maps = F.when(F.col("body").rlike(_LOCATION_TEXT), _without_location_text(maps)).otherwise(maps)
        exploded = pages.select(*cols, F.posexplode(maps).alias("_pos", "rec"))
    return (
        exploded.where(F.col("rec").isNotNull())
        .withColumn("position", (F.col("_pos") + 1).cast("long"))
        .drop("_pos")
    )


def _field(name: str) -> Column:
    return F.col("rec")[name]


def coordinates(rec: str = "rec") -> tuple[Column, Column, Column]:
    """(source, latitude, longitude) of a record: the flat pair when both keys
    exist, even with null values; otherwise the nested ``location`` object;
    otherwise none. Each value parses alone: a number or numeric string, else
    NULL."""
    m = F.col(rec)
    flat = F.map_contains_key(m, "latitude") & F.map_contains_key(m, "longitude")
    loc = F.from_json(m["location"], "map<string,string>")
    source = F.when(flat, F.lit("flat")).when(loc.isNotNull(), F.lit("location")).otherwise(F.lit("none"))
    lat = F.when(flat, parse_numeric_text(m["latitude"])).when(loc.isNotNull(), parse_numeric_text(loc["latitude"]))
    lon = F.when(flat, parse_numeric_text(m["longitude"])).when(loc.isNotNull(), parse_numeric_text(loc["longitude"]))
    return source, lat, lon


def flatten(records: DataFrame) -> DataFrame:
    """Records to the fifteen raw landing columns plus ``page_id``: dates
    rewritten to the landing text format ('' when missing or unparsable),
    coordinates from the flat pair or the location object."""
    _, lat, lon = coordinates()
    cols = {
        "unique_key_str": _field("unique_key"),
        "created_date_str": iso_to_us_text(_field("created_date")),
        "closed_date_str": iso_to_us_text(_field("closed_date")),
    }
    cols.update({raw: _field(name) for raw, name in _TEXT_FIELDS.items() if raw not in cols})
    cols.update({"latitude": lat, "longitude": lon})
    return records.select(*[cols[c].alias(c) for c in RAW_COLUMNS], F.col("page_id"))


def coordinate_sources(records: DataFrame) -> DataFrame:
    """Per record: page_id, position, where its coordinates came from, and them."""
    source, lat, lon = coordinates()
    return records.select("page_id", "position", source.alias("source"), lat.alias("latitude"), lon.alias("longitude"))


def _string_field(name: str) -> Column:
    """The record's field when it is a JSON string, else NULL (needs the
    records' ``element`` text)."""
    value = F.expr(f"try_variant_get(try_parse_json(element), '$.{name}', 'variant')")
    return F.when(F.schema_of_variant(value) == "STRING", _field(name))


def iso_datetimes(records: DataFrame) -> DataFrame:
    """Per record: the raw ISO creation and closing texts and their landing-format rewrites."""
    return records.select(
        "page_id",
        "position",
        _string_field("created_date").alias("created_iso"),
        _string_field("closed_date").alias("closed_iso"),
        iso_to_us_text(_field("created_date")).alias("created_us"),
        iso_to_us_text(_field("closed_date")).alias("closed_us"),
    )


def day_rows(pages: DataFrame, day: dt.date | str) -> DataFrame:
    """Flattened raw rows of one fetch day's counted pages."""
    return flatten(page_records(counted_pages(pages, day)))


def day_file_name(day: dt.date | str) -> str:
    """The landing file name of one feed day, 'API_yyyyMMdd.json'."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return f"API_{d.strftime('%Y%m%d')}.json"


def payload_documents(pages: DataFrame, day: dt.date | str) -> DataFrame:
    """Each record of one day's counted pages as a whole JSON document, with
    the target day as load date, the day file name and its 1-based number per
    feed in (page_offset, position) order.

    Numbers come from a running count of records over each feed's pages (one
    row per page) plus the record's rank inside its page, so no window ever
    holds more than one page of records."""
    recs = page_records(counted_pages(pages, day), keep_text=True)
    in_page = Window.partitionBy("page_id").orderBy("position")
    recs = recs.withColumn("_rank", F.row_number().over(in_page))
    per_page = recs.groupBy("feed", "page_id", "page_offset").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("feed").orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1)
    per_page = per_page.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = recs.join(per_page.select("page_id", "_start"), "page_id")
    return numbered.select(
        F.lit(day).cast("date").alias("load_date"),
        F.lit(day_file_name(day)).alias("file_name"),
        "feed",
        (F.col("_start") + F.col("_rank")).cast("long").alias("row_number_in_file"),
        F.expr("try_parse_json(element)").alias("raw_payload"),
    )


def paging_completeness(pages: DataFrame) -> DataFrame:
    """Per (feed, fetch_day): counted pages and their records, whether paging
    reached the end of the day (offsets 0, L, 2L, ... all present up to the
    last, and the last page short), and the failed requests."""
    ok = F.col("verdict") == "ok"
    # pages shrink to these few columns before the shuffle; bodies are parsed once
    offsets = page_verdicts(pages).groupBy("feed", "fetch_day", "page_offset").agg(
        F.count_if(~ok).alias("_failed"),
        F.max(F.when(ok, F.struct("fetched_at", "page_id", "page_limit", "records"))).alias("_page"),
    )
    offsets = offsets.select("*", F.when(F.col("_page").isNotNull(), F.col("page_offset")).alias("_offset"))
    j = offsets.groupBy("feed", "fetch_day").agg(
        F.sum("_failed").alias("failed_requests"),
        F.count("_page").alias("pages"),
        F.sum("_page.records").alias("records"),
        F.max("_offset").alias("_last"),
        F.max_by("_page.page_limit", "_offset").alias("_limit"),
        F.max_by("_page.records", "_offset").alias("_last_records"),
        F.count_if(F.col("_offset") % F.col("_page.page_limit") != 0).alias("_misaligned"),
    )
    complete = (
        (F.col("_limit") > 0)
        & (F.col("_misaligned") == 0)
        & (F.col("pages") == F.col("_last") / F.col("_limit") + 1)
        & (F.col("_last_records") < F.col("_limit"))
    )
    return j.select(
        "feed",
        "fetch_day",
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
        F.col("failed_requests").cast("long").alias("failed_requests"),
    )


def status_changes(pages: DataFrame) -> DataFrame:
    """A change log of record status over repeated fetches: one row per
    consecutive pair of a key's observations (by fetch time) whose statuses
    differ, NULL compared as a value."""
    recs = page_records(ok_pages(pages))
    obs = recs.select(
        _field("unique_key").alias("unique_key"), "fetched_at", _field("status").alias("status")
    ).where(F.col("unique_key").isNotNull()).distinct()
    w = Window.partitionBy("unique_key").orderBy("fetched_at", F.col("status").asc_nulls_first())
    prev = obs.withColumn("old_status", F.lag("status").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    return prev.where(~F.col("_first") & ~F.col("old_status").eqNullSafe(F.col("status"))).select(
        "unique_key", F.col("fetched_at").alias("changed_at"), "old_status", F.col("status").alias("new_status")
    )
