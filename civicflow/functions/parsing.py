"""Parsing, cleaning and formatting expressions.

Every timestamp here is a wall-clock ``timestamp_ntz``. Parsing takes the
text's own fields, and formatting reads the fields back, so no expression
depends on the session time zone (a wall-clock time inside a daylight-saving
gap stays what it says).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing text format: month/day/year hour:minute:second AM|PM, 12-hour clock,
# month, day and hour with one or two digits.
_US_TIMESTAMP = r"^\d{1,2}/\d{1,2}/\d{4} (?:0?[1-9]|1[0-2]):\d{2}:[0-5]\d [AP]M\z"

# Feed format: ISO date or date-time with optional seconds, fraction and a
# trailing 'Z' or numeric offset (the offset is ignored, not applied).
_ISO_TIMESTAMP = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::([0-5]\d)(?:\.\d+)?)?)?"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?\z"
)

# A plain decimal number: optional sign, digits with an optional fraction.
_PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
# A JSON number or numeric string: as above, with an optional exponent.
_NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_request_key(text: Column | str) -> Column:
    """Request key from its text: a decimal number (spaces, leading zeros and
    an exponent allowed) rounded half away from zero; NULL when the text is
    not a number or the value does not fit in 64 bits."""
    return _col(text).try_cast("decimal(38,0)").try_cast("bigint")


def parse_us_timestamp(text: Column | str) -> Column:
    """``M/d/yyyy h:mm:ss AM|PM`` to a wall-clock timestamp, NULL when the text
    does not match or names no real date or time.

    Most jobs parse every landed row, some of them in several columns, so the
    text is only cut and put together again for one cast."""
    t = _col(text)
    date = F.substring_index(t, " ", 1)
    month_day = F.replace(F.substring_index(date, "/", 2), F.lit("/"), F.lit("-"))
    clock = F.substring_index(F.substring_index(t, " ", 2), " ", -1)
    on_12h_clock = F.concat(F.right(date, F.lit(4)), F.lit("-"), month_day, F.lit(" "), clock).try_cast("timestamp_ntz")
    twelve, pm = F.contains(t, F.lit(" 12:")), F.endswith(t, F.lit("PM"))
    shift = F.when(twelve & ~pm, F.expr("interval '-12' hour")).when(~twelve & pm, F.expr("interval '12' hour"))
    return F.when(t.rlike(_US_TIMESTAMP), on_12h_clock + shift.otherwise(F.expr("interval '0' hour")))


def us_text(ts: Column | str) -> Column:
    """Wall-clock timestamp to ``MM/dd/yyyy hh:mm:ss AM|PM``; NULL stays NULL."""
    t = _col(ts)
    h = F.hour(t)
    hour12 = F.when(h % 12 == 0, F.lit(12)).otherwise(h % 12)
    ampm = F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.when(
        t.isNotNull(),
        F.format_string(
            "%02d/%02d/%04d %02d:%02d:%02d %s",
            F.month(t),
            F.dayofmonth(t),
            F.year(t),
            hour12,
            F.minute(t),
            F.second(t),
            ampm,
        ),
    )


def iso_to_us_text(text: Column | str) -> Column:
    """ISO date or date-time text to the landing format, taken from the text's
    own fields: fractions dropped, 'Z' or an offset ignored, a bare date is
    midnight. Missing, empty or unparsable input gives ``''``, never NULL.

    One regular-expression check, then fixed-position fields (the ISO shape
    fixes where each field sits)."""
    t = _col(text)

    def num(pos: int, present: Column | None = None) -> Column:
        value = F.substring(t, pos, 2 if pos > 1 else 4).try_cast("int")
        return value if present is None else F.when(present, value).otherwise(F.lit(0))

    has_time = F.substring(t, 11, 1).isin("T", " ")
    has_seconds = F.substring(t, 17, 1) == ":"
    ts = F.try_make_timestamp_ntz(
        num(1), num(6), num(9), num(12, has_time), num(15, has_time), num(18, has_time & has_seconds)
    )
    return F.when(t.rlike(_ISO_TIMESTAMP), F.coalesce(us_text(ts), F.lit(""))).otherwise(F.lit(""))


def parse_decimal_text(text: Column | str) -> Column:
    """A plain decimal number as a double; NULL for any other text."""
    t = _col(text)
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast("double"))


def parse_numeric_text(text: Column | str) -> Column:
    """A JSON number or numeric string as a double; NULL for anything else."""
    t = _col(text)
    return F.when(t.rlike(_NUMERIC_TEXT), F.trim(t).try_cast("double"))


def response_hours(created_at: Column | str, closed_at: Column | str) -> Column:
    """Whole elapsed seconds from creation to closing, in hours; negative when
    the closing time is earlier, NULL when either side is NULL."""
    seconds = (_col(closed_at) - _col(created_at)).cast("long")
    return seconds / F.lit(3600.0)


def closed_by_timestamp(closed_at: Column | str) -> Column:
    """Backfill rule: closed when the closing time parsed; never NULL."""
    return _col(closed_at).isNotNull()


def closed_by_status(status: Column | str) -> Column:
    """Status rule: closed when the status is exactly 'Closed'; never NULL."""
    return _col(status).eqNullSafe(F.lit("Closed"))


def clean_borough(borough: Column | str) -> Column:
    """The last run of non-space characters that ends the text, so
    'STATEN ISLAND' gives 'ISLAND' and '03 BRONX' gives 'BRONX'. NULL for
    NULL, empty text or text ending in an ASCII space. Only U+0020 splits."""
    return F.nullif(F.substring_index(_col(borough), " ", -1), F.lit(""))


# Map labels of the cleaned borough values, for the dashboard map.
BOROUGH_LABELS = {
    "BRONX": "Bronx, New York City, USA",
    "BROOKLYN": "Brooklyn, New York City, USA",
    "MANHATTAN": "Manhattan, New York City, USA",
    "QUEENS": "Queens, New York City, USA",
    "ISLAND": "Staten Island, New York City, USA",
}


def borough_label(borough: Column | str, labels: dict[str, str] | None = None) -> Column:
    """Map label of a cleaned borough; other values (NULL too) pass through."""
    b = _col(borough)
    expr = None
    for key, label in (labels or BOROUGH_LABELS).items():
        expr = (F.when(b == key, F.lit(label)) if expr is None else expr.when(b == key, F.lit(label)))
    return expr.otherwise(b)


def zip5(zip_text: Column | str) -> Column:
    """Five-digit postal code: ASCII spaces trimmed, five digits optionally
    followed by '-' and four digits; '00000' and anything else give NULL."""
    z = F.trim(_col(zip_text), F.lit(" "))
    five = F.substring(z, 1, 5)
    return F.when(z.rlike(r"^[0-9]{5}(-[0-9]{4})?$") & (five != "00000"), five)


def midnight(d: Column | str) -> Column:
    """Midnight of a date as a wall-clock timestamp."""
    return _col(d).cast("timestamp_ntz")
