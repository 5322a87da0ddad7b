"""Column expressions shared by every job.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation on the executors. Calendar helpers derive UTC dates and hours
arithmetically from epoch microseconds, so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category value that marks an item no dictionary tag could categorise.
UNKNOWN_CATEGORY = "_unknown_category_"

# Length limit of every text column of the base tables (in code points).
MAX_TEXT_LENGTH = 500

# Three-letter English weekday names, indexed by Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

# Host of a URL: scheme "://", optional user info up to '@', then a bracketed
# IPv6 literal or the text up to the first '/', '?', '#' or ':'.
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"

# Shape of an ISO-8601 instant: optional fraction and a 'Z' or +-HH:MM offset.
ISO_INSTANT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

# RFC-822 date after the optional weekday: day, month, year, time, numeric zone.
RFC822_PATTERN = "d MMM yyyy HH:mm[:ss] Z"

# Fixed offsets of the RFC-822 zone names (they never follow daylight saving).
RFC822_ZONES = {
    "UT": "+0000",
    "GMT": "+0000",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}
RFC822_SHAPE = (
    r"^(?:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), )?\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}(?::\d{2})? "
    r"(?:[+-]\d{4}|GMT|UT|[ECMP][SD]T)\z"
)

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def news_hash(title: Column | str, url: Column | str) -> Column:
    """Business key of an item: MD5 hex of the UTF-8 bytes of ``title || '_' || url``.

    Null when either part is null; nothing is trimmed or case-folded.
    """
    return F.md5(F.concat(_col(title), F.lit("_"), _col(url)))


def normalize_tag(tag: Column | str) -> Column:
    """Dictionary form of a tag: lower-cased, never trimmed."""
    return F.lower(_col(tag))


def tag_key(tag: Column | str) -> Column:
    """Dictionary key of a tag as written: MD5 hex of its UTF-8 bytes."""
    return F.md5(_col(tag))


def normalize_tags(tags: Column | str) -> Column:
    """Lower-case every element of a tag list, keeping order and nulls."""
    return F.transform(_col(tags), lambda t: F.lower(t))


def url_host(url: Column | str) -> Column:
    """Source identity of a URL: its host with case and ``www.`` kept.

    Port, user info and path are dropped; a bracketed IPv6 host keeps its
    brackets. Null when the text has no ``scheme://`` prefix or an empty host.
    """
    host = F.regexp_extract(_col(url), URL_HOST_PATTERN, 1)
    return F.when(host != "", host)


def parse_timestamp(text: Column | str) -> Column:
    """Publication-time text to an instant, or null when unreadable.

    Reads ISO-8601 with a 'Z' or offset, and RFC-822 with or without the
    weekday and with a numeric offset, GMT, UT or a North-American zone code.
    The shape is checked first, so nothing is read leniently.
    """
    t = _col(text)
    # Within the checked shape, Spark's own timestamp cast reads exactly this
    # ISO form (and rejects impossible dates) about twice as fast as a pattern.
    # Digits beyond the microsecond are cut.
    iso = F.when(t.rlike(ISO_INSTANT_SHAPE), F.regexp_replace(t, r"(\.\d{6})\d+", "$1").try_cast("timestamp"))
    rfc_body = F.regexp_replace(t, r"^[A-Za-z]{3}, ", "")
    zones = F.create_map(*[F.lit(x) for kv in RFC822_ZONES.items() for x in kv])
    zone_offset = F.try_element_at(zones, F.regexp_extract(rfc_body, r" ([A-Z]+)$", 1))
    numeric = F.when(
        zone_offset.isNotNull(), F.concat(F.regexp_replace(rfc_body, r" [A-Z]+$", ""), F.lit(" "), zone_offset)
    ).otherwise(rfc_body)
    rfc = F.when(t.rlike(RFC822_SHAPE), F.try_to_timestamp(numeric, F.lit(RFC822_PATTERN)))
    return F.coalesce(iso, rfc)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0 to 23) of an instant."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def weekday_name(date: Column | str) -> Column:
    """Three-letter English weekday name of a date (null stays null)."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.get(names, F.dayofweek(_col(date)) - 1)


def _utc_clock(ts: Column) -> tuple[Column, Column]:
    micros = F.unix_micros(ts)
    day_micros = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    seconds = F.floor(day_micros / F.lit(1_000_000))
    hh = F.lpad(F.floor(seconds / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(seconds, F.lit(3600)) / 60).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(seconds, F.lit(60)).cast("string"), 2, "0")
    clock = F.concat_ws(":", hh, mm, ss)
    return clock, F.pmod(micros, F.lit(1_000_000))


def format_iso_utc(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.fff|.ffffff]Z`` in UTC.

    The fraction appears only when non-zero: three digits when the
    microseconds are whole milliseconds, six otherwise.
    """
    ts = _col(ts)
    clock, frac = _utc_clock(ts)
    day = F.date_format(utc_date(ts), "yyyy-MM-dd")
    frac_text = (
        F.when(frac == 0, F.lit(""))
        .when(F.pmod(frac, F.lit(1000)) == 0, F.concat(F.lit("."), F.lpad((frac / 1000).cast("long").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    )
    return F.when(ts.isNotNull(), F.concat(day, F.lit("T"), clock, frac_text, F.lit("Z")))


def format_iso_seconds(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` in UTC, the raw layer's publication-time form."""
    ts = _col(ts)
    clock, _ = _utc_clock(ts)
    day = F.date_format(utc_date(ts), "yyyy-MM-dd")
    return F.when(ts.isNotNull(), F.concat(day, F.lit("T"), clock, F.lit("Z")))


def format_db_text(ts: Column | str) -> Column:
    """Database text form ``yyyy-MM-dd HH:mm:ss.SSS +0000`` in UTC, milliseconds truncated."""
    ts = _col(ts)
    clock, frac = _utc_clock(ts)
    day = F.date_format(utc_date(ts), "yyyy-MM-dd")
    millis = F.lpad(F.floor(frac / 1000).cast("string"), 3, "0")
    return F.when(ts.isNotNull(), F.concat(day, F.lit(" "), clock, F.lit("."), millis, F.lit(" +0000")))


def tags_to_json(tags: Column | str) -> Column:
    """Tag list as compact JSON text, case and order kept; a null list gives ``[]``."""
    return F.coalesce(F.to_json(_col(tags)), F.lit("[]"))


def complete_json(text: Column | str) -> Column:
    """The one JSON value that makes up the whole text, as a variant; null for anything else.

    Variants cannot hold an object that repeats a name; such texts give null too.
    """
    return F.when(_is_one_value(_col(text)), F.try_parse_json(_col(text)))


def _is_one_value(text: Column) -> Column:
    """Whether the whole text is one JSON value as far as its brackets and commas go.

    Spark's parser stops at the end of the first value, so the text is read as a
    field of an object in which another field follows, and as the one element of
    an array: nothing that follows a value fits both.
    """
    as_field = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit(',"end":1}'))) == F.array(F.lit("v"), F.lit("end"))
    return as_field & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)


def is_json_object(text: Column | str) -> Column:
    """Whether the whole text is one JSON object, whose objects may repeat a name."""
    t = _col(text)
    # Spark also reads single quotes and control characters, which JSON has neither in nor around its texts.
    around = F.regexp_replace(F.regexp_replace(t, r"(?s)\\.", ""), r'"[^"\x00-\x1F]*+"', "")
    strict = ~around.rlike(r"""["'\x00-\x08\x0B\x0C\x0E-\x1F]""")
    return F.coalesce(F.json_object_keys(t).isNotNull() & _is_one_value(t) & strict, F.lit(False))


def tags_from_json(text: Column | str) -> Column:
    """JSON text to a tag list; null unless the text is a JSON array of strings."""
    t = _col(text)
    shape = F.schema_of_variant(complete_json(t))
    return F.when(shape.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.from_json(t, "array<string>"))


def portion_number(file_name: Column | str) -> Column:
    """Portion of a landing file: the integer before the first '_', else null."""
    digits = F.regexp_extract(_col(file_name), r"^(\d+)_", 1)
    return F.when(digits != "", digits.try_cast("int"))


def is_active_category(category: Column | str) -> Column:
    """True when a dictionary category holds a character above U+0020.

    Empty text and text made only of characters up to U+0020 mean "pending";
    a no-break space counts as content.
    """
    return F.coalesce(_col(category).rlike(r"[^\x00-\x20]"), F.lit(False))


def text_length(text: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(text))
