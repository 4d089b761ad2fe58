"""Date and month expressions. All use UTC, regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia.functions.expressions import ColumnOrName, let
from vacantia.functions.numbers import first_integer
from vacantia.functions.text import trim

# Timestamp format with an explicit offset, so values are unambiguous in any time zone.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_SECONDS_PER_DAY = 86_400
_EARLIEST_POSTING = date(1900, 1, 1)
# Larger ages fall before the earliest posting date and could overflow date arithmetic.
_OLDEST_AGE = 100_000

_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?"

# Applied in order: add date hyphens, add colons before minutes and seconds, fill in seconds, replace a decimal comma.
_ISO_NORMALIZATION_RULES = (
    (r"^(\d{4})(\d\d)(\d\d)(?=T|\z)", "$1-$2-$3"),
    (r"^.{10}T\d\d(?=\d\d)", "$0:"),
    (r"^.{10}T\d\d:\d\d(?=\d\d)", "$0:"),
    (r"^.{11}\d\d:\d\d(?!:)", "$0:00"),
    (r"^(.{19}),", "$1."),
)


def _to_timestamp(text: Column, offset: str) -> Column:
    """Validate the format and cast to a timestamp, defaulting to UTC.

    A plain cast would accept many more formats and use the session time zone when the offset is missing.
    """
    return (
        F.when(text.rlike(rf"^{_DAY}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(rf"^{_DAY}{_TIME}(?:Z|{offset})\z"), text)
        .when(text.rlike(rf"^{_DAY}{_TIME}\z"), F.concat(text, F.lit("Z")))
        .try_cast("timestamp")
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` with optional ``HH:mm:ss``, fractional seconds and offset; return null otherwise."""
    return _to_timestamp(trim(text), offset=r"[+-]\d\d:\d\d")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp like ``parse_timestamp``, accepting additional ISO 8601 variants.

    Supports the basic format (no separators), times without seconds, a decimal comma, and offsets like +0530 or +05.
    """
    normalized = trim(text)
    for pattern, replacement in _ISO_NORMALIZATION_RULES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return let(
        normalized,
        lambda iso_text: _to_timestamp(iso_text, offset=r"[+-]\d\d(?::?\d\d)?"),
    )


def _utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def _utc_midnight(day: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * _SECONDS_PER_DAY)


def _format_month(day: Column) -> Column:
    return F.substring_index(day.cast("string"), "-", 2)


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return _format_month(_utc_date(timestamp))


def month_number(month: ColumnOrName) -> Column:
    """Convert ``yyyy-MM`` to a month index for arithmetic; return null if the month is invalid."""
    first_day = F.concat(month, F.lit("-01")).try_cast("date")
    return F.year(first_day) * 12 + F.month(first_day) - 1


def month_label(index: Column) -> Column:
    """Format a month index as ``yyyy-MM``; the inverse of ``month_number``."""
    return _format_month(
        F.make_date(
            F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1)
        )
    )


def resolve_posting_age(text: ColumnOrName, as_of: date) -> Column:
    """Parse "17 days ago", "a month ago" or a ``yyyy-MM-dd`` date into a struct (posted_date, date_rule).

    Ages are relative to midnight UTC on ``as_of`` rather than the current time, so reruns are deterministic.
    Unparseable text and dates before 1900 fall back to ``as_of``, with the rule ``default``.
    """
    lower_text = F.lower(text)
    as_of_date = F.lit(as_of)
    age = F.least(F.coalesce(first_integer(text), F.lit(1)), F.lit(_OLDEST_AGE)).cast(
        "int"
    )

    def build_result(timestamp: Column, rule: str) -> Column:
        return F.struct(timestamp.alias("posted_date"), F.lit(rule).alias("date_rule"))

    parsed = (
        F.when(
            lower_text.contains("day"),
            build_result(_utc_midnight(F.date_sub(as_of_date, age)), "days"),
        )
        .when(
            lower_text.contains("month"),
            build_result(_utc_midnight(F.add_months(as_of_date, -age)), "months"),
        )
        .when(
            lower_text.contains("year"),
            build_result(_utc_midnight(F.add_months(as_of_date, -12 * age)), "years"),
        )
        .when(
            trim(text).rlike(f"^{_DAY}"),
            build_result(parse_iso_timestamp(text), "absolute"),
        )
    )
    earliest = _utc_midnight(F.lit(_EARLIEST_POSTING))
    default = build_result(_utc_midnight(as_of_date), "default")
    return let(
        parsed,
        lambda result: F.when(result["posted_date"] >= earliest, result).otherwise(
            default
        ),
    )
