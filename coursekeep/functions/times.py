"""Strict date and timestamp parsing. Timestamps are TIMESTAMP_NTZ values in UTC.

Nothing here depends on the session's time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursekeep.functions.common import bind_once
from coursekeep.functions.text import replaced

SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_FIRST_MILLIS = -62_135_596_800_000
_LAST_MILLIS = 253_402_300_799_999

_DAY_OF_ANY_YEAR = (
    "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])-(?:29|30)"
    "|(?:0[13578]|1[02])-31"
)
_LEAP_YEAR = "[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME_OF_DAY = f"[T ]{_HOUR_MINUTE}(?::[0-5][0-9](?:[.][0-9]+)?)?"
_ZONE = f"(?:Z|[+-]{_HOUR_MINUTE})"

# Patterns for a valid YYYY-MM-DD calendar date, and for one with an optional time of day and zone.
VALID_DATE = f"(?!0000)(?:[0-9]{{4}}-(?:{_DAY_OF_ANY_YEAR})|(?:{_LEAP_YEAR})-02-29)"
ISO_TIME = f"{VALID_DATE}(?:{_TIME_OF_DAY}{_ZONE}?)?"
ZONED_ISO_TIME = f"{VALID_DATE}{_TIME_OF_DAY}{_ZONE}"


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    utc = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return F.lit(utc.isoformat()).cast("timestamp_ntz")


def parse_iso_timestamp(text: Column, *, zone_required: bool = False) -> Column:
    """Parse an ISO timestamp, returning null for invalid input."""
    pattern = ZONED_ISO_TIME if zone_required else ISO_TIME
    return parse_validated_iso_timestamp(F.regexp_extract(text, rf"\A{pattern}\z", 0))


def parse_validated_iso_timestamp(text: Column) -> Column:
    """Parse a string known to be either an ISO timestamp or empty. The zone defaults to UTC."""

    def parse_to_utc(iso: Column) -> Column:
        suffix = iso.substr(-6, 6)
        has_offset = suffix.startswith("+") | suffix.like("-__:__")
        offset = suffix.try_cast("interval hour to minute")
        local_timestamp = F.left(iso, F.length(iso) - 6).try_cast("timestamp_ntz")
        utc_timestamp = replaced(iso, {"Z": ""}).try_cast("timestamp_ntz")
        return F.when(has_offset, local_timestamp - offset).when(
            iso != "", utc_timestamp
        )

    return bind_once(text, parse_to_utc)


def parse_iso_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string, returning null unless it is a valid calendar date."""
    return F.regexp_extract(text, rf"\A{VALID_DATE}\z", 0).try_cast("date")


def parse_compact_date(text: Column) -> Column:
    """Parse a YYYYMMDD string, returning null unless it is a valid calendar date."""
    return parse_iso_date(F.regexp_replace(text, r"(?s)\A(....)(..)", "$1-$2-"))


def format_compact_date(day: Column) -> Column:
    """Format a date as YYYYMMDD."""
    return replaced(day.cast("string"), {"-": ""})


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as an ISO string with a +00:00 offset."""
    return F.concat(replaced(timestamp.cast("string"), {" ": "T"}), F.lit("+00:00"))


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as an ISO string with a Z suffix."""
    return replaced(format_iso_timestamp(timestamp), {"+00:00": "Z"})


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""

    def to_timestamp(value: Column) -> Column:
        timestamp = F.timestamp_add("MILLISECOND", value, timestamp_literal(EPOCH))
        return F.when(value.between(_FIRST_MILLIS, _LAST_MILLIS), timestamp)

    return bind_once(millis, to_timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18, 6)")


def epoch_millis(timestamp: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return F.floor(seconds_between(timestamp_literal(EPOCH), timestamp) * 1000).cast(
        "bigint"
    )


def local_date(timestamp: Column, time_zone: str) -> Column:
    """Return the date of a UTC timestamp in the given time zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), timestamp).cast("date")


def timestamp_at_local_hour(day: Column, hour: int, time_zone: str) -> Column:
    """Return the UTC timestamp for a local date and hour in the given time zone."""
    local_timestamp = F.timestamp_add("HOUR", F.lit(hour), day.cast("timestamp_ntz"))
    return F.convert_timezone(F.lit(time_zone), F.lit("UTC"), local_timestamp)
