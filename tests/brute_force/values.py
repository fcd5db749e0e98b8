"""Strict parsing helpers for JSON values, strings and timestamps."""

import hashlib
import json
import re
from collections import defaultdict
from datetime import date, datetime, timedelta

NOT_JSON = object()
EPOCH = datetime(1970, 1, 1)
WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
ISO_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?", re.ASCII
)


def parse_json(content):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        text = content.decode() if isinstance(content, bytes) else content
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return NOT_JSON


def get(obj, key, expected_type=None):
    """Return a JSON object's field, or None if missing or not exactly `expected_type` (if set)."""
    value = obj.get(key) if type(obj) is dict else None
    return value if expected_type is None or type(value) is expected_type else None


def get_id(obj, key):
    value = get(obj, key)
    return str(value) if type(value) in (str, int) else None


def get_timestamp(obj, key):
    return parse_iso_timestamp(get(obj, key, str))


def trim(text):
    return text.strip(WHITESPACE)


def blank(text):
    return text is None or trim(text) == ""


def parse_iso_timestamp(text, zone_required=False):
    if text is None or not ISO_TIMESTAMP_PATTERN.fullmatch(text):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    if timestamp.tzinfo is None:
        return None if zone_required else timestamp
    return timestamp.replace(tzinfo=None) - timestamp.utcoffset()


def parse_date(text, pattern=r"\d{4}-\d\d-\d\d"):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(pattern, text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def parse_compact_date(text):
    return parse_date(text, r"\d{8}")


def from_millis(millis):
    try:
        return None if millis is None else EPOCH + timedelta(milliseconds=millis)
    except OverflowError:
        return None


def micros(duration):
    return duration // timedelta(microseconds=1)


def to_local_date(timestamp):
    return (timestamp + timedelta(hours=7)).date()


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def group_by_key(items, key):
    """Group items by key, preserving input order within each group."""
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def pick(row, *columns):
    return {column: getattr(row, column) for column in columns}
