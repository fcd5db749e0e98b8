"""Strictly typed accessors for JSON stored as VARIANT.

Spark's casts coerce ``true``, ``1.0`` and ``"1"`` to the integer 1. These accessors return null
unless the value has exactly the requested JSON type. A missing key is SQL null; JSON null is not.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursekeep.functions import times
from coursekeep.functions.common import first_match, bind_once

# Casting to this type returns null for objects and scalars without parsing them, which makes it the
# cheapest element type when only an array's length or an object's keys are needed.
SKIP_PARSE_TYPE = "ARRAY<BOOLEAN>"

# Maps each JSON type to the prefixes of the corresponding SQL type names.
TYPE_TAGS = {
    "null": ("VOID",),
    "boolean": ("BOOL",),
    "integer": ("BIGI",),
    "float": ("DECI", "DOUB"),
    "string": ("STRI",),
    "array": ("ARRA",),
    "object": ("OBJE",),
}
TAG_LENGTH = 4

# Parser limits on nesting depth and number length. Keys are also limited to 50,000 characters, and
# total size to the VARIANT size limit. Spark parses nested values recursively.
MAX_DEPTH = 1500
MAX_NUMBER_LENGTH = 100_000

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(MAX_DEPTH + 1),
    "maxNumLen": str(MAX_NUMBER_LENGTH),
    "maxStringLen": str(2**31 - 1),
}
# RFC 8259 grammar. In containers, \x01 is the placeholder for a string and \x02 for other values.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|true|false|null"
_FLAT_CONTAINER = r"\[(?:[\x01\x02](?:,[\x01\x02])*+)?+\]|\{(?:\x01:[\x01\x02](?:,\x01:[\x01\x02])*+)?+\}"


def parse(content: Column) -> Column:
    """Parse bytes or text as VARIANT; return null unless it is exactly one valid UTF-8 JSON value.

    Spark ignores anything after the first value. To detect trailing content, the input is wrapped
    in an array whose second element, the input's checksum, must be parsed back unchanged.
    JSON over the parser limits also returns null; use ``exceeds_parser_limits`` to distinguish it
    from malformed JSON.
    """
    source = content.cast("string")
    checksum = F.crc32(content.cast("binary")).cast("string")
    wrapped = F.concat(F.lit("["), source, F.lit(","), checksum, F.lit("]"))

    def verify_and_unwrap(pair: Column) -> Column:
        return F.when(
            (F.size(pair) == 2) & (F.to_json(F.get(pair, 1)) == checksum),
            F.get(pair, 0),
        )

    pair = F.from_json(wrapped, "ARRAY<VARIANT>", _STRICT_PARSE_OPTIONS)
    return F.when(F.is_valid_utf8(source), bind_once(pair, verify_and_unwrap))


def exceeds_parser_limits(unparsed: Column) -> Column:
    """Check whether content rejected by ``parse`` is nevertheless valid JSON.

    Strings and scalars are replaced with placeholders, then containers holding only placeholders
    are collapsed repeatedly. Valid JSON reduces to a single placeholder. For containers with more
    than ``MAX_DEPTH`` nested levels, only the bracket counts are checked.
    """
    source = unparsed.cast("string")

    def collapse_level(state: Column, _: Column) -> Column:
        collapsed = F.regexp_replace(state["outline"], _FLAT_CONTAINER, "\x02")
        next_state = F.struct(
            collapsed.alias("outline"), F.octet_length(state["outline"]).alias("was")
        )
        return F.when(
            F.octet_length(state["outline"]) != state["was"], next_state
        ).otherwise(state)

    def is_single_value(state: Column) -> Column:
        outline = state["outline"]
        open_count, close_count = (
            F.regexp_count(outline, F.lit(pattern)) for pattern in (r"[\[{]", r"[\]}]")
        )
        is_nested = outline.rlike(r"\A[\[{][\[\]{},:\x01\x02]*+(?<=[\]}])\z") & (
            open_count == close_count
        )
        hit_depth_limit = F.octet_length(outline) != state["was"]
        return outline.isin("\x01", "\x02") | (hit_depth_limit & is_nested)

    tokenized = F.regexp_replace(
        F.regexp_replace(source, _STRING, "\x01"), _SCALAR, "\x02"
    )
    outline = F.regexp_replace(tokenized, r"[ \t\r\n]++", "")
    initial_state = F.struct(outline.alias("outline"), F.lit(-1).alias("was"))
    passes = F.sequence(F.lit(0), F.least(F.octet_length(source), F.lit(MAX_DEPTH)))
    is_valid = F.aggregate(passes, initial_state, collapse_level, is_single_value)
    is_candidate = (F.octet_length(source) > 2 * MAX_DEPTH) & F.is_valid_utf8(source)
    return F.when(is_candidate & ~source.rlike(r"[\x01\x02]"), is_valid).otherwise(
        False
    )


def get_field(value: Column, *keys: str, as_type: str = "VARIANT") -> Column:
    """Return the value at a nested key path, or null if any key is missing."""
    return F.try_variant_get(
        value, "$" + "".join(f'["{key}"]' for key in keys), as_type
    )


def shape(keys: Iterable[str]) -> str:
    """Build a struct schema that extracts the given keys in one pass; non-objects cast to null."""
    return typed_schema(dict.fromkeys(keys, "VARIANT"))


def typed_schema(field_types: Mapping[str, str]) -> str:
    """Build a struct schema like ``shape`` that also casts each field to a SQL type."""
    return (
        "STRUCT<"
        + ", ".join(f"`{key}`: {sql_type}" for key, sql_type in field_types.items())
        + ">"
    )


def elements(value: Column, element_type: str = "VARIANT") -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return get_field(value, as_type=f"ARRAY<{element_type}>")


def as_map(value: Column, value_type: str = "VARIANT") -> Column:
    """Return a JSON object as a map, or null for any other type."""
    return get_field(value, as_type=f"MAP<STRING, {value_type}>")


def is_object(value: Column) -> Column:
    return get_field(value, as_type=f"STRUCT<_: {SKIP_PARSE_TYPE}>").isNotNull()


def is_list(value: Column) -> Column:
    return elements(value, SKIP_PARSE_TYPE).isNotNull()


def has_type(value: Column, *json_types: str) -> Column:
    """Check whether a value has one of the given JSON types (keys of ``TYPE_TAGS``)."""
    return type_tag(value).isin([tag for name in json_types for tag in TYPE_TAGS[name]])


def type_tag(value: Column) -> Column:
    """Return the prefix of a value's SQL type name, which identifies its JSON type."""
    return F.schema_of_variant(value).substr(1, TAG_LENGTH)


def type_name(tag: Column) -> Column:
    """Map a ``type_tag`` to null, boolean, integer, float, string, array or object."""
    return first_match((tag.isin(*tags), name) for name, tags in TYPE_TAGS.items())


def text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def integer(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def boolean(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def identifier(value: Column) -> Column:
    """Return an id as a string. Vendors send ids as either strings or integers."""
    return F.when(
        F.schema_of_variant(value).isin("STRING", "BIGINT"), value.try_cast("string")
    )


def iso_time(value: Column) -> Column:
    """Parse a JSON string as an ISO timestamp."""
    return times.parse_iso_timestamp(text(value))


def epoch_time(value: Column) -> Column:
    """Convert a JSON integer in epoch milliseconds to a timestamp."""
    return times.from_epoch_millis(integer(value))


def compact_date(value: Column) -> Column:
    """Parse a JSON string as a YYYYMMDD date."""
    return times.parse_compact_date(text(value))


def as_json(value: Column) -> Column:
    """Serialize a SQL value to a JSON string."""
    return F.to_json(value.cast("variant"))
