"""Parse RFC 4180 CSV stored in a column, with one whole file per row.

Spark's CSV reader expects files that share a header, and ``from_csv`` parses only a single record.
"""

from __future__ import annotations

from codecs import BOM_UTF8

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursekeep.functions.text import replaced

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = '"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def records(content: Column) -> Column:
    """Split a UTF-8 file into raw records, skipping the byte order mark and empty lines."""
    has_bom = content.substr(1, len(BOM_UTF8)) == F.lit(BOM_UTF8)
    body = F.when(has_bom, F.substr(content, F.lit(len(BOM_UTF8) + 1))).otherwise(
        content
    )
    return F.regexp_extract_all(body.cast("string"), F.lit(_RECORD), 0)


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1)


def field_value(field: Column) -> Column:
    """Unquote a field, returning null if it is empty."""
    unquoted = replaced(field.substr(F.lit(2), F.length(field) - 2), {'""': '"'})
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
