"""Unicode-aware trimming and case-insensitive matching, and percent-encoding for URLs and paths."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursekeep.functions.common import is_true

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# All cased letters are in the first two Unicode planes.
_CASED_CODE_POINTS = range(0x20000)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a Java regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def replaced(text: Column, replacements: dict[str, str]) -> Column:
    """Apply literal string replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def not_blank(text: Column | str) -> Column:
    """Check whether a string contains a non-whitespace character; false for null."""
    return is_true(trimmed(text) != "")


def split_comma_list(text: Column | str) -> Column:
    """Split a comma-separated list into trimmed entries, keeping empty ones."""
    return F.transform(F.split(text, ","), trimmed)


def parse_digits(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint, returning null for any other input."""
    return F.regexp_extract(text, r"\A[0-9]+\z", 0).try_cast("bigint")


def equals_ignoring_case(text: Column, target: str) -> Column:
    """Check whether a string equals ``target`` after full Unicode case folding."""
    return _casefold_for_match(text, target) == target.casefold()


def contains_ignoring_case(text: Column, target: str) -> Column:
    """Check whether a string contains ``target`` after full Unicode case folding."""
    return _casefold_for_match(text, target).contains(target.casefold())


@cache
def _build_casefold_map() -> dict[str, str]:
    chars = map(chr, _CASED_CODE_POINTS)
    return {char: folded for char in chars if (folded := char.casefold()) != char}


def _casefold_for_match(text: Column, target: str) -> Column:
    """Case-fold only the characters of ``text`` that could be part of a match with ``target``.

    Spark has no case folding, and ``lower`` differs from it on characters such as sharp s (U+00DF)
    and final sigma (U+03C2).
    """
    target_chars = set(target.casefold())
    folds = {
        old: new
        for old, new in _build_casefold_map().items()
        if target_chars.intersection(new)
    }
    one_to_one = {old: new for old, new in folds.items() if len(new) == 1}
    translated = F.translate(text, "".join(one_to_one), "".join(one_to_one.values()))
    return replaced(
        translated, {old: new for old, new in folds.items() if old not in one_to_one}
    )


def percent_encode(text: Column) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits and ``-_.~``."""
    return replaced(F.url_encode(text), {"+": "%20", "*": "%2A", "%7E": "~"})


def percent_decode(text: Column) -> Column:
    """Decode one level of %XX escapes. Plus signs and malformed strings are left unchanged."""
    return F.coalesce(F.try_url_decode(replaced(text, {"+": "%2B"})), text)


def get_query_param_values(url: Column, name: str) -> Column:
    """Return all non-empty values of a URL query parameter; ``parse_url`` returns only one."""
    pairs = F.split(F.regexp_extract(url, "^[^?#]*[?]([^#]*)", 1), "&")
    matching_pairs = F.filter(
        pairs, lambda pair: percent_decode(F.substring_index(pair, "=", 1)) == name
    )
    values = F.transform(
        matching_pairs,
        lambda pair: percent_decode(F.regexp_extract(pair, "(?s)=(.*)", 1)),
    )
    return F.array_remove(values, "")
