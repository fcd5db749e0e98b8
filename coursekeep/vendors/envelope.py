"""Base definitions for vendor modules: each data domain's response envelope and record fields."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursekeep.functions import json_values as js
from coursekeep.functions.common import first_match

Reader = Callable[[Column], Column]

# Maximum nesting depth supported by the record-counting regex. With more deeply nested records,
# the next request waits until the response has been parsed.
_PAGINATION_HINT_DEPTH = 8


@dataclass(frozen=True)
class Field:
    """A typed record column. ``read`` receives one value for each of the JSON ``keys``."""

    keys: tuple[str, ...]
    read: Callable[..., Column]
    value_type: str = "VARIANT"


def field(key: str, reader: Reader = js.text) -> Field:
    return Field((key,), reader)


def id_field(key: str) -> Field:
    return field(key, js.identifier)


def struct_array_reader(**readers: Reader) -> Reader:
    """Return a reader that parses a JSON array of objects into an array of structs."""

    def to_struct(element: Column) -> Column:
        return F.struct(
            *(reader(element[key]).alias(key) for key, reader in readers.items())
        )

    return lambda value: F.transform(js.elements(value, js.shape(readers)), to_struct)


class Envelope:
    """Request, parsing and pagination rules for one vendor kind and data domain.

    Rules are expressions over an attempt's columns and those added by ``pages.inspect``:

    - ``document`` and ``parameters``: the payload and the request parameters as VARIANT,
    - ``is_object``, ``has_list`` and ``records_count``, which describe the payload,
    - one column for each entry in the envelope's ``findings``.

    Only pagination rules can access the feed's ``page_size`` and the run's ``started_at``. The
    payload and parameters have been dropped by that stage, so ``next_offset`` uses ``findings``.
    """

    kind: str
    data_domain: str
    # 0 for record offsets, 1 for page numbers.
    first_offset = 1
    # Candidate dot-separated paths to the records array. The first array found is used.
    list_paths: Sequence[str] = ()
    # Equivalent fields share a name across vendors: catalogs have course_id and title,
    # histories have record_id, user_id, course_id and occurred_at.
    fields: Mapping[str, Field]
    # Whether the domain is fetched once per course in the catalog.
    per_course = False
    # Whether pagination also stops once the cumulative record count reaches the declared total.
    ends_at_total = False
    # Filters that a fetch may forward to the vendor.
    filter_names: Sequence[str] = ()

    def request_parameters(self) -> dict[str, Column]:
        """Build query parameters for ``page_offset`` from the feed settings; nulls are not sent."""
        return {}

    def takes_filter(self, name: str) -> bool:
        return name in self.filter_names

    def record_list(self, element_type: str) -> Column:
        """Return the records array with elements cast to ``element_type``, or null if missing."""
        return F.coalesce(
            *(at(path, f"ARRAY<{element_type}>") for path in self.list_paths)
        )

    def findings(self) -> dict[str, Column]:
        """Return payload-derived columns shared by several rules or needed for pagination."""
        return {}

    def flaw(self) -> Column:
        """Return the page's validation error, or null if valid. Never includes payload values."""
        return F.when(~F.col("has_list"), "the list of records is missing")

    def keeps_ill_formed(self) -> Column | None:
        """Return when the raw layer retains a malformed page for auditing; None means never."""
        return None

    def next_offset(self) -> Column | None:
        """Return a well-formed page's next offset: null on the last page, None if unpaginated."""
        return None

    def declared_total(self) -> Column | None:
        """Return the vendor-reported total record count across all pages."""
        return None

    def declared_last_offset(self) -> Column | None:
        """Return the vendor-reported last offset, used to prefetch pages."""
        total = self.declared_total()
        return None if total is None else F.try_subtract(total, F.lit(1))

    def sign_of_more(self, next_offset: Column, is_declared: Column) -> Column:
        """Return a heuristic regex that predicts whether a response continues at ``next_offset``.

        If the offset is within the vendor's declared range, any JSON object matches.
        """
        return F.when(is_declared, r"\A\s*\{")

    def sign_of_records(self, min_records: Column, unless: str) -> Column:
        """Return a regex for responses with at least ``min_records`` and no ``unless`` match."""
        nested_pattern = string_pattern = r'"(?:[^"\\]++|\\.)*+"'
        for _ in range(_PAGINATION_HINT_DEPTH):
            nested_pattern = (
                rf'{string_pattern}|[\[{{](?:[^"\[\]{{}}]++|{nested_pattern})*+[\]}}]'
            )
        keys = "|".join(sorted({path.rpartition(".")[2] for path in self.list_paths}))
        prefix = rf'\A(?!(?s:.*){unless})(?s:.*?)"(?:{keys})"\s*:\s*\['
        pattern = (
            rf'{prefix}(?:(?:[^"\[\]{{}},]++|{nested_pattern})++,){{%d}}\s*[^\s\]]'
        )
        return F.when(min_records >= 1, F.format_string(pattern, min_records - 1))

    def content_flaw(self) -> Column:
        """Return the page's validation error (see ``flaw``), ignoring pagination checks."""
        return self.flaw()

    def record_id(self, record: Column, position: Column) -> Column:
        """Return the ID (first field) of the full record at ``position`` in a well-formed page."""
        first_field = next(iter(self.fields.values()))
        return first_field.read(
            *(
                js.get_field(record, key, as_type=first_field.value_type)
                for key in first_field.keys
            )
        )

    @cached_property
    def applies(self) -> Column:
        """Whether a row matches this envelope's vendor kind and data domain."""
        return (F.col("kind") == self.kind) & (F.col("data_domain") == self.data_domain)

    def records(self, field_names: Sequence[str]) -> Column:
        """Return the page's records as an array of structs with the selected typed fields."""
        selected_fields = {name: self.fields[name] for name in field_names}

        def to_struct(record: Column) -> Column:
            columns = (
                spec.read(*(record[key] for key in spec.keys)).alias(name)
                for name, spec in selected_fields.items()
            )
            return F.struct(*columns)

        types = {
            key: spec.value_type
            for spec in selected_fields.values()
            for key in spec.keys
        }
        return F.transform(self.record_list(js.typed_schema(types)), to_struct)


def matches_any_envelope(envelopes: Iterable[Envelope]) -> Column:
    """Return whether a row matches any of the given envelopes."""
    return reduce(or_, (envelope.applies for envelope in envelopes), F.lit(False))


def in_envelope_domains(envelopes: Iterable[Envelope]) -> Column:
    """Return the data domain predicate of ``matches_any_envelope``.

    It can be pushed down to a scan before vendor kinds are known.
    """
    return F.col("data_domain").isin(
        sorted({envelope.data_domain for envelope in envelopes})
    )


def dispatch_by_envelope(
    envelopes: Iterable[Envelope], rule: Callable[[Envelope], Column | int | None]
) -> Column:
    """Build an expression that applies each envelope's rule to its rows; null if it has none."""
    branches = ((envelope.applies, rule(envelope)) for envelope in envelopes)
    return first_match(
        (condition, value) for condition, value in branches if value is not None
    )


def at(path: str, as_type: str = "VARIANT") -> Column:
    """Extract the payload value at a dot-separated path."""
    return js.get_field(F.col("document"), *path.split("."), as_type=as_type)


def integer_parameter(name: str) -> Column:
    """Return a request parameter if it is a JSON integer, otherwise null."""
    return js.integer(js.get_field(F.col("parameters"), name))


def has_more() -> Column:
    """Return ``says_more``; when it is null, assume that a full page has a next page."""
    return F.coalesce("says_more", F.col("records_count") >= F.col("page_size"))


def next_page_if(condition: Column) -> Column:
    return F.when(condition, F.try_add("page_offset", F.lit(1)))


def next_offset_if(condition: Column) -> Column:
    return F.when(condition, F.try_add("page_offset", "page_size"))
