"""Brute-force reference implementations of the fetch attempt, page and pagination jobs."""

import json
import re
from collections import Counter
from urllib.parse import quote

from tests.brute_force import lms
from tests.brute_force.values import (
    NOT_JSON,
    WHITESPACE,
    blank,
    get,
    group_by_key,
    parse_json,
    pick,
    sha256,
)

CHAIN_KEY = ("vendor", "run_id", "data_domain", "course_id")
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "float",
    str: "string",
    list: "array",
    dict: "object",
}


def _classify_payload_shape(payload):
    if not payload:
        return "empty"
    try:
        document = parse_json(payload.decode())
    except UnicodeDecodeError:
        return "not_utf8"
    if document is NOT_JSON:
        return "not_json"
    return {dict: "object", list: "array"}.get(type(document), "scalar")


def payload_parse_check(tables):
    successful_attempts = [
        row for row in tables.attempts if 200 <= (row.http_status or 0) <= 299
    ]
    for key, rows in group_by_key(
        successful_attempts,
        lambda r: (r.vendor, r.data_domain, _classify_payload_shape(r.raw_payload)),
    ).items():
        yield dict(
            zip(("vendor", "data_domain", "shape"), key),
            attempts=len(rows),
            total_bytes=sum(len(row.raw_payload or b"") for row in rows),
            first_response_id=min(row.response_id for row in rows),
        )


def page_verdicts(tables):
    for page in tables.pages():
        verdicts = pick(
            page, "response_id", "kind", "data_domain", "well_formed", "storable"
        )
        yield dict(verdicts, records_count=len(page.records))


def course_contract_errors(tables):
    for page in tables.pages("lms", "course_catalog"):
        for location, error_type in page.violations:
            yield dict(
                response_id=page.response_id, location=location, error_type=error_type
            )


def enrollment_contract_errors(tables):
    for page in tables.pages("lms", "learning_history"):
        for location, error_type in page.violations:
            yield dict(
                pick(page, "response_id", "course_id"),
                location=location,
                error_type=error_type,
            )


def lms_page_quarantine(tables):
    for page in tables.pages("lms"):
        if page.violations:
            details = ", ".join(":".join(violation) for violation in page.violations)
            yield dict(
                response_id=page.response_id,
                violations=len(page.violations),
                details=details,
            )


def schema_drift_paths(tables):
    for page in tables.good_pages("lms"):
        if paths := sorted(lms.find_extra_field_paths(page.document, page.data_domain)):
            yield dict(pick(page, "response_id", "vendor", "data_domain"), paths=paths)


def record_field_profile(tables):
    pages_by_field = {}
    for page in tables.pages():
        for record in page.records:
            for name, value in record.items() if type(record) is dict else ():
                key = (page.kind, page.data_domain, name, JSON_TYPES[type(value)])
                pages_by_field.setdefault(key, []).append(page)
    for key, pages in pages_by_field.items():
        yield dict(
            zip(("kind", "data_domain", "field_name", "json_type"), key),
            records=len(pages),
            vendor_count=len({page.vendor for page in pages}),
            first_seen=pages[0].fetched_at,
            last_seen=pages[-1].fetched_at,
        )


def redact_error_text(tables):
    sensitive_keys = "authorization|password|secret|(?:api|private)[_-]?key"
    credential_pattern = re.compile(
        f"(?i)((?:{sensitive_keys})[{WHITESPACE}]*[:=][{WHITESPACE}]*)[^{WHITESPACE},;]+"
    )
    for row in tables.attempts:
        if (text := row.error_text) is not None:
            for secret in filter(
                None, getattr(tables.feed.get(row.vendor), "secrets", ())
            ):
                text = text.replace(secret, "[REDACTED]")
            text = credential_pattern.sub(r"\1[REDACTED]", text)[:1000]
            yield dict(
                response_id=row.response_id,
                redacted_text=text,
                changed=text != row.error_text,
            )


def _flatten_and_redact(parameters, path):
    for key, value in parameters.items():
        if re.search("(?i)authorization|token|key|password|secret", key):
            yield [*path, key], "[REDACTED]", True
        elif type(value) is dict:
            yield from _flatten_and_redact(value, [*path, key])
        else:
            yield [*path, key], value, False


def redact_request_parameters(tables):
    for row in tables.attempts:
        parameters = parse_json(row.request_parameters)
        for path, value, redacted in (
            _flatten_and_redact(parameters, []) if type(parameters) is dict else ()
        ):
            scalar_text = json.dumps(value) if type(value) in (int, bool) else None
            yield dict(
                response_id=row.response_id,
                key_path=path,
                value_text=value if type(value) is str else scalar_text,
                value_json=json.dumps(value),
                redacted=redacted,
            )


def next_page_offsets(tables):
    for page in tables.good_pages("lms skills codelab"):
        row = pick(
            page, "response_id", "kind", "data_domain", "page_offset", "next_offset"
        )
        yield dict(row, is_last=page.next_offset is None)


def next_page_cursors(tables):
    for page in tables.pages("mooc video", "course_catalog learning_history"):
        if type(page.document) is dict:
            verdict, next_start = page.cursor
            yield dict(
                pick(page, "response_id", "current_start"),
                verdict=verdict,
                next_start=next_start,
            )


def catalog_running_totals(tables):
    for pages in group_by_key(
        tables.good_pages("business"), lambda page: page.chain
    ).values():
        past_end = False
        for page in sorted(pages, key=lambda page: page.page_offset):
            declared_count = get(page.document, "count", int)
            ends_pagination = (
                not page.records
                or declared_count is not None
                and page.received >= declared_count
            )
            yield dict(
                pick(page, "response_id", "vendor", "run_id", "page_offset"),
                records_count=len(page.records),
                received=page.received,
                declared_count=declared_count,
                stops=ends_pagination,
                past_end=past_end,
            )
            past_end |= ends_pagination


def page_chain_audit(tables):
    for chain, requests in tables.chains.items():
        if next(iter(requests.values())).listed:
            walk = tables.walk(chain[:2], *chain[2:])
            valid_pages = [page for page in walk.pages if page.well_formed]
            yield dict(
                zip(CHAIN_KEY, chain),
                verdict=walk.verdict,
                end_offset=walk.offset,
                good_pages=len(valid_pages),
                records_count=sum(len(page.records) for page in valid_pages),
                stray_pages=sum(attempt.is_page for attempt in requests.values())
                - len(walk.pages),
            )


def _get_declared_total(page):
    if page.kind == "lms":
        return lms.get_field(page.document, "totalItems")
    if page.kind == "business":
        return get(page.document, "count", int)
    return get(get(page.document, "paging"), "total", int)


def declared_total_check(tables):
    for pages in group_by_key(
        tables.good_pages("", "course_catalog"), lambda page: page.run
    ).values():
        course_ids = [
            page.course_id_of(record) for page in pages for record in page.records
        ]
        valid_ids = [course_id for course_id in course_ids if not blank(course_id)]
        total = _get_declared_total(pages[-1])
        yield dict(
            pick(pages[0], "vendor", "run_id"),
            declared_total=total,
            records_count=len(course_ids),
            without_id=len(course_ids) - len(valid_ids),
            distinct_ids=len(set(valid_ids)),
            repeats=len(valid_ids) - len(set(valid_ids)),
            shortfall=None if total is None else total - len(set(valid_ids)),
        )


def activity_sequence_audit(tables):
    def get_sequence_key(page):
        return get(page.parameters, "startedAt", int), get(
            page.parameters, "start", int
        )

    activity_pages = tables.pages("video", "learning_history")
    valid_pages = [
        page
        for page in activity_pages
        if page.storable and None not in get_sequence_key(page)
    ]
    for pages in group_by_key(valid_pages, lambda page: page.run).values():
        sequence_keys = sorted(set(map(get_sequence_key, pages)))
        misnumbered_offsets = [
            p.page_offset
            for p in pages
            if p.page_offset != sequence_keys.index(get_sequence_key(p)) + 1
        ]
        yield dict(
            pick(pages[0], "vendor", "run_id"),
            pages=len(pages),
            window_count=len({window_start for window_start, _ in sequence_keys}),
            last_number=len(sequence_keys),
            misnumbered=len(misnumbered_offsets),
            first_misnumbered=min(misnumbered_offsets, default=None),
        )


def fetch_failure_classes(tables):
    for attempt in tables.answers:
        if attempt.document is NOT_JSON:
            cause = "not_json" if attempt.replied else "http_error"
            yield dict(
                pick(attempt, "response_id", "vendor", "http_status"),
                cause="no_reply" if attempt.http_status is None else cause,
                **pick(attempt, "retried_in_place", "retryable"),
            )


def _get_storable_pages(tables):
    return [page for page in tables.pages() if page.storable]


def _build_file_name(page):
    return f"offset={page.page_offset:06d}.json"


def land_raw_pages(tables):
    for page in _get_storable_pages(tables):
        parts = [page.vendor, page.data_domain, f"ingestion_date={page.ingestion_date}"]
        parts.append(f"run_id={quote(page.run_id, safe='')}")
        if page.course_id is not None:
            parts.append(f"course_id={quote(page.course_id, safe='')}")
        yield dict(
            response_id=page.response_id,
            object_path="/".join([*parts, _build_file_name(page)]),
            size_bytes=len(page.raw_payload),
            sha256=sha256(page.raw_payload),
        )


def page_manifests(tables):
    for pages in group_by_key(
        _get_storable_pages(tables), lambda page: page.chain
    ).values():
        entries = [
            dict(
                page_offset=page.page_offset,
                file=_build_file_name(page),
                records_count=len(page.records),
                fetched_at=page.fetched_at,
                sha256=sha256(page.raw_payload),
            )
            for page in sorted(pages, key=lambda page: page.page_offset)
        ]
        yield dict(
            pick(pages[0], *CHAIN_KEY, "ingestion_date"),
            pages=entries,
            records_count=sum(len(page.records) for page in pages),
            updated_at=pages[-1].fetched_at,
        )


def stream_page_landing(tables):
    for pages in group_by_key(
        _get_storable_pages(tables), lambda page: page.chain[:3]
    ).values():
        yield dict(
            pick(pages[0], *CHAIN_KEY[:3]),
            pages=len(pages),
            records_count=sum(len(page.records) for page in pages),
            size_bytes=sum(len(page.raw_payload) for page in pages),
            updated_at=pages[-1].fetched_at,
        )


def unchanged_page_share(tables):
    previous_payloads, totals = {}, {}
    for page in sorted(
        _get_storable_pages(tables), key=lambda p: (tables.run_starts[p.run], p.run_id)
    ):
        page_key = (page.vendor, page.data_domain, page.course_id, page.page_offset)
        is_unchanged = previous_payloads.get(page_key) == page.raw_payload
        size = len(page.raw_payload)
        totals.setdefault(page.chain[:3], Counter()).update(
            pages_new=int(page_key not in previous_payloads),
            pages_unchanged=int(is_unchanged),
            pages_changed=int(page_key in previous_payloads and not is_unchanged),
            total_bytes=size,
            unchanged_bytes=size * is_unchanged,
        )
        previous_payloads[page_key] = page.raw_payload
    return [dict(zip(CHAIN_KEY, key), **counts) for key, counts in totals.items()]
