"""Brute-force reference implementations of the jobs that scan, audit and replay raw layer files."""

import json
import re
from types import SimpleNamespace
from urllib.parse import unquote

from tests.brute_force.tables import FinalAttempt
from tests.brute_force.values import (
    blank,
    get,
    get_id,
    group_by_key,
    parse_json,
    pick,
    parse_date,
    sha256,
)

PATH_PATTERN = re.compile(
    r"([^/]+)/([^/]+)/ingestion_date=([^/]*)/run_id=([^/]*)(?:/course_id=([^/]*))?"
)
PATH_COLUMNS = (
    "vendor",
    "data_domain",
    "ingestion_date",
    "run_id",
    "course_id",
    "page_offset",
)
ID_KEYS = {
    "learning_history": "id",
    "skill_taxonomy": "skillId",
    "skill_inventory": "employeeId",
    "assessment_history": "reportId",
}


def _parse_stored_objects(tables, *types):
    for row in tables.stored_objects:
        folder, _, name = row.object_path.rpartition("/")
        path_match = PATH_PATTERN.fullmatch(folder)
        page_match = re.fullmatch(r"offset=([0-9]+)\.json", name)
        object_type = (
            "page" if page_match else "report" if name.endswith(".csv") else None
        )
        object_type = "manifest" if name == "manifest.json" else object_type
        values = [None] * len(PATH_COLUMNS)
        if object_type and path_match and parse_date(path_match[3]):
            course_id = path_match[5] and unquote(path_match[5])
            offset = page_match and int(page_match[1])
            values = [
                path_match[1],
                path_match[2],
                parse_date(path_match[3]),
                unquote(path_match[4]),
                course_id,
                offset,
            ]
        else:
            object_type = "litter"
        if not types or object_type in types:
            columns = dict(zip(PATH_COLUMNS, values), size_bytes=len(row.raw_payload))
            yield SimpleNamespace(
                **vars(row),
                **columns,
                folder=folder,
                name=name,
                object_type=object_type,
            )


def _parse_manifests(tables):
    """Return each folder's manifest entries, keyed by (entry type, entry key)."""
    manifests = {}
    for manifest in _parse_stored_objects(tables, "manifest"):
        document = parse_json(manifest.raw_payload)
        entries = manifests.setdefault(manifest.folder, {})
        for entry_type, key_field, key_type in (
            ("page", "offset", int),
            ("file", "remote_path", str),
        ):
            for entry in get(document, f"{entry_type}s", list) or []:
                if get(entry, key_field, key_type) is not None:
                    entries[entry_type, entry[key_field]] = entry
    return manifests


def scan_raw_layer(tables):
    columns = ("object_path", "object_type", *PATH_COLUMNS, "size_bytes", "modified_at")
    return [pick(obj, *columns) for obj in _parse_stored_objects(tables)]


def read_stored_manifests(tables):
    for folder, entries in _parse_manifests(tables).items():
        for (entry_type, key), entry in (entries or {("none", ""): None}).items():
            yield dict(
                folder=folder,
                entry_type=entry_type,
                entry_key=str(key),
                file_name=get(entry, "file", str),
                records_count=get(entry, "records_count", int),
                file_size=get(entry, "file_size", int),
                sha256=get(entry, "sha256", str),
            )


def verify_raw_layer(tables):
    payloads = {
        (obj.folder, obj.name): obj.raw_payload
        for obj in _parse_stored_objects(tables, "page", "report")
    }
    file_entries = [
        entry
        for entry in read_stored_manifests(tables)
        if entry["file_name"] is not None
    ]
    entries_by_file = group_by_key(
        file_entries, lambda entry: (entry["folder"], entry["file_name"])
    )
    for key in payloads.keys() | entries_by_file.keys():
        checksums = {entry["sha256"] for entry in entries_by_file.get(key, [])} - {None}
        if key not in payloads:
            verdict = "missing_file"
        elif not checksums:
            verdict = "no_checksum" if key in entries_by_file else "unlisted"
        else:
            verdict = (
                "ok" if sha256(payloads[key]) in checksums else "checksum_mismatch"
            )
        size = len(payloads[key]) if key in payloads else None
        yield dict(folder=key[0], file_name=key[1], verdict=verdict, size_bytes=size)


def repair_page_manifests(tables):
    manifests = _parse_manifests(tables)
    pages_by_folder = group_by_key(
        sorted(_parse_stored_objects(tables, "page"), key=lambda obj: obj.name),
        lambda obj: obj.folder,
    )
    for folder in manifests.keys() | pages_by_folder.keys():
        file_checksums = {
            page.page_offset: sha256(page.raw_payload)
            for page in pages_by_folder.get(folder, [])
        }
        entries = manifests.get(folder, {}).items()
        manifest_checksums = {
            key: entry.get("sha256")
            for (entry_type, key), entry in entries
            if entry_type == "page"
        }
        unchanged_count = sum(
            manifest_checksums.get(offset) == checksum
            for offset, checksum in file_checksums.items()
        )
        if file_checksums != manifest_checksums:
            yield dict(
                folder=folder,
                entries_kept=unchanged_count,
                entries_added=len(file_checksums.keys() - manifest_checksums.keys()),
                entries_replaced=len(file_checksums.keys() & manifest_checksums.keys())
                - unchanged_count,
                entries_dropped=len(manifest_checksums.keys() - file_checksums.keys()),
                offsets=sorted(file_checksums),
            )


def reconcile_ledger_with_raw_layer(tables):
    manifests = _parse_manifests(tables)
    checkpoints = group_by_key(
        tables.checkpoints, lambda row: (row.run_id, row.data_domain)
    )
    for key, pages in group_by_key(
        _parse_stored_objects(tables, "page"), lambda obj: (obj.run_id, obj.data_domain)
    ).items():
        ledger_counts = {
            (row.course_id, row.page_offset): row.records_count
            for row in checkpoints.get(key, [])
            if row.status == "completed"
        }
        stored_keys, mismatched_keys = set(), set()
        for page in pages:
            page_key = (page.course_id or "", page.page_offset)
            entry = manifests.get(page.folder, {}).get(("page", page.page_offset))
            stored_keys.add(page_key)
            manifest_count = get(entry, "records_count", int)
            if page_key in ledger_counts and manifest_count not in (
                None,
                ledger_counts[page_key],
            ):
                mismatched_keys.add(page_key)
        yield dict(
            run_id=key[0],
            data_domain=key[1],
            matched=len(stored_keys & ledger_counts.keys()),
            ledger_only=len(ledger_counts.keys() - stored_keys),
            stored_only=len(stored_keys - ledger_counts.keys()),
            count_differs=len(mismatched_keys),
        )


def _get_record_id(page, position, record):
    if page.kind == "classroom":
        is_class = position < len(page.document["data"]["classList"])
        return get_id(record, "classId" if is_class else "studentId")
    id_field = ID_KEYS.get(page.data_domain)
    return get_id(record, id_field) if id_field else page.course_id_of(record)


def replay_raw_layer(tables):
    verification_by_file = {
        (row["folder"], row["file_name"]): row for row in verify_raw_layer(tables)
    }
    for obj in _parse_stored_objects(tables, "page"):
        run_starts = {(obj.vendor, obj.run_id): obj.modified_at}
        response = SimpleNamespace(
            **vars(obj), http_status=200, request_parameters="{}"
        )
        page = FinalAttempt(
            response, SimpleNamespace(feed=tables.feed, run_starts=run_starts)
        )
        is_valid = page.storable if page.kind in ("mooc", "video") else page.well_formed
        failure_conditions = {
            "unknown_source": not page.listed,
            "altered": verification_by_file[obj.folder, obj.name]["verdict"]
            == "checksum_mismatch",
            "not_json": not page.is_page,
            "ill_formed": not is_valid,
            "no_records": not (page.is_page and page.records),
        }
        verdict = next(
            (reason for reason, failed in failure_conditions.items() if failed), "ok"
        )
        row = dict(object_path=obj.object_path, position=-1, **pick(obj, *PATH_COLUMNS))
        row |= dict(verdict=verdict, record_id=None, record_json=None)
        if verdict != "ok":
            yield row
            continue
        for position, record in enumerate(page.records):
            record_id = (
                None
                if blank(record_id := _get_record_id(page, position, record))
                else record_id
            )
            yield dict(
                row,
                position=position,
                record_id=record_id,
                record_json=json.dumps(record),
            )
