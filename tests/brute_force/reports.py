"""Reference implementations of the jobs that process daily report files."""

import csv
import io
from datetime import date, datetime, time, timedelta
from itertools import groupby

from tests.brute_force.values import (
    blank,
    group_by_key,
    to_local_date,
    pick,
    parse_date,
    sha256,
    trim,
)


def downloads(tables):
    """Return the downloads deduplicated by download ID, oldest first."""
    deduplicated = {row.download_id: row for row in tables.report_downloads}.values()
    return sorted(deduplicated, key=lambda row: (row.downloaded_at, row.download_id))


def get_final_downloads(tables):
    return {
        (row.vendor, row.run_id, row.requested_path): row for row in downloads(tables)
    }


def group_downloads_by_path(tables):
    return group_by_key(downloads(tables), lambda row: (row.vendor, row.requested_path))


def is_sound(row):
    return (
        row.error_kind is None
        and row.modified_at is not None
        and row.remote_path == row.requested_path
        and row.file_name == row.requested_path.split("/")[-1]
        and bool(row.raw_payload)
        and len(row.raw_payload) == row.file_size
    )


def get_ingested_file_keys(tables):
    files = tables.ingested_files
    return {
        (row.vendor, row.source_key)
        for row in files
        if row.data_domain == "learning_history"
    }


def build_report_calendar(feed, last):
    """Map each report date through `last` to its path, or return None if the range is invalid."""
    first = last if blank(feed.history_start) else parse_date(trim(feed.history_start))
    if first is None or first > last:
        return None
    remote_dir = feed.remote_dir + (
        "/" if feed.remote_dir[-1:] not in ("", "/") else ""
    )
    report_dates = (
        first + timedelta(offset) for offset in range((last - first).days + 1)
    )
    return {
        day: f"{remote_dir}{feed.report_prefix}{day:%Y%m%d}.csv" for day in report_dates
    }


def _iter_pending_reports(tables, last):
    ingested_keys = get_ingested_file_keys(tables)
    for feed in tables.feeds:
        for day, path in (
            feed.kind == "business" and build_report_calendar(feed, last) or {}
        ).items():
            if (feed.vendor, path) not in ingested_keys:
                yield feed.vendor, day, path


def missing_report_ranges(tables):
    missing = enumerate(_iter_pending_reports(tables, date(2026, 3, 9)))
    for _, date_range in groupby(
        missing, lambda item: (item[1][0], item[1][1].toordinal() - item[0])
    ):
        reports = [report for _, report in date_range]
        vendor, first_date, first_path = reports[0]
        yield dict(
            vendor=vendor,
            first_date=first_date,
            last_date=reports[-1][1],
            day_count=len(reports),
            first_path=first_path,
        )


def report_delivery_lateness(tables):
    attempts = group_downloads_by_path(tables)
    for vendor, day, path in _iter_pending_reports(tables, date(2026, 3, 13)):
        modified_times = [
            row.modified_at
            for row in attempts.get((vendor, path), [])
            if row.error_kind is None
        ]
        delivered_at = min(filter(None, modified_times), default=None)
        cutoff = datetime.combine(day + timedelta(1), time(7)) - timedelta(hours=7)
        yield dict(
            vendor=vendor,
            report_date=day,
            cutoff_at=cutoff,
            delivered_at=delivered_at,
            verdict=(
                "missing"
                if not delivered_at
                else "late" if delivered_at > cutoff else "on_time"
            ),
            seconds_late=delivered_at
            and max(0, (delivered_at - cutoff) // timedelta(seconds=1)),
        )


def report_file_backfill(tables):
    attempts = group_downloads_by_path(tables)
    for vendor, day, path in _iter_pending_reports(tables, date(2026, 3, 13)):
        first_valid = next(filter(is_sound, attempts.get((vendor, path), [])), None)
        yield dict(
            vendor=vendor,
            report_date=day,
            source_key=path,
            page_offset=int(f"{day:%Y%m%d}"),
            outcome=(
                "taken"
                if first_valid
                else "failed" if (vendor, path) in attempts else "untried"
            ),
            run_id=first_valid and first_valid.run_id,
            file_size=first_valid and first_valid.file_size,
            sha256=first_valid and sha256(first_valid.raw_payload),
        )


def _classify_download(row):
    if row.file_size is None or row.modified_at is None:
        return "incomplete_metadata"
    if "/" in (row.file_name or ""):
        return "path_in_name"
    if (row.remote_path, row.file_name) != (
        row.requested_path,
        row.requested_path.split("/")[-1],
    ):
        return "unexpected_file"
    if not row.raw_payload:
        return "empty_payload"
    return "landed" if len(row.raw_payload) == row.file_size else "size_mismatch"


def land_report_files(tables):
    for row in get_final_downloads(tables).values():
        if row.error_kind is None:
            yield dict(
                pick(row, "download_id", "vendor", "run_id", "requested_path"),
                verdict=_classify_download(row),
                sha256=sha256(row.raw_payload) if is_sound(row) else None,
            )


def file_manifests(tables):
    final_ids = {row.download_id for row in get_final_downloads(tables).values()}
    columns = ("remote_path", "file_name", "file_size", "modified_at", "downloaded_at")
    for rows in group_by_key(
        downloads(tables), lambda row: (row.vendor, row.run_id)
    ).values():
        valid_rows = [
            row for row in rows if row.download_id in final_ids and is_sound(row)
        ]
        if files := [
            dict(pick(row, *columns), sha256=sha256(row.raw_payload))
            for row in valid_rows
        ]:
            yield dict(
                pick(rows[0], "vendor", "run_id"),
                ingestion_date=to_local_date(rows[0].downloaded_at),
                files=sorted(files, key=lambda file: file["remote_path"]),
                last_file_name=files[-1]["file_name"],
                last_sha256=files[-1]["sha256"],
            )


def stream_report_files(tables):
    """Yield the first valid download of each path not yet ingested, assuming one micro-batch."""
    ingested_keys = get_ingested_file_keys(tables)
    for key, rows in group_downloads_by_path(tables).items():
        if key not in ingested_keys and (row := next(filter(is_sound, rows), None)):
            yield dict(
                pick(
                    row,
                    "vendor",
                    "requested_path",
                    "file_name",
                    "download_id",
                    "file_size",
                ),
                sha256=sha256(row.raw_payload),
            )


def parse_report_rows(tables):
    for (vendor, path), rows in group_downloads_by_path(tables).items():
        valid_downloads = list(filter(is_sound, rows))
        text = (
            valid_downloads[-1].raw_payload.decode("utf-8-sig")
            if valid_downloads
            else ""
        )
        records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]
        for record_number, record in enumerate(records[1:], 1):
            is_malformed = len(record) != len(records[0])
            values = (
                {} if is_malformed else dict(reversed(list(zip(records[0], record))))
            )
            yield dict(
                vendor=vendor,
                requested_path=path,
                record_number=record_number,
                malformed=is_malformed,
                learner_id=values.get("employee_id", values.get("user_id")) or None,
                course_id=values.get("course_id") or None,
                status=values.get("status") or None,
                report_date=parse_date(values.get("report_date")),
            )
