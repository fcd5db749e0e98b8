"""Builders for small test input tables. All accounts, people and credentials are synthetic."""

import itertools
import json
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coursekeep.schemas import SCHEMAS

ARROW_TYPES = {
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "MAP<STRING, STRING>": pa.map_(pa.string(), pa.string()),
}
# The sample data includes every table except the connection settings.
SAMPLE_TABLES = [
    name for name in SCHEMAS if name not in ("api_endpoints", "file_servers")
]
# 05:00 on 12 March in local time.
RUN_START = datetime(2026, 3, 11, 22)

_ids = itertools.count(1)


def arrow_table(table_name, rows):
    columns = re.findall(r"(\w+) (\w+(?:<.*?>)?)", SCHEMAS[table_name])
    return pa.Table.from_pylist(
        rows, pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in columns)
    )


def write_tables(folder, **tables):
    """Write each list of rows as a Parquet table in the folder and return the folder path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(arrow_table(table_name, rows), f"{folder}/{table_name}.parquet")
    return str(folder)


def append_file(folder, table_name, rows):
    """Add a Parquet part file to a table directory and return its path."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    temp_path = table_dir / "_arriving"
    pq.write_table(arrow_table(table_name, rows), temp_path)
    return temp_path.rename(table_dir / f"part-{next(_ids)}.parquet")


def feed(kind, vendor=None, **settings):
    blank_fields = (
        "history_start catalog_code remote_dir report_prefix filter_status filter_site"
    )
    return {
        **dict.fromkeys([*blank_fields.split(), "filter_from", "filter_to"], ""),
        **dict(
            vendor=vendor or kind,
            kind=kind,
            configured=True,
            page_size=2,
            load_mode="full",
        ),
        **dict(lock_ttl_seconds=3600, retention_days=30, secrets=[]),
        **settings,
    }


def make_response(
    vendor, data_domain, page_offset, payload=None, *, parameters=None, day=0, **columns
):
    """Build a successful response row, timestamped after all previous ones for the same day."""
    response_id = next(_ids)
    return {
        **dict(
            response_id=response_id,
            vendor=vendor,
            run_id=f"{vendor}-{day}",
            http_status=200,
        ),
        **dict(data_domain=data_domain, page_offset=page_offset),
        "request_parameters": json.dumps(parameters or {}),
        "fetched_at": RUN_START + timedelta(days=day, milliseconds=response_id),
        "raw_payload": (
            payload if isinstance(payload, bytes) else json.dumps(payload).encode()
        ),
        **columns,
    }


def make_download(
    vendor, path, payload=b"user_id,course_id\nu1,c1\n", *, day=0, **columns
):
    """Build a valid download row, timestamped after all previous ones for the same day."""
    download_id = next(_ids)
    return {
        **dict(
            download_id=download_id,
            vendor=vendor,
            run_id=f"{vendor}-{day}",
            requested_path=path,
        ),
        **dict(remote_path=path, file_name=path.split("/")[-1], file_size=len(payload)),
        **dict(modified_at=RUN_START, raw_payload=payload),
        "downloaded_at": RUN_START + timedelta(days=day, milliseconds=download_id),
        **columns,
    }


def run(run_id, vendor="lms", status="succeeded", days_ago=1, **columns):
    end_time = datetime(2026, 3, 9, 23, 30) - timedelta(days=days_ago)
    return {
        **dict(run_id=run_id, vendor=vendor, status=status, catalog_completed=False),
        "started_at": end_time - timedelta(hours=1),
        "finished_at": None if status == "running" else end_time,
        **columns,
    }


def checkpoint(run_id, page_offset=0, **columns):
    return {
        **dict(
            run_id=run_id,
            data_domain="course_catalog",
            course_id="",
            page_offset=page_offset,
        ),
        **dict(vendor="lms", status="completed", started_at=RUN_START, records_count=2),
        **columns,
    }


def make_lock(vendor, run_id, heartbeat_at):
    acquired_at = "2026-03-01T00:00:00Z"
    return dict(
        vendor=vendor, run_id=run_id, acquired_at=acquired_at, heartbeat_at=heartbeat_at
    )


def write(op, run_id, **columns):
    """Build a ledger write row, timestamped after all previous ones."""
    write_id = next(_ids)
    written_at = RUN_START + timedelta(milliseconds=write_id)
    return {
        "write_id": write_id,
        "written_at": written_at,
        "op": op,
        "run_id": run_id,
        **columns,
    }


def course(course_id, **keys):
    null_fields = """notes externalId accessDate expiryDate certificateUrl audience goals vendor
        companyCost learnerCost companyTime learnerTime"""
    list_fields = """tagIds resourceIds editorIds prices competencyDefinitionIds prerequisiteCourseIds
        postEnrollmentCourseIds"""
    return {
        **dict(
            id=course_id,
            courseType="SelfPaced",
            name=f"Course {course_id}",
            description="",
        ),
        **dict.fromkeys(null_fields.split()),
        **dict.fromkeys(list_fields.split(), []),
        **dict(
            expireType=0,
            activeStatus=0,
            allowCourseEvaluation=True,
            categoryId="general",
        ),
        "expireDuration": dict.fromkeys(("years", "months", "days", "hours"), 0),
        **dict.fromkeys(("dateEdited", "dateAdded"), "2025-12-01T08:00:00"),
        **keys,
    }


def enrollment(enrollment_id, **keys):
    null_fields = """dateCompleted dateExpires dateDue courseVersionId enrollmentKeyId certificateId
        credits"""
    return {
        **dict(
            id=enrollment_id, courseId="c1", courseName="Course", userId="u1", status=1
        ),
        **dict(
            fullName="Made Up",
            jobTitle="Tester",
            progress=50,
            score=0.5,
            timeSpent="00:30:00",
        ),
        **dict(acceptedTermsAndConditions=True, isActive=True),
        **dict.fromkeys(null_fields.split()),
        **dict.fromkeys(
            ("dateStarted", "dateEdited", "dateAdded"), "2025-12-01T08:00:00"
        ),
        **keys,
    }


def make_lms_page(list_key, records, total=None, **keys):
    total = len(records) if total is None else total
    pagination = dict(totalItems=total, returnedItems=len(records), limit=2, offset=0)
    return {**pagination, list_key: records, **keys}
