"""Brute-force reference implementations of the ledger jobs and the stale lock sweep.

Ledger state is computed by replaying writes sequentially.
"""

from datetime import datetime, timedelta

from tests.brute_force.values import group_by_key, parse_iso_timestamp, pick

NOW = datetime(2026, 3, 9, 23, 30)
REQUIRED_COLUMNS_BY_OP = {
    "start_run": "vendor",
    "finish_run": "status",
    "catalog_done": "",
    "page_completed": "data_domain page_offset records_count",
    "page_failed": "data_domain page_offset status",
    "add_domain": "data_domain",
    "mark_domain": "data_domain status",
    "add_course": "course_id",
    "mark_course": "course_id status",
    "file_done": "vendor data_domain source_key",
}
PAGE_KEY = ("run_id", "data_domain", "course_id", "page_offset")


def _get_valid_writes(tables):
    writes_by_id = {
        row.write_id: row
        for row in tables.ledger_writes
        if row.op in REQUIRED_COLUMNS_BY_OP
        and None not in pick(row, *REQUIRED_COLUMNS_BY_OP[row.op].split()).values()
    }
    return sorted(writes_by_id.values(), key=lambda row: (row.written_at, row.write_id))


def _get_page_key(write):
    return write.run_id, write.data_domain, write.course_id or "", write.page_offset


def merge_runs(tables):
    runs = {row.run_id: dict(vars(row)) for row in tables.runs}
    for write in _get_valid_writes(tables):
        run = runs.get(write.run_id)
        if write.op == "start_run" and not run:
            runs[write.run_id] = dict(
                pick(write, "run_id", "vendor"),
                status="running",
                started_at=write.written_at,
                finished_at=None,
                error_message=None,
                catalog_completed=False,
            )
        elif write.op == "finish_run" and run:
            run.update(
                pick(write, "status", "error_message"), finished_at=write.written_at
            )
        elif write.op == "catalog_done" and run:
            run["catalog_completed"] = True
    return runs.values()


def merge_checkpoints(tables):
    value_columns = (
        "vendor",
        "status",
        "started_at",
        "finished_at",
        "records_count",
        "error_message",
    )
    checkpoints = {
        _get_page_key(row): pick(row, *PAGE_KEY, *value_columns)
        for row in tables.checkpoints
    }
    vendor_by_run_id = {row.run_id: row.vendor for row in tables.runs}
    for write in _get_valid_writes(tables):
        if write.op == "start_run":
            vendor_by_run_id.setdefault(write.run_id, write.vendor)
        if not write.op.startswith("page_") or write.run_id not in vendor_by_run_id:
            continue
        new_checkpoint = dict(zip(PAGE_KEY, _get_page_key(write))) | dict.fromkeys(
            value_columns
        )
        new_checkpoint.update(
            vendor=vendor_by_run_id[write.run_id], started_at=write.written_at
        )
        checkpoint = checkpoints.setdefault(_get_page_key(write), new_checkpoint)
        checkpoint["finished_at"] = write.written_at
        if write.op == "page_completed":
            checkpoint.update(
                status="completed",
                records_count=write.records_count,
                error_message=None,
            )
        else:
            checkpoint.update(pick(write, "status", "error_message"), records_count=0)
    return checkpoints.values()


def _merge_work_items(tables, rows, item_type, key_column):
    items = {(row.run_id, getattr(row, key_column)): dict(vars(row)) for row in rows}
    for write in _get_valid_writes(tables):
        key = (write.run_id, getattr(write, key_column))
        key_fields = pick(write, "run_id", key_column)
        if write.op == f"add_{item_type}":
            items.setdefault(
                key, dict(key_fields, status="pending", error_message=None)
            )
        elif write.op == f"mark_{item_type}" and (
            key in items or item_type == "domain"
        ):
            items[key] = key_fields | pick(write, "status", "error_message")
    return items.values()


def merge_run_courses(tables):
    return _merge_work_items(tables, tables.run_courses, "course", "course_id")


def merge_run_domains(tables):
    return _merge_work_items(tables, tables.run_domains, "domain", "data_domain")


def merge_ingested_files(tables):
    def get_merge_key(row):
        return row.vendor, row.data_domain, row.source_key

    existing = {
        get_merge_key(row): dict(vars(row), change="kept")
        for row in tables.ingested_files
    }
    upserts = {
        get_merge_key(write): dict(
            pick(write, "vendor", "data_domain", "source_key", "run_id"),
            completed_at=write.written_at,
            change="updated" if get_merge_key(write) in existing else "inserted",
        )
        for write in _get_valid_writes(tables)
        if write.op == "file_done"
    }
    return (existing | upserts).values()


def stream_run_progress(tables):
    for run_id, writes in group_by_key(
        _get_valid_writes(tables), lambda write: write.run_id
    ).items():
        by_op = group_by_key(writes, lambda write: write.op)
        latest_page_writes = {
            _get_page_key(write): write
            for write in writes
            if write.op.startswith("page_")
        }.values()
        record_counts = [
            write.records_count
            for write in latest_page_writes
            if write.op == "page_completed"
        ]
        yield dict(
            run_id=run_id,
            vendor=by_op["start_run"][0].vendor if "start_run" in by_op else None,
            status=(
                by_op["finish_run"][-1].status if "finish_run" in by_op else "running"
            ),
            pages_completed=len(record_counts),
            pages_failed=len(latest_page_writes) - len(record_counts),
            records_count=sum(record_counts),
            last_written_at=writes[-1].written_at,
        )


def stale_lock_sweep(tables):
    locks = []
    for lock in tables.vendor_locks:
        last_seen_text = (
            lock.acquired_at if lock.heartbeat_at is None else lock.heartbeat_at
        )
        last_seen_at = parse_iso_timestamp(last_seen_text, zone_required=True)
        ttl = getattr(tables.feed.get(lock.vendor), "lock_ttl_seconds", 3600)
        stale = last_seen_at is None or last_seen_at < NOW - timedelta(seconds=ttl)
        locks.append(
            dict(pick(lock, "vendor", "run_id"), last_seen_at=last_seen_at, stale=stale)
        )
    stale_run_ids = {lock["run_id"] for lock in locks if lock["stale"]}
    run_states = {
        run.run_id: (
            ("failed", NOW, "Stale vendor lock was reclaimed")
            if run.status == "running" and run.run_id in stale_run_ids
            else (run.status, run.finished_at, run.error_message)
        )
        for run in tables.runs
    }
    for lock in locks:
        state = run_states.get(lock["run_id"], (None, None, None))
        yield lock | dict(zip(("run_status", "finished_at", "error_message"), state))
