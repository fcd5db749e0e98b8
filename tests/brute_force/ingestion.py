"""Brute-force reference implementations of the daily ingestion jobs and their ledger writes."""

from datetime import timedelta

from tests.brute_force import reports
from tests.brute_force.records import NOW, validate_class_filter, history_start
from tests.brute_force.tables import FIRST_OFFSETS
from tests.brute_force.values import group_by_key, parse_iso_timestamp, to_local_date


def _iter_runs(tables, kind):
    for run, started_at in tables.run_starts.items():
        feed = tables.feed.get(run[0])
        if feed and feed.kind == kind:
            yield run, feed, dict(
                vendor=run[0], run_id=run[1], ingestion_date=to_local_date(started_at)
            )


def _count_landed_pages(*walks):
    return sum(page.storable for walk in walks for page in walk.pages)


def _count_records(*walks):
    return sum(
        len(page.records) for walk in walks for page in walk.pages if page.well_formed
    )


def _get_course_walks(tables, run, catalog, data_domain):
    if catalog.status != "completed":
        return []
    course_ids = {
        course_id for page in catalog.pages for course_id in page.followed_ids
    }
    return [tables.walk(run, data_domain, course_id) for course_id in course_ids]


def _derive_run_status(statuses, failed):
    return (
        "succeeded"
        if set(statuses) == {"completed"}
        else "failed" if failed else "partial_failure"
    )


def lms_ingestion(tables):
    for run, _, row in _iter_runs(tables, "lms"):
        catalog = tables.walk(run, "course_catalog")
        course_walks = _get_course_walks(tables, run, catalog, "learning_history")
        statuses = [walk.status for walk in course_walks]
        yield dict(
            row,
            run_status=_derive_run_status(
                [catalog.status, *statuses], catalog.status != "completed"
            ),
            pages_landed=_count_landed_pages(catalog, *course_walks),
            catalog_records=_count_records(catalog),
            enrollment_records=_count_records(*course_walks),
            courses_succeeded=statuses.count("completed"),
            courses_failed=len(statuses) - statuses.count("completed"),
        )


def _build_domain_rows(row, domains, failed):
    run_status = _derive_run_status([status for status, _ in domains.values()], failed)
    for data_domain, (status, walks) in domains.items():
        yield dict(
            vendor=row["vendor"],
            run_id=row["run_id"],
            data_domain=data_domain,
            ingestion_date=row["ingestion_date"],
            domain_status=status,
            pages_landed=_count_landed_pages(*walks),
            records_count=_count_records(*walks),
            run_status=run_status,
        )


def _ingest_independent_domains(tables, kind):
    for run, _, row in _iter_runs(tables, kind):
        walks = {domain: tables.walk(run, domain) for domain in FIRST_OFFSETS[kind]}
        failed = all(walk.status == "retryable_failed" for walk in walks.values())
        yield from _build_domain_rows(
            row, {domain: (w.status, [w]) for domain, w in walks.items()}, failed
        )


def skills_ingestion(tables):
    return _ingest_independent_domains(tables, "skills")


def codelab_ingestion(tables):
    return _ingest_independent_domains(tables, "codelab")


def _ingest_catalog_with_details(tables, kind):
    for run, feed, row in _iter_runs(tables, kind):
        catalog = tables.walk(run, "course_catalog")
        history = tables.walk(run, "learning_history")
        detail_walks = _get_course_walks(tables, run, catalog, "course_detail")
        statuses = {walk.status for walk in detail_walks}
        if catalog.status != "completed" or "terminal_failed" in statuses:
            detail_status = "terminal_failed"
        else:
            detail_status = (
                "retryable_failed" if "retryable_failed" in statuses else "completed"
            )
        domains = {
            "course_catalog": (catalog.status, [catalog]),
            "course_detail": (detail_status, detail_walks),
            "learning_history": (history.status, [history]),
        }
        history_start_at = history_start(feed)
        if kind == "video" and (
            history_start_at is None or history_start_at > tables.run_starts[run]
        ):
            domains["learning_history"] = ("pending", [])
        failed = "completed" not in (catalog.status, domains["learning_history"][0])
        yield from _build_domain_rows(row, domains, failed)


def mooc_ingestion(tables):
    return _ingest_catalog_with_details(tables, "mooc")


def video_ingestion(tables):
    return _ingest_catalog_with_details(tables, "video")


def business_ingestion(tables):
    ingested_keys = reports.get_ingested_file_keys(tables)
    final_downloads = reports.get_final_downloads(tables)
    for run, feed, row in _iter_runs(tables, "business"):
        catalog = tables.walk(run, "course_catalog")
        calendar = reports.build_report_calendar(
            feed, row["ingestion_date"] - timedelta(1)
        )
        files_ingested, errors = 0, []
        for path in (calendar or {}).values():
            if (feed.vendor, path) not in ingested_keys:
                download = final_downloads.get((*run, path))
                if download and reports.is_sound(download):
                    ingested_keys.add((feed.vendor, path))
                    files_ingested += 1
                else:
                    errors.append(download and download.error_kind)
        if set(errors) - {None, "not_found"}:
            history_status = "retryable_failed"
        else:
            history_status = (
                "terminal_failed" if errors or calendar is None else "completed"
            )
        statuses = [catalog.status, history_status]
        yield dict(
            row,
            catalog_status=catalog.status,
            catalog_records=_count_records(catalog),
            history_status=history_status,
            files_taken=files_ingested,
            files_failed=len(errors),
            run_status=_derive_run_status(statuses, "completed" not in statuses),
        )


def classroom_ingestion(tables):
    for run, feed, row in _iter_runs(tables, "classroom"):
        walk = (
            tables.walk(run, "training_data")
            if validate_class_filter(feed) == "ok"
            else None
        )
        status = walk.status if walk else "pending"
        data = walk.pages[0].document["data"] if status == "completed" else {}
        class_count = len(data.get("classList", []))
        student_count = len(data.get("studentList", []))
        yield dict(
            row,
            domain_status=status,
            landed=bool(walk and walk.pages),
            class_count=class_count,
            student_count=student_count,
            records_count=class_count + student_count,
            run_status=_derive_run_status([status], True),
        )


INGESTION_JOBS = {
    "lms": lms_ingestion,
    "skills": skills_ingestion,
    "codelab": codelab_ingestion,
    "mooc": mooc_ingestion,
    "video": video_ingestion,
    "business": business_ingestion,
    "classroom": classroom_ingestion,
}


def daily_ingestion(tables):
    jobs = INGESTION_JOBS.values()
    statuses = {
        (r["vendor"], r["run_id"]): r["run_status"] for job in jobs for r in job(tables)
    }
    for lock in tables.vendor_locks:
        feed = tables.feed.get(lock.vendor)
        last_seen_text = (
            lock.acquired_at if lock.heartbeat_at is None else lock.heartbeat_at
        )
        last_seen_at = parse_iso_timestamp(last_seen_text, zone_required=True)
        if (
            feed
            and last_seen_at
            and (NOW - last_seen_at).total_seconds() <= feed.lock_ttl_seconds
        ):
            statuses |= {run: "locked" for run in statuses if run[0] == lock.vendor}
    runs_by_vendor_date = group_by_key(
        tables.run_starts, lambda run: (run[0], to_local_date(tables.run_starts[run]))
    )
    for day in {day for _, day in runs_by_vendor_date}:
        for feed in tables.feeds:
            if feed.configured:
                runs = runs_by_vendor_date.get((feed.vendor, day), [])
                yield dict(
                    vendor=feed.vendor,
                    ingestion_date=day,
                    kind=feed.kind,
                    runs_found=len(runs),
                    run_id=runs[-1][1] if runs else None,
                    run_status=statuses[runs[-1]] if runs else "not_run",
                )


def _build_ledger_write(op, **columns):
    optional_columns = (
        "data_domain",
        "course_id",
        "page_offset",
        "source_key",
        "status",
        "records_count",
    )
    return {"op": op, **dict.fromkeys(optional_columns), **columns}


def _get_completed_pages(walk):
    return [
        p
        for p in walk.pages
        if p.well_formed or (p.storable and p.kind in ("mooc", "video"))
    ]


def _build_walk_writes(walk, **chain):
    for page in _get_completed_pages(walk):
        count = len(page.records)
        yield _build_ledger_write(
            "page_completed", **chain, page_offset=page.page_offset, records_count=count
        )
    if walk.status != "completed":
        yield _build_ledger_write(
            "page_failed", **chain, page_offset=walk.offset, status=walk.status
        )


def _build_page_writes(tables, run, kind, pending_domains):
    per_course_domains = {
        "lms": "learning_history",
        "mooc": "course_detail",
        "video": "course_detail",
    }
    for data_domain in FIRST_OFFSETS[kind].keys() - {
        per_course_domains.get(kind),
        *pending_domains,
    }:
        yield from _build_walk_writes(
            tables.walk(run, data_domain), data_domain=data_domain
        )
    if kind in per_course_domains:
        catalog = tables.walk(run, "course_catalog")
        if (kind, catalog.status) == ("lms", "completed"):
            yield _build_ledger_write("catalog_done")
        for course_id in {
            course_id
            for page in _get_completed_pages(catalog)
            for course_id in page.followed_ids
        }:
            yield _build_ledger_write("add_course", course_id=course_id)
            if catalog.status == "completed":
                walk = tables.walk(run, per_course_domains[kind], course_id)
                yield from _build_walk_writes(
                    walk, data_domain=per_course_domains[kind], course_id=course_id
                )
                yield _build_ledger_write(
                    "mark_course", course_id=course_id, status=walk.status
                )


def _build_report_writes(run, calendar, ingested_keys, final_downloads):
    history_columns = dict(data_domain="learning_history")
    if calendar is None:
        yield _build_ledger_write(
            "page_failed", **history_columns, page_offset=0, status="terminal_failed"
        )
    for day, path in (calendar or {}).items():
        if (run[0], path) in ingested_keys:
            continue
        download = final_downloads.get((*run, path))
        page_columns = dict(history_columns, page_offset=int(f"{day:%Y%m%d}"))
        if download and reports.is_sound(download):
            ingested_keys.add((run[0], path))
            yield _build_ledger_write("page_completed", **page_columns, records_count=0)
            yield _build_ledger_write("file_done", **history_columns, source_key=path)
        else:
            is_retryable = download and download.error_kind not in (None, "not_found")
            status = "retryable_failed" if is_retryable else "terminal_failed"
            yield _build_ledger_write("page_failed", **page_columns, status=status)


def _get_domain_statuses(kind, rows):
    if kind == "business":
        catalog_status = rows[0]["catalog_status"]
        history_status = rows[0]["history_status"]
        return {"course_catalog": catalog_status, "learning_history": history_status}
    domain_rows = (row for row in rows if "domain_status" in row)
    return {
        row.get("data_domain", "training_data"): row["domain_status"]
        for row in domain_rows
    }


def emit_ledger_writes(tables):
    ingested_keys = reports.get_ingested_file_keys(tables)
    final_downloads = reports.get_final_downloads(tables)
    for kind, job in INGESTION_JOBS.items():
        for run, rows in group_by_key(
            job(tables), lambda row: (row["vendor"], row["run_id"])
        ).items():
            domain_statuses = _get_domain_statuses(kind, rows)
            pending_domains = {
                domain
                for domain, status in domain_statuses.items()
                if status == "pending"
            }
            writes = [
                _build_ledger_write("start_run"),
                _build_ledger_write("finish_run", status=rows[0]["run_status"]),
            ]
            for domain, status in domain_statuses.items():
                writes.append(_build_ledger_write("add_domain", data_domain=domain))
                if domain not in pending_domains:
                    writes.append(
                        _build_ledger_write(
                            "mark_domain", data_domain=domain, status=status
                        )
                    )
            writes += _build_page_writes(tables, run, kind, pending_domains)
            if kind == "business":
                last_date = rows[0]["ingestion_date"] - timedelta(1)
                calendar = reports.build_report_calendar(tables.feed[run[0]], last_date)
                writes += _build_report_writes(
                    run, calendar, ingested_keys, final_downloads
                )
            yield from (dict(vendor=run[0], run_id=run[1], **write) for write in writes)
