"""Reference implementations of the jobs that process page records."""

import math
import re
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import batched, groupby, pairwise

from tests.brute_force.lms import get_field
from tests.brute_force.tables import is_resold
from tests.brute_force.values import (
    EPOCH,
    blank,
    parse_compact_date,
    from_millis,
    get,
    get_id,
    get_timestamp,
    group_by_key,
    parse_iso_timestamp,
    micros,
    pick,
    trim,
)

NOW = datetime(2026, 3, 13, 22)
CLASS_STATUSES = (
    """PLANNING ASSIGNED REVIEWING CANCELLED DECLINED INPROGRESS TRAINING_COMPLETED
    PENDING_CLOSE CLOSED""".split()
)


def get_latest_records(records, key=None):
    """Deduplicate (page, record) pairs by vendor and ID, keeping the last in input order.

    The ID is read from the `key` field, or defaults to the course ID. Blank IDs are dropped.
    """
    keyed_records = (
        (get_id(r, key) if key else page.course_id_of(r), page, r)
        for page, r in records
    )
    return {
        (page.vendor, record_id): (page, r)
        for record_id, page, r in keyed_records
        if not blank(record_id)
    }


def _parse_lms_timestamp(record, key):
    return parse_iso_timestamp(get_field(record, key))


def _sort_by_edit_time(records):
    return sorted(records, key=lambda pair: _parse_lms_timestamp(pair[1], "dateEdited"))


def _group_catalog_pages_by_run(tables, kinds):
    return group_by_key(
        tables.good_pages(kinds, "course_catalog"), lambda page: page.run
    ).items()


def select_catalog_courses(tables):
    for (vendor, run_id), pages in _group_catalog_pages_by_run(
        tables, "lms mooc video"
    ):
        pages = sorted(pages, key=lambda page: (page.page_offset, page.response_id))
        counts = Counter(course_id for page in pages for course_id in page.followed_ids)
        for position, (course_id, count) in enumerate(counts.items(), 1):
            yield dict(
                vendor=vendor,
                run_id=run_id,
                course_id=course_id,
                occurrences=count,
                list_position=position,
            )


def catalog_selection_counts(tables):
    for page in tables.good_pages("lms", "course_catalog"):
        selected = [record for record in page.records if not is_resold(record)]
        yield dict(
            pick(page, "response_id", "vendor", "run_id", "page_offset"),
            courses_received=len(page.records),
            courses_selected=len(selected),
            selected_without_id=sum(
                blank(page.course_id_of(record)) for record in selected
            ),
        )


def _parse_course_detail(response, course_id):
    if response is None:
        return "not_requested", None
    if not response.well_formed:
        return "not_found" if response.http_status == 404 else "failed", None
    for record in response.records:
        if response.course_id_of(record) == course_id:
            return "found", get(record, "durationMinutes", int)
    return "empty", None


def _get_course_titles(pages):
    pages = sorted(pages, key=lambda page: (page.fetched_at, page.response_id))
    titles = {
        page.course_id_of(r): page.title_of(r) for page in pages for r in page.records
    }
    return {
        course_id: title for course_id, title in titles.items() if not blank(course_id)
    }


def catalog_detail_lookup(tables):
    for run, pages in _group_catalog_pages_by_run(tables, "mooc video"):
        for course_id, title in _get_course_titles(pages).items():
            lookup_status, minutes = _parse_course_detail(
                tables.chains.get((*run, "course_detail", course_id), {}).get(1),
                course_id,
            )
            yield dict(
                pick(pages[0], "vendor", "run_id"),
                course_id=course_id,
                title=title,
                lookup=lookup_status,
                duration_minutes=minutes,
            )


def course_enrollment_counts(tables):
    records_by_chain = group_by_key(
        tables.records("lms", "learning_history"), lambda pair: pair[0].chain
    )
    for run, pages in _group_catalog_pages_by_run(tables, "lms"):
        for course_id in {
            course_id for page in pages for course_id in page.followed_ids
        }:
            enrollments = records_by_chain.get(
                (*run, "learning_history", course_id), []
            )
            latest = [
                record for _, record in get_latest_records(enrollments, "id").values()
            ]
            yield dict(
                pick(pages[0], "vendor", "run_id"),
                course_id=course_id,
                enrollments=len(latest),
                learners=len({get_field(record, "userId") for record in latest}),
                completions=sum(
                    get_field(record, "dateCompleted") is not None for record in latest
                ),
                mean_progress=(
                    sum(r["progress"] for r in latest) / len(latest) if latest else None
                ),
            )


def catalog_changes(tables):
    for vendor, runs in group_by_key(tables.run_starts, lambda run: run[0]).items():
        if getattr(tables.feed.get(vendor), "kind", "") not in (
            "lms",
            "mooc",
            "video",
            "business",
        ):
            continue
        traversals = ((run[1], tables.walk(run, "course_catalog")) for run in runs)
        snapshots = [
            (run_id, _get_course_titles(result.pages))
            for run_id, result in traversals
            if result.verdict == "complete"
        ]
        for (previous_run_id, old), (run_id, new) in pairwise(snapshots):
            for course_id in {course_id for course_id, _ in old.items() ^ new.items()}:
                yield dict(
                    vendor=vendor,
                    run_id=run_id,
                    course_id=course_id,
                    previous_run_id=previous_run_id,
                    change=(
                        "added"
                        if course_id not in old
                        else "renamed" if course_id in new else "removed"
                    ),
                    old_title=old.get(course_id),
                    new_title=new.get(course_id),
                )


def _split_filter_values(text):
    return [trim(entry) for entry in text.split(",")] if text else []


def validate_class_filter(feed):
    start, end = feed.filter_from, feed.filter_to
    if feed.load_mode == "full":
        return "ok"
    if all(map(blank, (feed.filter_status, feed.filter_site, start, end))):
        return "no_filter"
    if any(
        status not in CLASS_STATUSES
        for status in _split_filter_values(feed.filter_status)
    ):
        return "bad_status"
    if "" in _split_filter_values(feed.filter_site):
        return "blank_site"
    if any(text and not parse_compact_date(text) for text in (start, end)):
        return "bad_date"
    return "reversed_dates" if start and end and start > end else "ok"


def class_filter_validation(tables):
    filter_names = ("status", "site", "actualStartDateFrom", "actualStartDateTo")
    for feed in tables.feeds:
        if feed.kind == "classroom":
            filter_values = (
                feed.filter_status,
                feed.filter_site,
                feed.filter_from,
                feed.filter_to,
            )
            should_send = (
                feed.load_mode == "filtered" and validate_class_filter(feed) == "ok"
            )
            filters_sent = [
                name
                for name, value in zip(filter_names, filter_values)
                if value and should_send
            ]
            yield dict(
                vendor=feed.vendor,
                verdict=validate_class_filter(feed),
                filters_sent=filters_sent,
            )


def _matches_filter(feed, record):
    start = get(record, "actualStartDate", str)
    return feed.load_mode == "full" or (
        (
            not feed.filter_status
            or get(record, "status", str) in _split_filter_values(feed.filter_status)
        )
        and (
            not feed.filter_site
            or get(record, "site", str) in _split_filter_values(feed.filter_site)
        )
        and (not feed.filter_from or start is not None and start >= feed.filter_from)
        and (not feed.filter_to or start is not None and start <= feed.filter_to)
    )


def filtered_training_data(tables):
    for page in tables.good_pages("classroom"):
        if validate_class_filter(page.feed) != "ok":
            continue
        data = page.document["data"]
        match_counts = Counter(
            get_id(r, "classId")
            for r in data["classList"]
            if _matches_filter(page.feed, r)
        )
        students_by_class = group_by_key(
            data["studentList"], lambda student: get_id(student, "classId")
        )
        for class_id in match_counts.keys() - {None}:
            student_ids = {
                get_id(student, "studentId")
                for student in students_by_class.get(class_id, [])
            } - {None}
            yield dict(
                response_id=page.response_id,
                class_id=class_id,
                class_records=match_counts[class_id],
                student_ids=sorted(student_ids),
            )


def employee_profile_search(tables):
    profiles = get_latest_records(
        tables.records("skills", "skill_inventory"), "employeeId"
    )
    for (vendor, employee_id), (_, record) in profiles.items():
        name = get(record, "employeeName", str)
        modified_at = get_timestamp(record, "modifiedAt")
        if (
            name
            and "ör" in name.casefold()
            and modified_at
            and modified_at >= datetime(2026, 1, 1)
        ):
            yield dict(
                vendor=vendor,
                employee_id=employee_id,
                employee_name=name,
                modified_at=modified_at,
                skill_count=len(get(record, "skills", list) or []),
            )


def assessments_in_range(tables):
    reports = get_latest_records(
        tables.records("skills", "assessment_history"), "reportId"
    )
    for (vendor, report_id), (_, record) in reports.items():
        completed_at, sections = get_timestamp(record, "completedAt"), get(
            record, "sections", list
        )
        if completed_at and datetime(2000, 1, 1) <= completed_at <= NOW:
            yield dict(
                vendor=vendor,
                report_id=report_id,
                employee_id=get_id(record, "employeeId"),
                score=get(record, "score", int),
                completed_at=completed_at,
                sections=sections
                and [
                    dict(name=get(s, "name", str), score=get(s, "score", int))
                    for s in sections
                ],
            )


def _get_latest_events(tables):
    return get_latest_records(tables.records("codelab", "learning_history"), "id")


def filter_learning_events(tables):
    for (vendor, event_id), (_, record) in _get_latest_events(tables).items():
        occurred_at = get_timestamp(record, "occurredAt")
        is_course_completion = (
            record.get("contentType") == "course" and record.get("type") == "completed"
        )
        if (
            is_course_completion
            and occurred_at
            and datetime(2026, 1, 1) <= occurred_at <= datetime(2026, 3, 1)
        ):
            yield dict(
                vendor=vendor,
                event_id=event_id,
                user_id=get_id(record, "userId"),
                content_id=get_id(record, "contentId"),
                occurred_at=occurred_at,
            )


def repack_event_pages(tables):
    event_times = {
        key: get_timestamp(r, "occurredAt")
        for key, (_, r) in _get_latest_events(tables).items()
    }
    sorted_keys = sorted(
        event_times,
        key=lambda key: (event_times[key] is None, event_times[key] or EPOCH, key),
    )
    for vendor, keys in group_by_key(sorted_keys, lambda key: key[0]).items():
        page_size = tables.feed[vendor].page_size
        pages = list(batched((event_id for _, event_id in keys), page_size))
        for page_number, event_ids in enumerate(pages, 1):
            yield dict(
                vendor=vendor,
                page_number=page_number,
                event_ids=list(event_ids),
                total_items=len(keys),
                total_pages=len(pages),
                next_start=(
                    page_number * page_size if page_number < len(pages) else None
                ),
            )


def catalog_delta(tables):
    records = tables.records("business")
    matching_records = [
        (p, r)
        for p, r in records
        if get(p.parameters, "catalogs") == p.feed.catalog_code
    ]
    for (vendor, course_id), (page, record) in get_latest_records(
        matching_records
    ).items():
        updated_on = parse_compact_date(get(record, "updated", str))
        if updated_on and updated_on >= date(2026, 2, 1):
            yield dict(
                vendor=vendor,
                course_id=course_id,
                catalog_code=page.feed.catalog_code,
                title=page.title_of(record),
                updated_on=updated_on,
            )


def history_start(feed):
    if re.fullmatch("[0-9]+", feed.history_start):
        return from_millis(int(feed.history_start)) or datetime.max
    return parse_iso_timestamp(feed.history_start, zone_required=True)


def _iter_activity_windows(feed):
    start = history_start(feed)
    while feed.kind == "video" and start and start < NOW:
        yield start, min(14, math.ceil((NOW - start) / timedelta(days=1)))
        start += timedelta(days=14)


def activity_request_windows(tables):
    for feed in tables.feeds:
        start = history_start(feed)
        windows = list(enumerate(_iter_activity_windows(feed), 1))
        error = None
        if feed.kind == "video" and (start is None or start > NOW):
            error = (
                "future"
                if start
                else (
                    "no_zone"
                    if parse_iso_timestamp(feed.history_start)
                    else "unreadable"
                )
            )
            windows = [(0, (None, None))]
        for window_number, (window_start, days) in windows:
            yield dict(
                vendor=feed.vendor,
                window_number=window_number,
                window_start=window_start,
                started_at_ms=window_start and micros(window_start - EPOCH) // 1000,
                duration_days=days,
                problem=error,
            )


def activity_per_window(tables):
    latest_records = get_latest_records(
        tables.records("video", "learning_history"), "id"
    ).values()
    records_by_vendor = group_by_key(latest_records, lambda pair: pair[0].vendor)
    for feed in tables.feeds:
        timestamped_records = [
            (from_millis(get(r, "startedAt", int)), r)
            for _, r in records_by_vendor.get(feed.vendor, [])
        ]
        for start, days in _iter_activity_windows(feed):
            window_records = [
                r
                for ts, r in timestamped_records
                if ts and start <= ts < start + timedelta(days)
            ]
            user_ids = {get_id(record, "userId") for record in window_records}
            yield dict(
                vendor=feed.vendor,
                window_start=start,
                activities=len(window_records),
                learners=sum(not blank(user_id) for user_id in user_ids),
                seconds_viewed=sum(
                    get(record, "secondsViewed", int) or 0 for record in window_records
                ),
            )


def curated_courses(tables):
    records = _sort_by_edit_time(tables.records("lms", "course_catalog"))
    for (vendor, course_id), (_, record) in get_latest_records(records).items():
        if not is_resold(record):
            duration = get_field(record, "expireDuration")
            yield dict(
                vendor=vendor,
                course_id=course_id,
                name=record["name"],
                course_type=get_field(record, "courseType"),
                category_id=get_field(record, "categoryId"),
                active_status=get_field(record, "activeStatus"),
                provider=get(record, "vendor", str),
                tag_ids=get_field(record, "tagIds"),
                expire_duration={
                    unit: duration[unit]
                    for unit in ("years", "months", "days", "hours")
                },
                date_added=_parse_lms_timestamp(record, "dateAdded"),
                date_edited=_parse_lms_timestamp(record, "dateEdited"),
            )


def curated_enrollments(tables):
    records = _sort_by_edit_time(tables.records("lms", "learning_history"))
    for (vendor, enrollment_id), (_, record) in get_latest_records(
        records, "id"
    ).items():
        yield dict(
            vendor=vendor,
            enrollment_id=enrollment_id,
            course_id=get_field(record, "courseId"),
            user_id=get_field(record, "userId"),
            status=record["status"],
            progress=float(record["progress"]),
            score=float(record["score"]),
            time_spent=get_field(record, "timeSpent"),
            is_active=get_field(record, "isActive"),
            date_started=_parse_lms_timestamp(record, "dateStarted"),
            date_completed=_parse_lms_timestamp(record, "dateCompleted"),
            date_edited=_parse_lms_timestamp(record, "dateEdited"),
        )


def enrollment_status_history(tables):
    states_by_enrollment = {}
    for page, record in tables.records("lms", "learning_history"):
        if not blank(record["id"]):
            state = record["status"], float(record["progress"])
            edited_at = _parse_lms_timestamp(record, "dateEdited")
            states_by_enrollment.setdefault((page.vendor, record["id"]), {})[
                edited_at
            ] = state
    for (vendor, enrollment_id), states in states_by_enrollment.items():
        change_times = [
            next(edit_times) for _, edit_times in groupby(sorted(states), states.get)
        ]
        for version_number, (valid_from, valid_to) in enumerate(
            pairwise([*change_times, None]), 1
        ):
            yield dict(
                vendor=vendor,
                enrollment_id=enrollment_id,
                version_number=version_number,
                status=states[valid_from][0],
                progress=states[valid_from][1],
                valid_from=valid_from,
                valid_to=valid_to,
            )


def employee_skills(tables):
    taxonomy = get_latest_records(tables.records("skills", "skill_taxonomy"), "skillId")
    profiles = get_latest_records(
        tables.records("skills", "skill_inventory"), "employeeId"
    )
    for (vendor, employee_id), (_, record) in profiles.items():
        skills_by_id = group_by_key(
            get(record, "skills", list) or [], lambda skill: get_id(skill, "skillId")
        )
        for skill_id, skill_records in skills_by_id.items():
            if not blank(skill_id):
                levels = {get(skill, "proficiency", int) for skill in skill_records} - {
                    None
                }
                _, taxonomy_record = taxonomy.get((vendor, skill_id), (None, None))
                yield dict(
                    vendor=vendor,
                    employee_id=employee_id,
                    skill_id=skill_id,
                    proficiency=max(levels, default=None),
                    in_taxonomy=taxonomy_record is not None,
                    skill_name=get(taxonomy_record, "skillName", str),
                )


def unified_course_catalog(tables):
    records = tables.records(
        "", "course_catalog course_catalog_live course_catalog_archived"
    )
    records_by_course = group_by_key(
        records, lambda pair: (pair[0].vendor, pair[0].course_id_of(pair[1]))
    )
    for (vendor, course_id), course_records in records_by_course.items():
        if not blank(course_id):
            latest_page, record = course_records[-1]
            yield dict(
                vendor=vendor,
                course_id=course_id,
                kind=latest_page.kind,
                title=latest_page.title_of(record),
                archived=latest_page.data_domain == "course_catalog_archived",
                first_seen=min(page.ingestion_date for page, _ in course_records),
                last_seen=max(page.ingestion_date for page, _ in course_records),
                run_count=len({page.run_id for page, _ in course_records}),
            )


def extract_learning_activity(page, record):
    """Return the user ID, course ID and activity timestamp of a learning history record."""
    if page.kind == "lms":
        return (
            get_field(record, "userId"),
            get_field(record, "courseId"),
            _parse_lms_timestamp(record, "dateStarted"),
        )
    if page.kind == "video":
        course_id = get_id(record, "urn")
        timestamp = from_millis(get(record, "startedAt", int))
    else:
        course_id = get_id(record, "contentId")
        timestamp = get_timestamp(
            record, "enrolledAt" if page.kind == "mooc" else "occurredAt"
        )
    return get_id(record, "userId"), course_id, timestamp


def unified_learning_history(tables):
    activity_times = {}
    for page, record in get_latest_records(
        tables.records("", "learning_history"), "id"
    ).values():
        user_id, course_id, timestamp = extract_learning_activity(page, record)
        if not blank(user_id) and not blank(course_id):
            activity_times.setdefault(
                (page.vendor, user_id, course_id, page.kind), []
            ).append(timestamp)
    for key, timestamps in activity_times.items():
        yield dict(
            zip(("vendor", "user_id", "course_id", "kind"), key),
            records=len(timestamps),
            first_at=min(filter(None, timestamps), default=None),
            last_at=max(filter(None, timestamps), default=None),
        )


def prerequisite_closure(tables):
    graph = {
        key: {
            prereq_id
            for prereq_id in get_field(record, "prerequisiteCourseIds")
            if not blank(prereq_id)
        }
        for key, (_, record) in get_latest_records(
            tables.records("lms", "course_catalog")
        ).items()
    }
    for (vendor, course_id), frontier in graph.items():
        visited, distance = set(), 1
        while frontier:
            for prereq_id in frontier:
                yield dict(
                    vendor=vendor,
                    course_id=course_id,
                    prerequisite_id=prereq_id,
                    distance=distance,
                    in_catalog=(vendor, prereq_id) in graph,
                )
            visited = visited | frontier
            distance = distance + 1
            frontier = {
                neighbor
                for node in frontier
                for neighbor in graph.get((vendor, node), ())
            } - visited
