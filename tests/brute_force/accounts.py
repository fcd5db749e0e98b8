"""Reference implementations of per-account fetch planning and the secret exposure audit."""

from tests.brute_force.records import (
    NOW,
    _iter_activity_windows,
    validate_class_filter,
    history_start,
)
from tests.brute_force.tables import FIRST_OFFSETS
from tests.brute_force.values import EPOCH, group_by_key, micros

# Query string for each domain's first request; S is the page size.
QUERY_TEMPLATES = {
    "lms course_catalog": "_limit={S}&_offset=0&_filter=vendor ne 'Reelwise Learning'",
    "skills skill_taxonomy": "PageNumber=1&PageSize={S}",
    "skills skill_inventory": "pageNumber=1&pageSize={S}&searchText=ÖR",
    "skills assessment_history": "PageNo=1&PageSize={S}"
    "&startDate=2000-01-01T00:00:00Z&endDate=2026-03-13T22:00:00Z",
    "codelab course_catalog_live": "",
    "codelab course_catalog_archived": "",
    "codelab learning_history": "page=1&pageSize={S}&eventType=completed",
    "mooc course_catalog": "start=0&limit={S}",
    "mooc learning_history": "start=0&limit={S}&includeS12n=true",
    "video course_catalog": "q=criteria&start=0&count={S}",
    "video learning_history": "q=criteria&start=0&count={S}&timeOffset.unit=DAY",
    "business course_catalog": "start=0&limit={S}&startDate=20260201",
    "classroom training_data": "",
}
SCANNED_COLUMNS = """responses.request_parameters responses.error_text responses.raw_payload
    report_downloads.raw_payload stored_objects.raw_payload runs.error_message
    checkpoints.error_message run_courses.error_message run_domains.error_message""".split()


def plan_fetch_requests(tables):
    for feed in tables.feeds:
        for data_domain in FIRST_OFFSETS[feed.kind]:
            if (template := QUERY_TEMPLATES.get(f"{feed.kind} {data_domain}")) is None:
                continue
            error = None
            params = list(filter(None, template.format(S=feed.page_size).split("&")))
            if feed.kind == "business":
                params.append(f"catalogs={feed.catalog_code}")
            elif feed.kind == "classroom" and feed.load_mode == "filtered":
                error = (
                    None if validate_class_filter(feed) == "ok" else "invalid_filters"
                )
                names = ("status", "site", "actualStartDateFrom", "actualStartDateTo")
                settings = (
                    feed.filter_status,
                    feed.filter_site,
                    feed.filter_from,
                    feed.filter_to,
                )
                params += [
                    f"{name}={value}" for name, value in zip(names, settings) if value
                ]
            elif (feed.kind, data_domain) == ("video", "learning_history"):
                if history_start(feed) == NOW:
                    continue
                if window := next(_iter_activity_windows(feed), None):
                    params.append(f"startedAt={micros(window[0] - EPOCH) // 1000}")
                    params.append(f"timeOffset.duration={window[1]}")
                else:
                    error = "bad_history_start"
            error = error if feed.configured else "not_configured"
            yield dict(
                vendor=feed.vendor,
                data_domain=data_domain,
                problem=error,
                parameters=None if error else sorted(params),
            )


def secret_exposure_audit(tables):
    vendor_by_run_id = {run.run_id: run.vendor for run in tables.runs}

    def get_vendor(row):
        if "object_path" in row:
            return row["object_path"].split("/")[0]
        return row["vendor"] if "vendor" in row else vendor_by_run_id.get(row["run_id"])

    for qualified_column in SCANNED_COLUMNS:
        table, column = qualified_column.split(".")
        rows = map(dict, {tuple(vars(row).items()) for row in getattr(tables, table)})
        for vendor, vendor_rows in group_by_key(
            (r for r in rows if r[column] is not None), get_vendor
        ).items():
            if vendor in tables.feed:
                secrets = {
                    secret.encode() for secret in tables.feed[vendor].secrets if secret
                }
                values = (
                    r[column] if column == "raw_payload" else r[column].encode()
                    for r in vendor_rows
                )
                secrets_per_row = [
                    {secret for secret in secrets if secret in value}
                    for value in values
                ]
                yield dict(
                    vendor=vendor,
                    place=qualified_column,
                    rows_checked=len(secrets_per_row),
                    rows_exposed=sum(map(bool, secrets_per_row)),
                    secrets_exposed=len(set().union(*secrets_per_row)),
                )
