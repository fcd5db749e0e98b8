"""Schemas, keys and status values of the input tables."""

SCHEMAS = {
    # Settings for each vendor account. Unused settings are ''.
    "feeds": """
        vendor STRING, kind STRING, configured BOOLEAN, page_size INT, lock_ttl_seconds INT,
        retention_days INT, history_start STRING, catalog_code STRING, remote_dir STRING,
        report_prefix STRING, load_mode STRING, filter_status STRING, filter_site STRING,
        filter_from STRING, filter_to STRING, secrets ARRAY<STRING>""",
    # API settings for each account: a URL per data domain, headers and the token request. Strings
    # may contain the placeholders {token}, {course_id} and {0}, {1}, ... for the feed's secrets.
    "api_endpoints": """
        vendor STRING, urls MAP<STRING, STRING>, headers MAP<STRING, STRING>, token_url STRING,
        token_fields MAP<STRING, STRING>, token_as_json BOOLEAN, token_login STRING,
        max_concurrency INT""",
    # The server that hosts each account's reports. The password is a placeholder such as {0}.
    "file_servers": """
        vendor STRING, address STRING, password STRING, known_hosts STRING, max_concurrency INT""",
    # One row per HTTP attempt, with the raw response body.
    "responses": """
        response_id BIGINT, vendor STRING, run_id STRING, data_domain STRING, course_id STRING,
        page_offset BIGINT, request_parameters STRING, fetched_at TIMESTAMP_NTZ, http_status INT,
        error_kind STRING, error_text STRING, raw_payload BINARY""",
    # One row per attempt to download a daily CSV report.
    "report_downloads": """
        download_id BIGINT, vendor STRING, run_id STRING, requested_path STRING,
        downloaded_at TIMESTAMP_NTZ, error_kind STRING, remote_path STRING, file_name STRING,
        file_size BIGINT, modified_at TIMESTAMP_NTZ, raw_payload BINARY""",
    # One row per file in a raw layer stored as a directory of small files.
    "stored_objects": "object_path STRING, modified_at TIMESTAMP_NTZ, raw_payload BINARY",
    # Ledger tables: runs, and the pages, courses and domains each run processed.
    "runs": """
        run_id STRING, vendor STRING, status STRING, started_at TIMESTAMP_NTZ,
        finished_at TIMESTAMP_NTZ, error_message STRING, catalog_completed BOOLEAN""",
    "checkpoints": """
        run_id STRING, data_domain STRING, course_id STRING, page_offset BIGINT, vendor STRING,
        status STRING, started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, records_count BIGINT,
        error_message STRING""",
    "run_courses": "run_id STRING, course_id STRING, status STRING, error_message STRING",
    "run_domains": "run_id STRING, data_domain STRING, status STRING, error_message STRING",
    # The run holding each vendor's lock. Timestamps are strings, expected as ISO 8601 with a zone.
    "vendor_locks": "vendor STRING, run_id STRING, acquired_at STRING, heartbeat_at STRING",
    # Every report file ever ingested. Rows are retained after their run is deleted.
    "ingested_files": """
        vendor STRING, data_domain STRING, source_key STRING, run_id STRING,
        completed_at TIMESTAMP_NTZ""",
    # One row per pending ledger change.
    "ledger_writes": """
        write_id BIGINT, written_at TIMESTAMP_NTZ, op STRING, run_id STRING, vendor STRING,
        data_domain STRING, course_id STRING, page_offset BIGINT, status STRING,
        records_count BIGINT, source_key STRING, error_message STRING""",
}

# The unique ID column of each append-only table.
LOG_ID_COLUMNS = {
    "responses": "response_id",
    "report_downloads": "download_id",
    "ledger_writes": "write_id",
}

# A run loads one vendor, a chain is one paginated fetch within a run, and a request is one page.
RUN_KEY = ["vendor", "run_id"]
RUN_DOMAIN_KEY = [*RUN_KEY, "data_domain"]
RUN_COURSE_KEY = [*RUN_KEY, "course_id"]
CHAIN_KEY = [*RUN_DOMAIN_KEY, "course_id"]
REQUEST_KEY = [*CHAIN_KEY, "page_offset"]
REPORT_KEY = ["vendor", "requested_path"]
RUN_REPORT_KEY = [*RUN_KEY, "requested_path"]
CHECKPOINT_KEY = ["run_id", "data_domain", "course_id", "page_offset"]
INGESTED_FILE_KEY = ["vendor", "data_domain", "source_key"]

# Sort keys that define a total order from oldest to newest.
RUN_ORDER = ["started_at", "run_id"]
ATTEMPT_ORDER = ["fetched_at", "response_id"]
RECORD_ORDER = [*ATTEMPT_ORDER, "position"]
DOWNLOAD_ORDER = ["downloaded_at", "download_id"]
WRITE_ORDER = ["written_at", "write_id"]

# Ledger tables whose rows are deleted along with their run.
RUN_TABLES = ("runs", "checkpoints", "run_courses", "run_domains")

ENDED_RUN_STATUSES = ("succeeded", "partial_failure", "failed")
FAILURE_STATUSES = ("failed", "retryable_failed", "terminal_failed")
OUTSTANDING_STATUSES = ("pending", "failed", "retryable_failed")
