"""Classify HTTP responses and roll up page, file and domain outcomes into a run status.

The response rules read the columns of a request attempt and the ``kind`` of its feed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursekeep.functions.common import is_true
from coursekeep.schemas import FAILURE_STATUSES, OUTSTANDING_STATUSES


def size_bytes() -> Column:
    """Return the payload size in bytes, or 0 if the payload is null."""
    return F.coalesce(F.length("raw_payload"), F.lit(0)).cast("bigint")


def checksum() -> Column:
    """Return the SHA-256 hash of the payload."""
    return F.sha2("raw_payload", 256)


def is_successful_response() -> Column:
    return is_true(F.col("http_status").between(200, 299))


def is_retried_immediately() -> Column:
    """Check whether the client retries a failed request immediately."""
    status = F.col("http_status")
    is_transport_error = F.col("error_kind").isin("timeout", "network")
    return is_true(F.coalesce((status == 429) | (status >= 500), is_transport_error))


def is_retryable() -> Column:
    """Check whether a failed request may succeed in a later run."""
    status = F.col("http_status")
    is_transient = status.isNull() | status.isin(408, 429) | (status >= 500)
    return F.when(F.col("kind") == "classroom", is_retried_immediately()).otherwise(
        is_transient
    )


def failure_cause() -> Column:
    """Classify why an inspected attempt produced no page.

    The result is ``no_reply``, ``over_limit``, ``not_json`` or ``http_error``.
    """
    return (
        F.when(F.col("http_status").isNull(), "no_reply")
        .when(F.col("over_limit"), "over_limit")
        .when(is_successful_response(), "not_json")
        .otherwise("http_error")
    )


def has_status(*statuses: str) -> Column:
    return F.col("status").isin(*statuses)


def is_completed() -> Column:
    return has_status("completed")


def is_failure() -> Column:
    return has_status(*FAILURE_STATUSES)


def is_pending_or_retryable() -> Column:
    """Check whether a course or domain is eligible for a first attempt or a retry."""
    return has_status(*OUTSTANDING_STATUSES)


def unit_status(completed: Column, retryable: Column) -> Column:
    """Return the status of a single request or report."""
    return (
        F.when(completed, "completed")
        .when(retryable, "retryable_failed")
        .otherwise("terminal_failed")
    )


def course_rollup(failed: Column, terminal_count: Column) -> Column:
    """Derive a domain's status from its course counts; terminal failures take precedence."""
    return (
        F.when(terminal_count > 0, "terminal_failed")
        .when(failed > 0, "retryable_failed")
        .otherwise("completed")
    )


def file_rollup(retryable_count: Column, terminal_count: Column) -> Column:
    """Derive a domain's status from its report file counts; retryable failures take precedence."""
    return (
        F.when(retryable_count > 0, "retryable_failed")
        .when(terminal_count > 0, "terminal_failed")
        .otherwise("completed")
    )


def run_rollup(failed: Column) -> Column:
    """Aggregate the status of a finished run using the rule for its vendor kind.

    Expects one row per unit of work, with the columns kind, data_domain and status, grouped by
    run and kind. ``failed`` is the condition under which a unit counts as failed.
    """
    kind, domain = F.col("kind"), F.col("data_domain")
    catalog_failed = F.count_if(failed & (domain == "course_catalog")) > 0
    history_failed = F.count_if(failed & (domain == "learning_history")) > 0
    all_failed = F.count_if(~failed) == 0
    no_terminal_failures = F.count_if(has_status("terminal_failed")) == 0
    run_failed = (
        F.when(kind == "lms", catalog_failed)
        .when(kind.isin("mooc", "video"), catalog_failed & history_failed)
        .when(kind.isin("skills", "codelab"), all_failed & no_terminal_failures)
        .when(kind == "business", all_failed)
        .when(kind == "classroom", True)
    )
    return (
        F.when(F.count_if(failed) == 0, "succeeded")
        .when(run_failed, "failed")
        .otherwise("partial_failure")
    )
