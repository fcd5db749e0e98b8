"""All jobs, bound to the timestamps and filters used to run them on the sample tables."""

import inspect
from datetime import date, datetime
from functools import partial

from coursekeep.jobs import discover_jobs

# Ledger jobs use an earlier `now` because the sample ledger ends before the first response.
LEDGER_NOW = datetime(2026, 3, 9, 23, 30)
NOW = datetime(2026, 3, 13, 22)
NEW_YEAR = datetime(2026, 1, 1)
FILTERS = [
    "skills.skill_inventory.searchText=ÖR",
    "codelab.learning_history.eventType=completed",
    "business.course_catalog.startDate=20260201",
]
LEDGER_JOBS = (
    """missing_report_ranges vendor_freshness stale_lock_sweep ledger_retention_purge
    close_interrupted_runs""".split()
)
PARAMETERS = {
    **dict.fromkeys(LEDGER_JOBS, dict(now=LEDGER_NOW)),
    "plan_fetch_requests": dict(filters=FILTERS),
    "employee_profile_search": dict(search_text="ÖR", modified_since=NEW_YEAR),
    "assessments_in_range": dict(include_sections=True),
    "filter_learning_events": dict(
        content_type="course",
        event_type="completed",
        start=NEW_YEAR,
        end=datetime(2026, 3, 1),
    ),
    "catalog_delta": dict(start_date=date(2026, 2, 1)),
    "enrollment_completion_model": dict(train_before=NEW_YEAR),
}


def _bind_parameters(name, job):
    default_kwargs = dict(now=NOW) if "now" in inspect.signature(job).parameters else {}
    return partial(job, **default_kwargs | PARAMETERS.get(name, {}))


JOBS = {name: _bind_parameters(name, job) for name, job in discover_jobs().items()}
