"""Slow, sequential reference implementations of the jobs in plain Python.

They share no code with the library. Each takes a ``Tables`` and yields the job's rows as dicts.
"""

from tests.brute_force import (
    accounts,
    ingestion,
    ledger,
    pages,
    raw_files,
    records,
    reports,
)

MODULES = (accounts, ingestion, ledger, pages, raw_files, records, reports)


def find_reference_job(name: str):
    """Return a job's reference implementation, or None if it has none."""
    return next(
        (getattr(module, name) for module in MODULES if hasattr(module, name)), None
    )
