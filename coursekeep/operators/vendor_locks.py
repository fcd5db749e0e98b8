"""Per-vendor locks that a load acquires and releases through commits to ``vendor_locks``."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions.times import timestamp_literal, format_iso_timestamp
from coursekeep.operators import ledger
from coursekeep.operators.joins import union_all
from coursekeep.settings import LOAD_ID
from coursekeep.sources.lake import Change, Table
from coursekeep.sources.workspace import Workspace

VENDOR_LOCKS = Table("vendor_locks")
# A lock is renewed between load steps once this fraction of its TTL has elapsed.
RENEWAL_TTL_FRACTION = 0.25
MAX_VENDORS_IN_MESSAGE = 20


class LockError(RuntimeError):
    """Raised when another load holds vendor locks that this load needs."""


@dataclass(frozen=True)
class LockHolder:
    """Manages one load's locks, which use ``name`` as their run_id. Its clock starts at ``now``."""

    name: str
    now: datetime
    began: float = field(default_factory=time.monotonic)

    @classmethod
    def of(cls, spark: SparkSession, now: datetime) -> LockHolder:
        return cls(LOAD_ID.get(spark) or f"load-{uuid.uuid4().hex}", now)

    def own(self, tables: Workspace) -> DataFrame:
        return tables.read_or_empty(VENDOR_LOCKS.name).where(self._is_own)

    def reclaimable(self, tables: Workspace, vendors: DataFrame) -> DataFrame:
        """Return locks on ``vendors`` that are stale or left by an earlier attempt of this load."""
        locks = tables.read_or_empty(VENDOR_LOCKS.name)
        flagged_locks = ledger.flag_stale_locks(locks, tables.read("feeds"), self.now)
        reclaimable_locks = flagged_locks.where(F.col("stale") | self._is_own).select(
            locks.columns
        )
        return reclaimable_locks.join(vendors, "vendor", "left_semi")

    def claim(
        self, tables: Workspace, vendors: DataFrame, reclaimed_locks: DataFrame
    ) -> Change:
        """Build the change that locks each vendor that is unlocked or in ``reclaimed_locks``."""
        retained_locks = tables.read_or_empty(VENDOR_LOCKS.name).join(
            reclaimed_locks, "vendor", "left_anti"
        )
        acquired_at = format_iso_timestamp(timestamp_literal(self.now))
        vendors_to_lock = (
            vendors.select("vendor")
            .distinct()
            .join(retained_locks, "vendor", "left_anti")
        )
        lock_columns = {
            "run_id": F.lit(self.name),
            "acquired_at": acquired_at,
            "heartbeat_at": acquired_at,
        }
        return VENDOR_LOCKS.replace(
            union_all(retained_locks, vendors_to_lock.withColumns(lock_columns))
        )

    def confirm(self, tables: Workspace, acquired_locks: DataFrame) -> None:
        """Raise ``LockError`` if this load no longer holds every lock it acquired."""
        lost_locks = acquired_locks.join(self.own(tables), "vendor", "left_anti")
        raise_if_locked(lost_locks, "This load has lost its locks on")

    def renew_if_due(self, tables: Workspace, acquired_locks: DataFrame) -> None:
        elapsed = timedelta(seconds=time.monotonic() - self.began)
        flagged_locks = ledger.flag_stale_locks(
            acquired_locks,
            tables.read("feeds"),
            self.now + elapsed / RENEWAL_TTL_FRACTION,
        )

        def build_renewal_changes() -> list[Change]:
            self.confirm(tables, acquired_locks)
            heartbeat = F.when(
                self._is_own,
                format_iso_timestamp(timestamp_literal(self.now + elapsed)),
            )
            updates = {"heartbeat_at": F.coalesce(heartbeat, "heartbeat_at")}
            return [
                VENDOR_LOCKS.replace(
                    tables.read(VENDOR_LOCKS.name).withColumns(updates)
                )
            ]

        if not flagged_locks.where("stale").isEmpty():
            tables.commit_on_newest(build_renewal_changes)

    def release(self, tables: Workspace) -> Change:
        """Build the change that releases this load's locks.

        Committing it conflicts with any lock takeover that happened after the table was read.
        """
        return VENDOR_LOCKS.replace(
            tables.read_or_empty(VENDOR_LOCKS.name).where(~self._is_own)
        )

    @property
    def _is_own(self) -> Column:
        return F.col("run_id") == self.name


def raise_if_locked(vendors: DataFrame, message: str) -> None:
    """Raise a ``LockError`` listing the first vendors by name, unless ``vendors`` is empty."""
    vendors = vendors.select("vendor").distinct()
    if vendor_names := [
        name for (name,) in vendors.orderBy("vendor").take(MAX_VENDORS_IN_MESSAGE)
    ]:
        raise LockError(
            f"{message} {vendors.count()} vendors: {', '.join(vendor_names)}"
        )
