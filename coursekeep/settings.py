"""Session-wide job settings, read from the Spark configuration."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

Value = TypeVar("Value", int, str)


@dataclass(frozen=True)
class Setting(Generic[Value]):
    """A Spark configuration key and its default value."""

    key: str
    default: Value

    def get(self, spark: SparkSession) -> Value:
        return type(self.default)(spark.conf.get(self.key, str(self.default)))


# Time zone used for load dates and report delivery cutoffs.
TIME_ZONE = Setting("spark.coursekeep.timeZone", "+07:00")

# LMS catalogs resell this provider's courses, which also have their own feed.
RESOLD_PROVIDER = Setting("spark.coursekeep.resoldProvider", "Reelwise Learning")

# Number of days by which the latest expected report lags the load date.
REPORT_LAG_DAYS = Setting("spark.coursekeep.reportLagDays", 1)

# Lock owner ID for a load; randomly generated if empty. Reuse the same ID across retries so they
# take over the locks of a killed attempt instead of waiting for them to expire.
LOAD_ID = Setting("spark.coursekeep.loadId", "")

# Inputs up to this size on disk may be broadcast or sorted in a single task.
SMALL_INPUT_BYTES = Setting("spark.coursekeep.smallInputBytes", 16 * 1024 * 1024)

# Keys with more rows than this are treated as skewed and spread across multiple tasks.
HOT_KEY_ROWS = Setting("spark.coursekeep.hotKeyRows", 250_000)
