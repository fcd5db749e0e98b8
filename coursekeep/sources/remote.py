"""Calling vendors' servers from tasks, with a bound on the calls that an account gets at once.

Calls only read, so a task that is lost and run again does no harm.
"""

from __future__ import annotations

import random
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coursekeep.session import ship_modules_with_tasks

DEFAULT_CONCURRENCY = 5
MAX_RETRIES = 3
MAX_BACKOFF_SECONDS = 60
TIMEOUT_SECONDS = 60

ROWS_PER_BATCH = 1000
BYTES_PER_BATCH = 32 * 1024 * 1024


class Session(ABC):
    """The calls that one task makes for one account, one after the other."""

    def __init__(self, account: dict) -> None:
        self.account = account

    @abstractmethod
    def attempts(self, request: dict) -> Iterator[dict]:
        """The columns of each attempt at a request; the last is its answer."""

    def close(self) -> None:
        """Give up any connection."""

    def pause(self, seconds: float) -> None:
        time.sleep(seconds)

    def back_off(self, retries_made: int) -> None:
        self.pause(min(2**retries_made + random.random(), MAX_BACKOFF_SECONDS))

    def filled(self, template: str | None, **values: str | None) -> str:
        """A setting with ``{0}``, ``{1}`` and so on replaced by the account's secrets."""
        return (template or "").format(*self.account["secrets"], **values)


def execute_requests(
    requests: DataFrame,
    lane_by: str,
    order_by: str,
    open_session: Callable[[dict], Session],
    reply_schema: str,
) -> DataFrame:
    """One row per attempt: its request, its reply, ``attempt``, ``is_answer`` and ``tried_at``.

    Requests carry their vendor's settings and secrets in the struct ``account``, which is dropped.
    A hash of ``lane_by`` deals each account's requests out to at most max_concurrency tasks, which
    send those that share it by ``order_by``. A request that a session holds back has no attempt.
    ``tried_at`` is the executor's clock in epoch microseconds.
    """
    ship_modules_with_tasks(__name__)
    added = StructType.fromDDL(
        f"{reply_schema}, attempt INT, is_answer BOOLEAN, tried_at BIGINT"
    )
    schema = StructType([*requests.drop("account").schema, *added])
    lanes = F.greatest(
        F.coalesce("account.max_concurrency", F.lit(DEFAULT_CONCURRENCY)), F.lit(1)
    )
    tasks = requests.sparkSession.sparkContext.defaultParallelism
    return (
        requests.repartition(tasks, "vendor", F.pmod(F.xxhash64(lane_by), lanes))
        .sortWithinPartitions("vendor", lane_by, order_by)
        .withColumn("account_digest", F.md5(F.to_json("account")))
        .mapInArrow(
            partial(_execute_in_batches, open_session, to_arrow_schema(schema)), schema
        )
    )


def _execute_in_batches(
    open_session: Callable[[dict], Session],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for row in _iter_attempts(open_session, _requests(batches)):
        rows.append(row)
        size += len(row.get("raw_payload") or b"")
        if len(rows) >= ROWS_PER_BATCH or size >= BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _requests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """An account takes longer to convert than the rest of a row, so its requests share one copy."""
    converted, account = None, None
    for batch in batches:
        others = batch.select(
            [name for name in batch.schema.names if name != "account"]
        )
        for place, request in enumerate(others.to_pylist()):
            if (digest := request.pop("account_digest")) != converted:
                converted = digest
                account = batch["account"][place].as_py()
            yield request | {"account": account}


def _iter_attempts(
    open_session: Callable[[dict], Session], requests: Iterator[dict]
) -> Iterator[dict]:
    for account, own_requests in groupby(requests, itemgetter("account")):
        with closing(open_session(account)) as session:
            for request in own_requests:
                tries = [
                    (reply, time.time_ns() // 1000)
                    for reply in session.attempts(request)
                ]
                for number, (reply, tried_at) in enumerate(tries, start=1):
                    place = {"attempt": number, "is_answer": number == len(tries)}
                    yield {**request, **reply, **place, "tried_at": tried_at}
