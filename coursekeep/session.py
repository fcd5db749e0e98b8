"""Spark session setup and helpers for intermediate tables in the checkpoint directory."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coursekeep.sources.file_system import FileSystem

Result = TypeVar("Result")

SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use the last value when a vendor sends duplicate keys in a JSON object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # These two options speed up building and compiling the large page validation expressions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
CONCURRENT_ACTIONS = 8
# Output is only read after its write returns, so no _SUCCESS marker is needed.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temp_dirs: ContextVar[list[str] | None] = ContextVar("short_lived", default=None)


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The jobs also work with any other session."""
    builder = SparkSession.builder.appName("coursekeep")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="coursekeep-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/coursekeep/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in the checkpoint directory and read it back.

    The result survives executor loss and gives downstream steps column pruning and accurate size
    statistics. It is deleted when the enclosing ``short_lived_steps`` block exits, or otherwise on
    application exit. Pass ``schema`` to read it back with storage-compatible types, such as an
    MLlib vector in place of its underlying struct.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.options(**NO_SUCCESS_MARKER).parquet(path)
    if (temp_dirs := _temp_dirs.get()) is None:
        FileSystem(spark, path).delete_on_exit(path)
    else:
        temp_dirs.append(path)
    return spark.read.schema(schema or rows.schema).parquet(path)


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in the block on exit, so streaming jobs don't accumulate them."""
    temp_dirs: list[str] = []
    token = _temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _temp_dirs.reset(token)
        for path in temp_dirs:
            FileSystem(spark, path).delete(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    Applies to the whole session while the block runs. No-op if ``SHUFFLE_CLEANUP`` is already set.
    """
    if spark.conf.get(SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def ship_modules_with_tasks(*module_names: str) -> None:
    """Register modules to be pickled by value, so they need not be installed on executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
