"""Helpers for processing text in Python workers using size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from coursekeep.functions.text import or_empty
from coursekeep.session import ship_modules_with_tasks

Batches = Iterator[pa.RecordBatch]
Built = TypeVar("Built")


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe for Python: replace null with an empty string, invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(or_empty(text))


def apply_text_udf(
    func: Callable[[str], object], return_type: pa.DataType, text: Column | str
) -> Column:
    """Apply a function to each full text in an Arrow UDF, decoding one Python string at a time."""
    ship_modules_with_tasks(__package__)

    def apply(texts):
        return pa.array([func(text.as_py()) for text in texts], return_type)

    return F.arrow_udf(apply, from_arrow_type(return_type))(sanitize_utf8(text))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow``, shipping this package so that executors don't need it installed."""
    ship_modules_with_tasks(__package__)
    return df.mapInArrow(func, schema)


def get_or_build_on_worker(
    factory: Callable[[bytes], Built], broadcast: Broadcast
) -> Built:
    """Build an object from a broadcast once per Python worker and reuse it across a job's tasks.

    It is cached on the worker's copy of the broadcast, so it is released when the worker moves on
    to other work.
    """
    if not hasattr(broadcast, "built"):
        broadcast.built = factory(broadcast.value)
    return broadcast.built


def split_batch_by_size(batch: pa.RecordBatch, sizes: pa.Array, limit: int) -> Batches:
    """Split a batch on row boundaries into the fewest even slices of up to about ``limit`` size."""
    if not batch.num_rows:
        return
    end_offsets = np.cumsum(sizes.to_numpy(), dtype=np.int64)
    target_offsets = np.linspace(0, end_offsets[-1], end_offsets[-1] // limit + 2)[1:-1]
    boundaries = sorted(
        {0, *np.searchsorted(end_offsets, target_offsets).tolist(), batch.num_rows}
    )
    for start, stop in pairwise(boundaries):
        yield batch.slice(start, stop - start)


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Batches:
    """Split batches so that each holds up to about ``limit`` bytes of ``text``."""
    for batch in batches:
        yield from split_batch_by_size(batch, pc.binary_length(batch["text"]), limit)


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes and the offsets delimiting each string."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_list_array(values: np.ndarray, lengths: Iterable[int]) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
