"""Compact binary files of token ids, written and read by Spark tasks.

::

    FOLDER/data/part-00012-ATTEMPT.s8b     segments of whole documents, sorted by doc_id
    FOLDER/index/                          Parquet: segment locations, counts and token offsets

A segment is a header (``HEADER_FORMAT``) followed by three Simple-8b streams of little-endian
words: delta-encoded doc_ids, document lengths and token ids. Each task attempt writes its own file,
and readers only open files listed in the index, which Spark commits. Orphaned files from lost
executors or speculative tasks are therefore never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.llm.batches import (
    Batches,
    to_list_array,
    split_batch_by_size,
    map_batches,
    get_or_build_on_worker,
    sanitize_utf8,
    split_batches_by_text_size,
)
from coursekeep.llm.ranges import with_running_totals
from coursekeep.llm.simple8b import pack, unpack
from coursekeep.llm.tokenizing import BatchTokenizer
from coursekeep.session import materialize
from coursekeep.sources.file_system import FileSystem, resolve_arrow_uri

MAGIC = b"S8B1"
# The magic bytes, the CRC-32 of the streams, and the number of words in each stream.
HEADER_FORMAT = "<4sI3Q"
MAX_BATCH_TEXT_BYTES = 10 * 1024 * 1024

_SEGMENT_SCHEMA = (
    "file STRING, offset BIGINT, length BIGINT, n_docs BIGINT, n_tokens BIGINT,"
    " first_doc_id BIGINT, part BIGINT"
)
_DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    *,
    end_id: int,
    segment_tokens: int = 1_000_000,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, and return the segment index.

    A null or empty text is written as ``end_id`` alone. A long text extends its segment rather than
    being split. Rows with a null doc_id come last. Rows that share a doc_id, including exact
    duplicates, are all written, ordered by text. Other columns are ignored, and empty input
    produces an empty index. Raises ``FileExistsError`` if the folder already has an index.
    """
    spark = docs.sparkSession
    index_folder = f"{folder}/index"
    if FileSystem(spark, folder).glob(index_folder):
        raise FileExistsError(index_folder)
    sort_order = [F.asc_nulls_last("doc_id")]
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    texts_df = texts_df.repartitionByRange(*sort_order).sortWithinPartitions(
        *sort_order, "text"
    )

    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_bytes())
    write_partition = partial(
        _write_part,
        resolve_arrow_uri(spark, folder),
        definition,
        end_id,
        segment_tokens,
    )
    segments = materialize(map_batches(texts_df, write_partition, _SEGMENT_SCHEMA))
    index = with_running_totals(
        segments, ["part", "offset"], {"end": F.col("n_tokens")}
    )
    index = index.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
        "part", "end"
    )
    index.write.parquet(index_folder)
    return spark.read.schema(index.schema).parquet(index_folder)


def read_token_files(
    spark: SparkSession, folder: str, *, with_ids: bool = True
) -> DataFrame:
    """Read each document's doc_id, start, n_tokens, ids_crc32 and, optionally, its token ids.

    ``start`` is the document's global token offset, and ids_crc32 is the checksum of its ids as
    little-endian 32-bit integers. A corrupt segment raises an error.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    segments = spark.read.parquet(f"{folder}/index").repartitionByRange(
        num_partitions, "start"
    )
    read_partition = partial(_read_segments, resolve_arrow_uri(spark, folder), with_ids)
    return map_batches(
        segments, read_partition, _DOCUMENT_SCHEMA + ", ids ARRAY<INT>" * with_ids
    )


def encode_segment(doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int) -> bytes:
    """Serialize documents into a segment. Documents with a null doc_id must come last."""
    non_null_doc_ids = doc_ids.drop_null().to_numpy().view(np.uint64)
    lengths = token_ids.value_lengths().to_numpy()
    tokens = np.insert(
        token_ids.flatten().to_numpy().view(np.uint32), np.cumsum(lengths), end_id
    )
    deltas = np.diff(non_null_doc_ids, prepend=np.uint64(0))
    streams = [pack(deltas), pack(lengths.astype(np.uint64) + 1), pack(tokens)]
    body = np.concatenate(streams).astype("<u8", copy=False).tobytes()
    return (
        struct.pack(HEADER_FORMAT, MAGIC, zlib.crc32(body), *map(len, streams)) + body
    )


def decode_segment(segment: bytes) -> tuple[pa.Array, pa.ListArray]:
    """Validate a segment and deserialize it into doc_ids and per-document token ids."""
    magic, checksum, *sizes = struct.unpack_from(HEADER_FORMAT, segment)
    body = memoryview(segment)[struct.calcsize(HEADER_FORMAT) :]
    if magic != MAGIC or len(body) != 8 * sum(sizes) or zlib.crc32(body) != checksum:
        raise ValueError("A segment of a token file is damaged")
    deltas, lengths, tokens = map(
        unpack, np.split(np.frombuffer(body, "<u8"), np.cumsum(sizes[:2]))
    )
    non_null_doc_ids = pa.array(np.cumsum(deltas).view(np.int64))
    doc_ids = pa.concat_arrays(
        [non_null_doc_ids, pa.nulls(len(lengths) - len(deltas), pa.int64())]
    )
    return doc_ids, to_list_array(tokens.astype(np.int32), lengths.view(np.int64))


def _write_part(
    folder: str,
    definition: Broadcast,
    end_id: int,
    segment_tokens: int,
    batches: Batches,
) -> Batches:
    text_batches = split_batches_by_text_size(batches, MAX_BATCH_TEXT_BYTES)
    if (first_batch := next(text_batches, None)) is None:
        return
    tokenizer = get_or_build_on_worker(BatchTokenizer, definition)
    partition_id = TaskContext.get().partitionId()
    filesystem, root = fs.FileSystem.from_uri(folder)
    relative_path = f"data/part-{partition_id:05d}-{uuid.uuid4().hex}.s8b"
    index_entries = []
    filesystem.create_dir(f"{root}/data")
    with filesystem.open_output_stream(
        f"{root}/{relative_path}", compression=None
    ) as file:
        for batch in chain([first_batch], text_batches):
            token_ids = tokenizer.encode(batch["text"])
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": token_ids})
            for docs in split_batch_by_size(
                encoded, token_ids.value_lengths(), segment_tokens
            ):
                entry = {"file": relative_path, "offset": file.tell()}
                entry["length"] = file.write(
                    encode_segment(docs["doc_id"], docs["ids"], end_id)
                )
                entry["n_docs"] = docs.num_rows
                entry["n_tokens"] = len(docs["ids"].flatten()) + docs.num_rows
                index_entries.append(
                    entry | {"first_doc_id": docs["doc_id"][0], "part": partition_id}
                )
    yield pa.RecordBatch.from_pylist(index_entries)


def _read_segments(folder: str, with_ids: bool, batches: Batches) -> Batches:
    filesystem, root = fs.FileSystem.from_uri(folder)
    for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{root}/{segment['file']}") as file:
            doc_ids, token_ids = decode_segment(
                file.read_at(segment["length"], segment["offset"])
            )
        offsets = token_ids.offsets.to_numpy().astype(np.int64)
        tokens_per_doc = np.split(
            token_ids.values.to_numpy().astype("<i4", copy=False), offsets[1:-1]
        )
        columns = {
            "doc_id": doc_ids,
            "start": segment["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": pa.array(map(zlib.crc32, tokens_per_doc), pa.int64()),
        }
        yield pa.record_batch(columns | {"ids": token_ids} if with_ids else columns)
