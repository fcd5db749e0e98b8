"""Shuffle-free SentencePiece encoding and decoding of full texts using streaming Viterbi.

The sentencepiece library is only used to load the model and normalise text. Token ids match the
library's output for BPE and unigram models, except that user-defined symbols get no special
handling, and models without byte fallback emit one unknown id per character rather than per run.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from coursekeep.llm.batches import (
    Batches,
    bytes_and_offsets,
    split_batch_by_size,
    map_batches,
    get_or_build_on_worker,
    sanitize_utf8,
    split_batches_by_text_size,
)
from coursekeep.llm.viterbi import MergeViterbi, UnigramViterbi
from coursekeep.llm.word_cache import WordCache

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
MAX_BATCH_TEXT_BYTES = 5 * 1024 * 1024
MAX_BATCH_IDS = 500_000
# Protobuf field numbers in the model file, and the Viterbi implementation for each model type.
TRAINER_SPEC_FIELD, MODEL_TYPE_FIELD = 2, 3
VITERBI_BY_MODEL_TYPE = {1: UnigramViterbi, 2: MergeViterbi}


def encode_documents(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Tokenize each row and return doc_id, ids, n_tokens and round_trip.

    round_trip is true if the ids decode back to the text. The space marker (U+2581) decodes as a
    space, so texts containing it don't round trip. Null or empty texts yield no ids, and long texts
    are not truncated. Ties between Viterbi paths go to the one with the longer final piece.
    Duplicate rows and rows with a null doc_id are processed normally. Other columns are ignored,
    and empty input produces empty output.
    """
    input_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    schema = "doc_id BIGINT, ids ARRAY<INT>, n_tokens BIGINT, round_trip BOOLEAN"
    return map_batches(
        input_df, partial(_encode, _broadcast_model(docs, model_file)), schema
    )


def decode_documents(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode (doc_id, ids) rows into (doc_id, text) rows.

    A null ids array decodes to an empty string, and control ids produce no text. Null or
    out-of-vocabulary ids map to the unknown id, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids = F.coalesce(F.col("ids").cast("array<bigint>"), F.array()).alias("ids")
    input_df = encoded.select(F.col("doc_id").cast("bigint"), ids)
    decode = partial(_decode, _broadcast_model(encoded, model_file))
    return map_batches(input_df, decode, "doc_id BIGINT, text STRING")


class SentencePieceCodec:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._model = processor = SentencePieceProcessor(model_proto=model)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if processor.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[ord(surfaces[-1])] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                if not processor.is_unused(token_id):
                    self._ids[piece] = token_id
        self._surfaces = pa.array(surfaces, pa.binary())

        trainer_spec = dict(
            _iter_protobuf_fields(
                dict(_iter_protobuf_fields(model)).get(TRAINER_SPEC_FIELD, b"")
            )
        )
        if not (
            viterbi_cls := VITERBI_BY_MODEL_TYPE.get(
                trainer_spec.get(MODEL_TYPE_FIELD, 1)
            )
        ):
            raise ValueError("Only unigram and BPE models are supported")
        self.search = viterbi_cls(
            {
                piece: processor.get_score(token_id)
                for piece, token_id in self._ids.items()
            }
        )
        self._added_prefix = self._normalised("a").removesuffix("a")
        self._pieces_span_words = any(" " in piece.lstrip(" ") for piece in self._ids)
        self._cache = WordCache(self._word_starts, self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = pa.array(
            (self._normalised(text.as_py()) for text in texts), pa.string()
        )
        return self._cache.encode(normalised)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        pieces = self._surfaces.take(np.where(in_vocab, flat_ids, self._model.unk_id()))
        data, offsets = bytes_and_offsets(pieces)
        bounds = offsets[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
        texts = (
            str(data[start:stop], "utf-8", "replace")
            for start, stop in pairwise(bounds)
        )
        return pa.array(
            [text.removeprefix(self._added_prefix) for text in texts], pa.string()
        )

    def _normalised(self, text: str) -> str:
        return self._model.normalize(text).replace(SPACE_MARK, " ")

    def _word_starts(self, data: np.ndarray, _offsets: np.ndarray) -> np.ndarray:
        """Return a mask of word boundaries, marking the first space in each run of spaces.

        All Viterbi paths converge there unless a piece spans words, in which case none are marked.
        """
        is_space = (data == ord(" ")) & (not self._pieces_span_words)
        is_space[1:] &= ~is_space[:-1]
        return is_space

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids = array("i")
        offsets = array("i", [0])
        vocab = self._ids
        for word in words:
            for pieces in self.search.commits(word.as_py()):
                for piece in pieces:
                    if piece in vocab:
                        ids.append(vocab[piece])
                    else:
                        ids.extend(self._fallback(piece))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def _fallback(self, character: str) -> list[int]:
        if not self._byte_ids:
            return [self._model.unk_id()]
        return [self._byte_ids[byte] for byte in character.encode()]


def _broadcast_model(df: DataFrame, model_file: str | Path) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())


def _encode(model: Broadcast, batches: Batches) -> Batches:
    codec = get_or_build_on_worker(SentencePieceCodec, model)
    for batch in split_batches_by_text_size(batches, MAX_BATCH_TEXT_BYTES):
        batch = batch.append_column("ids", codec.encode(batch["text"]))
        for docs in split_batch_by_size(
            batch, batch["ids"].value_lengths(), MAX_BATCH_IDS
        ):
            n_tokens = docs["ids"].value_lengths().cast(pa.int64())
            round_trip = pc.equal(codec.decode(docs["ids"]), docs["text"])
            columns = docs["doc_id"], docs["ids"], n_tokens, round_trip
            yield pa.record_batch(
                list(columns), ["doc_id", "ids", "n_tokens", "round_trip"]
            )


def _decode(model: Broadcast, batches: Batches) -> Batches:
    codec = get_or_build_on_worker(SentencePieceCodec, model)
    for batch in batches:
        for docs in split_batch_by_size(
            batch, batch["ids"].value_lengths(), MAX_BATCH_IDS
        ):
            yield pa.record_batch(
                {"doc_id": docs["doc_id"], "text": codec.decode(docs["ids"])}
            )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        byte, offset = message[offset], offset + 1
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
