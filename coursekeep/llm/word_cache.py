"""A word-level cache that avoids re-tokenizing recently seen words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coursekeep.llm.batches import bytes_and_offsets

# Size limit for cached words, excluding their token ids. Least recently used words are evicted.
CACHED_WORD_BYTES = 10 * 1024 * 1024


class WordCache:
    """Encodes batches of texts, calling ``encode_words`` only for distinct, uncached words.

    ``find_word_starts`` takes the output of ``bytes_and_offsets`` and returns a mask of the bytes
    before which the tokenizer always splits, so a text's ids are its words' ids concatenated.
    """

    def __init__(
        self,
        find_word_starts: Callable[[np.ndarray, np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.ListArray],
    ) -> None:
        self._word_starts = find_word_starts
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = bytes_and_offsets(texts)
        is_boundary = np.append(self._word_starts(data, offsets), True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        dictionary_token_ids = self._ids_of(words.dictionary)
        # Arrow would otherwise retain the memory used by its hash tables and the previous cache.
        pa.default_memory_pool().release_unused()
        token_ids = dictionary_token_ids.take(words.indices)
        text_offsets = token_ids.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(text_offsets, token_ids.values)

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words and cache them as the most recently used."""
        match_indices = pc.index_in(self._words, distinct_words)
        take_indices = np.full(len(distinct_words), -1)
        hits = match_indices.drop_null().to_numpy()
        take_indices[hits] = np.arange(len(hits))
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = len(hits) + np.arange(len(misses))
        id_arrays = [
            self._ids.filter(match_indices.is_valid()),
            self._encode_words(distinct_words.take(misses)),
        ]
        token_ids = pa.concat_arrays(id_arrays).take(take_indices)

        older_words = self._words.filter(match_indices.is_null())
        remaining_bytes = CACHED_WORD_BYTES - len(bytes_and_offsets(distinct_words)[0])
        num_retained = np.searchsorted(
            bytes_and_offsets(older_words)[1][1:], remaining_bytes, side="right"
        )
        self._words = pa.concat_arrays([distinct_words, older_words[:num_retained]])
        self._ids = pa.concat_arrays(
            [token_ids, self._ids.filter(match_indices.is_null())[:num_retained]]
        )
        return token_ids
