"""Token ids of batches of texts, from a tokenizer file of the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from coursekeep.llm.batches import to_list_array, bytes_and_offsets
from coursekeep.llm.word_cache import WordCache

WORDS_PER_CALL = 64
# The bytes with which a white space character can begin in UTF-8.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class BatchTokenizer:
    """Gives the library's ids, without special tokens; their names in a text are ordinary text."""

    def __init__(self, definition: bytes) -> None:
        # A task has one core, so the library must not start threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        splitter = self._tokenizer.pre_tokenizer
        cuts_before_words = (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
            and vocabulary.keys() >= set(ByteLevel.alphabet())
        )
        self._cache = cuts_before_words and WordCache(
            _spaces_before_words, self._encode_words
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text. A plain byte-level tokenizer is asked only about new words."""
        return self._cache.encode(texts) if self._cache else self._encode_each(texts)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([text.as_py()], add_special_tokens=False)[0] for text in texts
        )
        return pa.array(
            [np.array(each.ids, np.int32) for each in encodings], pa.list_(pa.int32())
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode runs of words as one text each, and tell the words apart by their byte counts."""
        data, offsets = bytes_and_offsets(words)
        starts_run = ~np.append(_spaces_before_words(data, offsets), False)[offsets]
        starts_run[::WORDS_PER_CALL] = True
        cuts = offsets[starts_run]
        runs = pa.StringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
        )
        ids = self._encode_each(runs).values.to_numpy()
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, side="right")
        return to_list_array(ids, np.diff(ends))


def _spaces_before_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flags the spaces that are followed, in the same text, by anything but white space."""
    flags = data == ord(" ")
    flags[offsets[offsets > 0] - 1] = False
    spaces = np.flatnonzero(flags)
    flags[spaces[_MAY_BE_SPACE[data[1:][spaces]]]] = False
    return flags
