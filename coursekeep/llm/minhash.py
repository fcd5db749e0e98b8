"""One-permutation MinHash of word shingles, with optimal densification (Shrivastava, 2017)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

SHINGLES_TYPE = pa.list_(pa.int64())
SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "bands": SHINGLES_TYPE}
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bands * rows_per_band`` signature bins and a shingle size of ``words``.

    Sets with Jaccard similarity s share no LSH band with probability
    (1 - s ** rows_per_band) ** bands: by default 6e-5 at 0.8 and 3e-7 at 0.85. Lower thresholds
    need fewer rows per band.
    """

    words: int = 5
    bands: int = 32
    rows_per_band: int = 6

    def __post_init__(self) -> None:
        if min(self.words, self.bands, self.rows_per_band) < 1:
            raise ValueError("words, bands and rows_per_band must be at least 1")

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted 64-bit hashes of the text's distinct shingles.

        A non-empty text shorter than the shingle size forms a single shingle. Words are split on
        ASCII whitespace, and only A to Z are lowercased.
        """
        words = text.encode().lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingle_size = min(self.words, max(len(words), 1))
        n_shingles = len(words) - shingle_size + 1
        combined = hashes[:n_shingles]
        for offset in range(1, shingle_size):
            combined = _mix64(combined) + hashes[offset : offset + n_shingles]
        ordered = np.sort(_mix64(combined).view(np.int64))
        return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash in each equal-width bin. ``shingles`` must not be empty.

        Each empty bin copies the first filled bin in its own random probe order, which is the same
        for all sets. This keeps the per-bin collision probability equal to the Jaccard similarity.
        """
        offsets = np.searchsorted(shingles, self._bin_starts)
        is_filled = offsets < np.append(offsets[1:], len(shingles))
        empty = np.flatnonzero(~is_filled)
        filled = np.flatnonzero(is_filled)
        offsets[empty] = offsets[
            filled[self._probe_ranks[empty][:, filled].argmin(axis=1)]
        ]
        return shingles[offsets]

    def sketch(self, text: str) -> tuple[int, bytes, np.ndarray]:
        """Return the shingle set's size, 128-bit digest and band keys, matching ``SKETCH_TYPE``."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, b"", shingles
        # Salt with the bin's start so the same value hashes differently in each bin and band.
        salted = _mix64((self.signature(shingles) + self._bin_starts).view(np.uint64))
        band_keys = (
            salted.reshape(self.bands, self.rows_per_band).sum(axis=1).view(np.int64)
        )
        return len(shingles), xxhash.xxh3_128_digest(shingles), band_keys

    @cached_property
    def _bin_starts(self) -> np.ndarray:
        n_bins = self.bands * self.rows_per_band
        return np.array([2**64 * i // n_bins - 2**63 for i in range(n_bins)], np.int64)

    @cached_property
    def _probe_ranks(self) -> np.ndarray:
        """Matrix whose entry (i, j) is the rank of bin j in bin i's probe order."""
        n_bins = len(self._bin_starts)
        hashes = _mix64(_mix64(np.arange(n_bins * n_bins, dtype=np.uint64)))
        return hashes.reshape(n_bins, n_bins).argsort(axis=1).astype(np.int32)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which each input bit affects many output bits."""
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))
