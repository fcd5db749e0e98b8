"""Vectorized Simple-8b word-aligned encoding of unsigned integers (Anh and Moffat, 2010).

The top four bits of each 64-bit word select the count and bit width of the values in its 60-bit
payload. Oversized values are escaped: the word has the ``ESCAPE`` bit set and holds an index into a
list of escaped values. Words never cross the boundary between blocks of ``BLOCK_SIZE`` values, so
each block can be decoded independently from its offset. The layout is::

    value count | word offset of each block, plus end offset | words | escaped values
"""

from __future__ import annotations

import numpy as np

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
SINGLE_VALUE_SELECTOR = 15
ESCAPE = 1 << 59
BLOCK_SIZE = 960


def pack(values: np.ndarray) -> np.ndarray:
    """Greedily pack unsigned integers of up to 64 bits into 64-bit words."""
    selectors = _densest_selectors(values)
    starts = _word_starts(selectors)
    selectors = selectors[starts]
    payloads = values[starts].astype(np.uint64)
    is_escaped = payloads >= ESCAPE
    escaped = payloads[is_escaped]
    payloads[is_escaped] = np.arange(len(escaped), dtype=np.uint64) | ESCAPE
    for selector in range(2, SINGLE_VALUE_SELECTOR):
        word_indices = np.flatnonzero(selectors == selector)
        positions = starts[word_indices]
        selected_payloads = payloads[word_indices]
        for slot in range(1, COUNTS[selector] if len(word_indices) else 0):
            selected_payloads |= (
                values[slot:][positions].astype(np.uint64) << slot * WIDTHS[selector]
            )
        payloads[word_indices] = selected_payloads

    offsets = np.searchsorted(
        starts, np.arange(0, len(values) + BLOCK_SIZE, BLOCK_SIZE)
    )
    header = np.append(len(values), offsets).astype(np.uint64)
    return np.concatenate(
        [header, payloads | selectors.astype(np.uint64) << 60, escaped]
    )


def unpack(packed: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the values in ``[start:stop]``, decoding only the blocks that contain them."""
    total = int(packed[0])
    start, stop, _ = slice(start, stop).indices(total)
    offsets = (
        packed[1 : 2 + _count_blocks(total)].astype(np.int64) + 2 + _count_blocks(total)
    )
    words = packed[offsets[start // BLOCK_SIZE] : offsets[_count_blocks(stop)]]
    escaped = packed[offsets[-1] :]

    selectors = (words >> 60).astype(np.uint8)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), np.uint64)
    for selector in range(2, SINGLE_VALUE_SELECTOR + 1):
        word_indices = np.flatnonzero(selectors == selector)
        positions = starts[word_indices]
        selected_words = words[word_indices]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector] if len(word_indices) else 0):
            values[slot:][positions] = selected_words >> slot * width & (1 << width) - 1
    if len(escaped):
        is_escaped = values >= ESCAPE
        values[is_escaped] = escaped[values[is_escaped] - ESCAPE]
    return values[start % BLOCK_SIZE :][: max(stop - start, 0)]


def _count_blocks(num_values: int) -> int:
    return (num_values + BLOCK_SIZE - 1) // BLOCK_SIZE


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position, within its block."""
    blocks = np.full((_count_blocks(len(values)), BLOCK_SIZE), 2**30, np.uint32)
    blocks.ravel()[: len(values)] = np.minimum(values, np.uint32(2**30))
    selectors = np.full(blocks.shape, SINGLE_VALUE_SELECTOR, np.uint8)
    # If a selector fits, so does every selector with fewer values, so counting the fits is enough.
    for selector in reversed(range(SINGLE_VALUE_SELECTOR)):
        fits = blocks < 1 << WIDTHS[selector]
        window_size = 1
        while step := min(window_size, COUNTS[selector] - window_size):
            fits = fits[:, :-step] & fits[:, step:]
            window_size = window_size + step
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()[: len(values)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, using a scan vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_SIZE)
    block_ends = np.minimum(positions + BLOCK_SIZE, len(selectors))
    while len(positions):
        is_start[positions] = True
        positions += COUNTS[selectors[positions]]
        is_active = positions < block_ends
        positions = positions[is_active]
        block_ends = block_ends[is_active]
    return np.flatnonzero(is_start)
