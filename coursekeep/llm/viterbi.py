"""Subword segmentation with streaming Viterbi decoding.

For each character boundary, the window stores the last piece on the best path to that boundary,
which doubles as its backpointer. Future pieces can only start within one piece length of the end
of the window. Once the paths to all of those boundaries converge, later input cannot change the
pieces before the convergence point, so they are committed and removed from the window.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

CACHE_SIZE = 1 << 17
# An unknown character scores this much less than the lowest-scoring piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

# One entry per boundary: the last piece on the best path to it, and that path's score.
Window = list[tuple[str, float]]


class StreamingViterbi(ABC):
    """Viterbi search over scored pieces. An out-of-vocabulary character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self.scores = scores
        self.longest = max(map(len, scores))
        self._openings = {piece[:end] for piece in scores for end in range(len(piece))}
        self._read = lru_cache(CACHE_SIZE)(self._pieces_ending)

    def commits(self, text: str) -> Iterator[list[str]]:
        """Yield the pieces of a text in chunks as they become final."""
        window, suffix, position = [("", 0.0)], "", 0
        while position < len(text):
            if position and (boundary := _find_convergence_point(window, len(suffix))):
                yield _backtrack(window, boundary)
                del window[:boundary]
            # Paths may not converge in a run of one character; a growing stride keeps time linear.
            stride = max(self.longest, len(window))
            suffix = self._extend(window, suffix, text[position : position + stride])
            position += stride
        yield _backtrack(window, len(window) - 1)

    @abstractmethod
    def _extend(self, window: Window, suffix: str, characters: str) -> str:
        """Append one boundary per character to the window and return the new pending suffix."""

    def _pieces_ending(self, text: str) -> tuple[str, list[str]]:
        """Return the longest suffix that can start a longer piece, and the trailing pieces, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pending_suffix = next(suffix for suffix in suffixes if suffix in self._openings)
        return pending_suffix, [
            suffix for suffix in suffixes if suffix in self.scores or len(suffix) == 1
        ]


class UnigramViterbi(StreamingViterbi):
    """Unigram segmentation: scores are log probabilities, and the best path maximizes their sum."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        super().__init__(scores)
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY

    def _extend(self, window: Window, suffix: str, characters: str) -> str:
        for character in characters:
            suffix, pieces = self._read(suffix + character)
            path_scores = [
                window[-len(p)][1] + self.scores.get(p, self._unknown) for p in pieces
            ]
            window.append(
                (pieces[path_scores.index(best_score := max(path_scores))], best_score)
            )
        return suffix


class MergeViterbi(StreamingViterbi):
    """BPE segmentation: scores are merge priorities, and the best path matches the BPE output.

    BPE produces a segmentation if and only if it splits every pair of adjacent pieces the same way
    in isolation (Berglund and van der Merwe, 2023). A transition therefore scores 0 if the two
    pieces remain unmerged and is invalid otherwise, so exactly one path reaches each boundary.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        super().__init__(scores)
        self._may_follow = lru_cache(CACHE_SIZE)(self._stay_apart)
        self._stages = lru_cache(CACHE_SIZE)(self._merge_stages)

    def _extend(self, window: Window, suffix: str, characters: str) -> str:
        match_pieces = self._read
        is_valid_pair = self._may_follow
        for character in characters:
            suffix, pieces = match_pieces(suffix + character)
            for piece in pieces:
                if piece is pieces[-1] or is_valid_pair(window[-len(piece)][0], piece):
                    break
            window.append((piece, 0.0))
        return suffix

    def _merge_stages(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) before each merge and at the end."""
        symbols, stages = list(piece), []
        while True:
            merge_scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(merge_scores, default=-math.inf)
            stages.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return stages
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that both pieces form with no merge across their boundary; the leftmost merge wins ties."""
        right_stages = self._stages(right)
        if not left or right_stages[-1][0] != right:
            return right_stages[-1][0] == right
        left_stages = self._stages(left)
        left_index = 0
        right_index = 0
        while True:
            (_, last, left_score), (first, _, right_score) = (
                left_stages[left_index],
                right_stages[right_index],
            )
            boundary_score = self.scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score < right_score:
                right_index += 1
            elif left_score > -math.inf:
                left_index += 1
            else:
                return True


def _find_convergence_point(window: Window, lookback: int) -> int:
    """Return the last boundary shared by all paths ending within ``lookback`` of the window's end."""
    boundaries = set(range(len(window) - 1 - lookback, len(window)))
    while len(boundaries) > 1:
        boundaries.remove(rightmost := max(boundaries))
        boundaries.add(rightmost - len(window[rightmost][0]))
    return boundaries.pop()


def _backtrack(window: Window, boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(piece := window[boundary][0])
        boundary -= len(piece)
    pieces.reverse()
    return pieces
