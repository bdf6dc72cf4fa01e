"""Streaming Viterbi segmentation of characters into vocabulary pieces.

The best path to each character position is stored as a backpointer. A later piece can only start
at a position if the text from there on is still a prefix of some piece, so the window of surviving
paths is never longer than the longest piece. Everything before the boundary where those paths
converge is final, so it is emitted and dropped from the buffer.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

# An out-of-vocabulary character scores this much lower than the least likely piece.
UNKNOWN_PENALTY = 10.0


class UnigramLattice:
    """Finds the segmentation with the highest total score, as a unigram model does."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        self.window = max(map(len, scores))
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.prefixes = {
            piece[:end] for piece in scores for end in range(2, len(piece) + 1)
        }

    def score(self, text: str) -> float:
        """Return the score of ``text`` as one piece. Any single character is a valid piece."""
        return self.scores.get(text, self._unknown if len(text) <= 1 else -inf)

    def segment(self, chars: Iterable[str]) -> Iterator[str]:
        """Yield pieces in order as they become final. An unknown character is its own piece."""
        prefixes = self.prefixes
        best_step = self._best_step
        flush_threshold = self.window
        # The best path's last piece and total score, for each boundary since the last flush.
        steps: list[tuple[str, float]] = [("", 0.0)]
        candidates: list[str] = []
        for char in chars:
            candidates = [
                extended for text in candidates if (extended := text + char) in prefixes
            ]
            candidates.append(char)
            steps.append(best_step(steps, candidates))
            if len(steps) > flush_threshold:
                convergence_point = _find_convergence_point(steps, candidates)
                yield from _backtrack(steps, convergence_point)
                del steps[:convergence_point]
                # Paths may not converge over a repeated character; back off to keep runtime linear.
                flush_threshold = max(self.window, 2 * len(steps))
        yield from _backtrack(steps, len(steps) - 1)

    def _best_step(
        self, steps: list[tuple[str, float]], candidates: list[str]
    ) -> tuple[str, float]:
        best_piece, best_score = "", -inf
        for text in candidates:
            if (score := steps[-len(text)][1] + self.score(text)) > best_score:
                best_piece, best_score = text, score
        return best_piece, best_score


class BpeLattice(UnigramLattice):
    """Finds the byte-pair encoding (BPE) path, where scores rank merges and are not additive.

    The encoding is the unique path on which every adjacent pair, re-encoded in isolation, yields
    the same two pieces. A step scores 0 if it meets this condition and is disallowed otherwise.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._follows = lru_cache(maxsize=2**17)(self._stay_apart)

    def _best_step(
        self, steps: list[tuple[str, float]], candidates: list[str]
    ) -> tuple[str, float]:
        for text in candidates[:-1]:
            if text in self.scores and self._follows(steps[-len(text)][0], text):
                return text, 0.0
        return candidates[-1], 0.0

    def merges(self, text: str) -> Iterator[tuple[list[str], float]]:
        """Yield the parts before each merge with its rank, then the final parts with ``-inf``."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [
                self.scores.get(left + right, -inf) for left, right in pairwise(parts)
            ]
            if (best_rank := max(ranks)) == -inf:
                break
            yield parts, best_rank
            i = ranks.index(best_rank)
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]]
        yield parts, -inf

    def _stay_apart(self, left: str, right: str) -> bool:
        *_, (parts, _) = self.merges(left + right)
        return parts == ([left, right] if left else [right])


def _find_convergence_point(
    steps: list[tuple[str, float]], candidates: list[str]
) -> int:
    """Return the last boundary shared by all surviving paths."""
    current = len(steps) - 1
    boundaries = {current, *(current - len(text) for text in candidates)}
    while len(boundaries) > 1:
        latest = max(boundaries)
        boundaries.remove(latest)
        boundaries.add(latest - len(steps[latest][0]))
    return boundaries.pop()


def _backtrack(steps: list[tuple[str, float]], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(steps[boundary][0])
        boundary -= len(pieces[-1])
    return pieces[::-1]
