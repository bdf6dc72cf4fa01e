"""A vectorized implementation of ``viterbi`` that processes many segments at once.

All segments advance one character per step as NumPy arrays. Each segment ends where all paths
converge, so its pieces are final there. A word costs the same whether or not it was seen before.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from skyledger.llm.viterbi import UnigramLattice, BpeLattice

# Number of pair compatibility results cached per worker, at nine bytes each. The size is prime.
MERGE_CACHE_SIZE = 2_097_143


class VectorizedLattice:
    """Vectorized decoder for a ``UnigramLattice``. Pieces are represented as ``symbols`` indices.

    The symbols are all prefixes and characters of the pieces. Symbol 0 represents any unknown
    character and also marks the start of a segment.
    """

    def __init__(self, lattice: UnigramLattice):
        chars = sorted(set("".join(lattice.scores)))
        self.symbols = ["", *chars, *sorted(lattice.prefixes)]
        self._places = symbol_ids = {symbol: i for i, symbol in enumerate(self.symbols)}
        self._chars = np.zeros(0x110000, np.int32)
        self._chars[list(map(ord, chars))] = range(1, len(chars) + 1)
        self._first_prefix = len(chars) + 1
        prefixes = self.symbols[self._first_prefix :]
        transitions = [
            self._key(symbol_ids[text[:-1]], symbol_ids[text[-1]]) for text in prefixes
        ]
        self._prefixes = pd.Index(transitions, dtype=np.int64)

        def find_suffix_link(text: str) -> int:
            suffixes = (text[i:] for i in range(1, len(text)))
            return next(
                (symbol_ids[s] for s in suffixes if len(s) == 1 or s in lattice.scores),
                0,
            )

        self._shorter = np.array(list(map(find_suffix_link, self.symbols)))
        self._sizes = np.array([len(text) or 1 for text in self.symbols])
        self._scores = np.array(list(map(lattice.score, self.symbols)))

    def segment(self, code_points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the symbol ending at each code point of the concatenated segments, or -1."""
        # Each segment has one position for its start marker and one after each character.
        starts = np.cumsum(sizes + 1) - sizes - 1
        is_char = np.ones(len(code_points) + len(sizes), bool)
        is_char[starts] = False
        chars = np.zeros(len(is_char) + 1, np.int64)
        chars[:-1][is_char] = self._chars[code_points]

        last_piece = self._longest_pieces(chars)
        self._advance(last_piece, _iter_positions_by_offset(starts, sizes))
        path = np.full(len(is_char), -1)
        pos = starts + sizes
        while len(pos := pos[is_char[pos]]):
            path[pos] = pieces = last_piece[pos]
            pos = pos - self._sizes[pieces]
        return path[is_char]

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * len(self.symbols) + right

    def _longest_pieces(self, chars: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each position. ``_shorter`` links to the others."""
        longest, pos = chars.copy(), np.flatnonzero(chars)
        prefix_ids = chars[pos]
        while len(pos):
            matches = self._prefixes.get_indexer(self._key(prefix_ids, chars[pos + 1]))
            active = np.flatnonzero(matches >= 0)
            pos = pos[active] + 1
            prefix_ids = matches[active] + self._first_prefix
            in_vocab = np.flatnonzero(self._scores[prefix_ids] > -np.inf)
            longest[pos[in_vocab]] = prefix_ids[in_vocab]
        return longest

    def _advance(self, last_piece: np.ndarray, frontiers: Iterator[np.ndarray]) -> None:
        """Overwrite each position's longest piece with the last piece of its best path."""
        best_scores = np.zeros(len(last_piece))
        for pos in frontiers:
            pieces, best_scores[pos] = last_piece[pos], -np.inf
            while len(pos):
                scores = best_scores[pos - self._sizes[pieces]] + self._scores[pieces]
                better = scores > best_scores[pos]
                last_piece[pos[better]], best_scores[pos[better]] = (
                    pieces[better],
                    scores[better],
                )
                has_suffix = self._sizes[pieces] > 1
                pos = pos[has_suffix]
                pieces = self._shorter[pieces[has_suffix]]


class VectorizedMergeLattice(VectorizedLattice):
    """Vectorized decoder for a ``BpeLattice``."""

    def __init__(self, lattice: BpeLattice):
        super().__init__(lattice)
        symbol_ids = self._places
        merge_ranks = {
            self._key(symbol_ids[piece[:i]], symbol_ids[piece[i:]]): rank
            for piece, rank in lattice.scores.items()
            for i in range(1, len(piece))
            if piece[i:] in symbol_ids
        }
        self._joins = pd.Index(list(merge_ranks), dtype=np.int64)
        self._join_ranks = np.array([*merge_ranks.values(), -np.inf])

        # Merge stages of each piece in isolation, as (first part, last part, next merge rank).
        stages = [(0, 0, -np.inf)]
        self._first_stage = np.zeros(len(symbol_ids), np.int64)
        self._forms = self._sizes == 1
        for symbol in np.flatnonzero(self._scores > -np.inf)[1:].tolist():
            self._first_stage[symbol] = len(stages)
            for parts, rank in lattice.merges(self.symbols[symbol]):
                stages.append((symbol_ids[parts[0]], symbol_ids[parts[-1]], rank))
            self._forms[symbol] = stages[-1][0] == symbol
        self._heads, self._tails, self._ranks = map(np.array, zip(*stages, strict=True))
        self._judged = np.full(MERGE_CACHE_SIZE, -1)
        self._verdicts = np.zeros(MERGE_CACHE_SIZE, bool)

    def _advance(self, last_piece: np.ndarray, frontiers: Iterator[np.ndarray]) -> None:
        for pos in frontiers:
            pieces = last_piece[pos]
            while len(multi_char := np.flatnonzero(pieces >= self._first_prefix)):
                pos, pieces = pos[multi_char], pieces[multi_char]
                invalid = np.flatnonzero(
                    ~self._follows(last_piece[pos - self._sizes[pieces]], pieces)
                )
                pos = pos[invalid]
                last_piece[pos] = pieces = self._shorter[pieces[invalid]]

    def _follows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left, right)
        slots = keys % MERGE_CACHE_SIZE
        compatible = self._verdicts[slots]
        if len(misses := np.flatnonzero(self._judged[slots] != keys)):
            inverse, unique_keys = pd.factorize(keys[misses])
            computed = self._stay_apart(*np.divmod(unique_keys, len(self.symbols)))
            compatible[misses] = computed[inverse]
            slots, first_idx = np.unique(
                unique_keys % MERGE_CACHE_SIZE, return_index=True
            )
            self._judged[slots], self._verdicts[slots] = (
                unique_keys[first_idx],
                computed[first_idx],
            )
        return compatible

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE keeps each pair of adjacent pieces separate.

        Replays both sides' merges by rank, leftmost on ties, until a cross-boundary merge wins.
        """
        compatible = self._forms[left] & self._forms[right]
        pairs = np.arange(len(left))
        left_stage = self._first_stage[left]
        right_stage = self._first_stage[right]
        while len(pairs):
            merge_idx = self._joins.get_indexer(
                self._key(self._tails[left_stage], self._heads[right_stage])
            )
            left_rank = self._ranks[left_stage]
            cross_rank = self._join_ranks[merge_idx]
            right_rank = self._ranks[right_stage]
            merged = (cross_rank > left_rank) & (cross_rank >= right_rank)
            compatible[pairs[merged]] = False
            active = np.flatnonzero(
                ~merged & (np.maximum(left_rank, right_rank) > -np.inf)
            )
            left_stage = left_stage + (left_rank >= right_rank)
            right_stage = right_stage + (left_rank < right_rank)
            pairs = pairs[active]
            left_stage = left_stage[active]
            right_stage = right_stage[active]
        return compatible


def _iter_positions_by_offset(
    starts: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the positions of every segment's first character, then its second, and so on."""
    for offset in range(1, sizes.max(initial=0) + 1):
        active = sizes >= offset
        starts, sizes = starts[active], sizes[active]
        yield starts + offset
