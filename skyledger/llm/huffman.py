"""A canonical, length-limited Huffman code for token ids, vectorized across blocks."""

from functools import cached_property

import numpy as np

# A code of this length fits within four bytes regardless of its bit offset in the first byte.
MAX_CODE_LENGTH = 25
_LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``limit`` bits by package-merge; unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= limit <= MAX_CODE_LENGTH or len(used_ids) > 2**limit:
        raise ValueError(
            f"{len(used_ids)} ids can't be given codes of at most {limit} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[used_ids].astype(np.int64)

    leaf_masks, packages = [], weights[:0]
    for _ in range(limit):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        leaf_masks.append(order < len(used_ids))
        packages = items[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code for the given lengths, with codes ordered by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # Number of full-width bit patterns that have each code as a prefix.
        self._shares = 1 << (self._width - lengths[self._ids].astype(np.int64))

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids] = np.cumsum(self._shares) - self._shares
        return codes << np.uint64(64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each full-width bit pattern to its leading code's id and length."""
        entries = self._ids << _LENGTH_BITS | self.lengths[self._ids]
        return np.repeat(entries.astype(np.uint32), self._shares)

    def encode(
        self, ids: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded bytes and the bit offset of each id, followed by the end offset.

        The output is padded to a byte boundary at each index in ``boundaries``.
        """
        offsets = np.concatenate(
            [[0], np.cumsum(self.lengths.take(ids), dtype=np.int64)]
        )
        padding = np.concatenate([[0], np.cumsum(-np.diff(offsets[boundaries]) % 8)])
        offsets += np.repeat(padding, np.append(np.diff(boundaries), 1))

        word_idx = offsets[:-1] >> 5
        shift = (offsets[:-1] & 31).view(np.uint64)
        word_starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
        packed = np.bitwise_or.reduceat(
            self._left_aligned.take(ids) >> shift, word_starts
        )
        words = np.zeros(offsets[-1] // 32 + 2, np.uint32)
        words[word_idx[word_starts]] = packed >> np.uint64(32)
        words[word_idx[word_starts] + 1] |= packed.astype(np.uint32)
        return words.astype(">u4").view(np.uint8)[: offsets[-1] // 8], offsets

    def decode(
        self, data: bytes, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks that start at bit offsets ``checkpoints`` and contain ``sizes`` ids.

        Blocks are independent, so each step decodes the next id of every unfinished block.
        """
        next_bits = np.ndarray(len(data) + 1, ">u4", data + bytes(4), strides=1).astype(
            np.uint32
        )
        longest_first = np.argsort(-sizes, kind="stable")
        bit_offsets = checkpoints[longest_first].astype(np.int64)
        output_starts = (np.cumsum(sizes) - sizes)[longest_first]
        active_counts = np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        )

        ids = np.empty(sizes.sum(), np.uint32)
        for step, count in enumerate(active_counts):
            active_offsets = bit_offsets[:count]
            pattern = next_bits.take(active_offsets >> 3) << (
                active_offsets & 7
            ).astype(np.uint32)
            entry = self._table.take(pattern >> (32 - self._width))
            ids[output_starts[:count] + step] = entry >> _LENGTH_BITS
            active_offsets += entry & (2**_LENGTH_BITS - 1)
        return ids
