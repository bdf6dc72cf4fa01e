"""Encode texts segment by segment so that repeated words are encoded only once."""

from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa

from skyledger.llm.tasks import flatten, unflatten

# Token ids are serialized as binary arrays of little-endian unsigned 32-bit integers.
ID_TYPE, ID_BYTES = "<u4", 4

# Per-worker cache limits (about 100 MB): maximum entries and maximum characters per segment.
MEMO_ENTRIES, MEMO_CHARS = 690_000, 32


def encode_by_segments(
    texts: pa.Array, can_split: np.ndarray, encode: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token ids for all ``texts``, and the offsets of each text in it.

    Texts are split at boundaries that no token can span: ``can_split[a, b]`` is true if a split is
    allowed between UTF-8 bytes ``a`` and ``b``. ``encode`` returns the packed ids of each distinct
    segment.
    """
    data, text_offsets = flatten(texts)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = can_split.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)

    segments = unflatten(data, split_offsets).dictionary_encode()
    packed = encode(segments.dictionary.cast(pa.large_string()))
    ids, segment_offsets = flatten(packed.take(segments.indices), ID_TYPE)
    return ids, segment_offsets[np.searchsorted(split_offsets, text_offsets)]


class SegmentEncoder:
    """A caching wrapper around ``encode_by_segments`` for a slow, list-based ``encode``."""

    def __init__(
        self, can_split: np.ndarray, encode: Callable[[list[str]], list[bytes]]
    ):
        self._cuts = can_split
        self._encode = encode
        self._memo: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all ``texts``, and the offsets of each text in it."""
        return encode_by_segments(texts, self._cuts, self._ids_of)

    def _ids_of(self, distinct_segments: pa.Array) -> pa.Array:
        segments = distinct_segments.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._memo.get, segments))
        misses = [i for i, ids in enumerate(packed) if ids is None]
        # Evict the newest entries, since frequent words tend to be cached first.
        if len(self._memo) + len(misses) > MEMO_ENTRIES:
            self._memo = dict(islice(self._memo.items(), MEMO_ENTRIES * 2 // 3))
        for i, ids in zip(
            misses, self._encode([segments[i] for i in misses]), strict=True
        ):
            packed[i] = ids
            if len(segments[i]) <= MEMO_CHARS:
                self._memo[segments[i]] = ids
        return pa.array(packed, pa.large_binary())
