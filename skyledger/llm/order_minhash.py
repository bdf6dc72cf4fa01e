"""Order MinHash (Marçais et al., 2019) in Spark SQL: fingerprints that track edit distance.

Each k-mer is tagged with its occurrence index so that repeats count. Each signature slot selects
the k-mers with the smallest values under its hash function, sorts them by position and hashes the
tuple. Two texts match in a slot only if they have the same minimal k-mers *in the same order*, so
moving a passage lowers their similarity, whereas plain MinHash would barely change.

The per-slot hash functions are rotations of a single random hash around its range. Each gives a
uniform ordering, and the k-mers only need to be sorted once for all slots.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skyledger.llm.arrays import WORD_PATTERN, count_below, let, find_matches, windows
from skyledger.llm.corpus import doc_id

CHARACTER_PATTERN = r"(?s)."

# A k-mer is packed into a long: its hash in the high bits and its position in the low 31 bits,
# which is enough for any Spark string.
_POSITION_MASK = 2**31 - 1
_HASH_MASK = ~_POSITION_MASK


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``slots`` hashes, each over a tuple of ``tuple_size`` k-mers.

    A k-mer is ``k`` consecutive matches of the ``symbol`` regex. ``WORD_PATTERN`` tracks word-level
    edits and ignores whitespace; use ``CHARACTER_PATTERN`` for scripts without spaces. A text with
    fewer than ``k`` symbols, including an empty one, has a single k-mer.
    """

    k: int = 2
    tuple_size: int = 2
    slots: int = 64
    symbol: str = WORD_PATTERN

    def signature(self, text: Column) -> Column:
        """Return an array of ``slots`` integers. A null text is treated as empty."""
        symbols = find_matches(coalesce(text, lit("")), self.symbol)
        return let(
            let(let(symbols, self._kmers), _hash_with_occurrence_index), self._tuples
        )

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``signature`` and its hex encoding ``fingerprint`` for every row."""
        signatures = docs.select(
            doc_id(), self.signature(col("text")).alias("signature")
        )
        return signatures.withColumn("fingerprint", signature_to_hex(col("signature")))

    def _kmers(self, symbols: Column) -> Column:
        """Return packed k-mers, sorted so that repeats are adjacent and in text order."""
        return sort_array(
            windows(symbols, self.k, lambda pos, tokens: _pack(xxhash64(*tokens), pos))
        )

    def _tuples(self, hash_ring: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            min_kmers = [
                hash_ring[(start + i) % size(hash_ring)] for i in range(self.tuple_size)
            ]
            by_position = [
                struct(
                    kmer.bitwiseAND(_POSITION_MASK).alias("at"),
                    kmer.bitwiseAND(_HASH_MASK).alias("id"),
                )
                for kmer in min_kmers
            ]
            return F.hash(sort_array(array(*by_position))["id"])

        offsets = [
            (slot * 2**64 // self.slots - 2**63) & _HASH_MASK
            for slot in range(self.slots)
        ]
        starts = transform(lit(offsets), lambda offset: count_below(hash_ring, offset))
        return transform(starts, hash_tuple)


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots: 1 for identical texts, near 0 for unrelated ones."""
    matches = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda is_equal: is_equal
    )
    return size(matches) / size(left)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as eight lowercase hex digits per slot."""
    digits = transform(
        signature, lambda slot: F.hex(slot.cast("long").bitwiseAND(2**32 - 1))
    )
    return lower(array_join(transform(digits, lambda slot: lpad(slot, 8, "0")), ""))


def _pack(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(_HASH_MASK).bitwiseOR(position)


def _hash_with_occurrence_index(kmers: Column) -> Column:
    """Rehash each k-mer with its occurrence index, and sort by the new hash."""

    def rehash(kmer: Column, index: Column) -> Column:
        kmer_hash = kmer.bitwiseAND(_HASH_MASK)
        is_repeat = get(kmers, index - 1) >= kmer_hash
        occurrence = when(is_repeat, index - count_below(kmers, kmer_hash)).otherwise(0)
        return _pack(xxhash64(kmer_hash + occurrence), kmer.bitwiseAND(_POSITION_MASK))

    return sort_array(transform(kmers, rehash))
