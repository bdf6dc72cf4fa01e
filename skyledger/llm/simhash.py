"""Find near-duplicates with SimHash (Charikar, 2002) and pigeonring filtering (Qin and Xiao, 2018).

Split two fingerprints into ``m`` segments on a ring. If they differ in at most ``d`` bits, there is
a start segment from which every chain of ``n`` consecutive segments differs in at most
``n * d / m`` bits (the chain's budget). The longest chain with a budget of 0 therefore matches
exactly, as does one half of the extra bits in the longest chain with a budget of 1. Those bits are
the join keys, and the chain budgets prune candidates before the full Hamming distance is computed.
The default keys have at least 38 bits, so even with a hundred billion unrelated texts, most fall in
singleton buckets.

Identical fingerprints collapse into one node, so exact duplicates add no cost. Buckets too large to
self-join are re-keyed into buckets of bounded size, with no loss of accuracy.
"""

import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)
from xxhash import xxh64_digest

from skyledger.llm.components import connected_components
from skyledger.llm.corpus import doc_key, text_or_empty, unwrap_rows, wrap_rows
from skyledger.llm.tasks import ship_package, slice_batches
from skyledger.operators.skew import (
    SALTED_KEY_COLUMN,
    salted_lookup,
    split_by_bloom_filter,
)
from skyledger.session import materialize

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 3


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False
    )
    hashes = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, FINGERPRINT_BITS)
    majority = 2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


@dataclass(frozen=True)
class Pigeonring:
    """Finds all fingerprint pairs within ``max_distance`` bits. Other settings only affect speed."""

    max_distance: int = 2
    segments: int = 5
    max_bucket: int = 64

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.segments <= FINGERPRINT_BITS:
            raise ValueError(
                "there must be more segments than differing bits, and at most 64"
            )

    def links(self, nodes: DataFrame) -> DataFrame:
        """Return pairs ``one < other`` within ``max_distance``, given distinct ``simhash`` rows."""
        bucketed = self.buckets(nodes)
        bucket_sizes = bucketed.groupBy("bucket").count().filter("count > 1")
        candidates = materialize(bucketed.join(bucket_sizes, "bucket"), "buckets")
        is_oversized = col("count") > self.max_bucket

        diff_bits = col("one").bitwiseXOR(col("other"))
        viable_by_start = [
            self.viable(diff_bits, start) for start in range(self.segments)
        ]
        viable_at_bucket_start = coalesce(
            *(
                when(col("bucket.start") == start, viable)
                for start, viable in enumerate(viable_by_start)
            )
        )
        within_distance = bit_count(diff_bits) <= self.max_distance
        sparse_pairs = _find_pairs_in_buckets(
            candidates.filter(~is_oversized), viable_at_bucket_start & within_distance
        )
        viable_at_any_start = reduce(operator.or_, viable_by_start)
        dense_pairs = _find_pairs_in_buckets(
            self._by_midpoint(candidates.filter(is_oversized)),
            viable_at_any_start & within_distance,
        )
        return sparse_pairs.union(dense_pairs).distinct()

    def buckets(self, nodes: DataFrame) -> DataFrame:
        """Explode each ``simhash`` into one row per ``bucket``, two for each start segment."""
        buckets = [
            struct(
                lit(start).alias("start"),
                lit(half).alias("half"),
                col("simhash").bitwiseAND(_mask(bits)).alias("key"),
            )
            for start in range(self.segments)
            for half, bits in enumerate(self._keys(start))
        ]
        return nodes.select("simhash", explode(array(*buckets)).alias("bucket"))

    def viable(self, diff_bits: Column, start: int) -> Column:
        """Check that every chain from segment ``start``, except the full ring, is within budget."""
        max_length_by_budget = {
            self._budget(length): length for length in range(1, self.segments)
        }
        budget_checks = (
            bit_count(diff_bits.bitwiseAND(_mask(self._chain(start, length)))) <= budget
            for budget, length in max_length_by_budget.items()
        )
        return reduce(operator.and_, budget_checks, lit(True))

    def _budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def _chain(self, start: int, length: int) -> list[int]:
        """Return the bit positions of ``length`` segments from ``start``, wrapping around."""
        start_bit, end_bit = (
            boundary * FINGERPRINT_BITS // self.segments
            for boundary in (start, start + length)
        )
        return [bit % FINGERPRINT_BITS for bit in range(start_bit, end_bit)]

    def _keys(self, start: int) -> tuple[list[int], list[int]]:
        """Return two join keys as bit positions. Pairs viable from ``start`` match on one or both."""

        def get_longest_chain(budget: int) -> list[int]:
            lengths = range(1, self.segments + 1)
            return self._chain(
                start, max(n for n in lengths if self._budget(n) <= budget)
            )

        exact_bits = get_longest_chain(0)
        extra_bits = get_longest_chain(1)[len(exact_bits) :]
        middle = len(extra_bits) // 2
        return exact_bits + extra_bits[:middle], exact_bits + extra_bits[middle:]

    def _by_midpoint(self, oversized: DataFrame) -> DataFrame:
        """Re-bucket each fingerprint under every value within half of ``max_distance``, rounded up.

        Any two fingerprints within ``max_distance`` share such a value. All members of a bucket are
        within that radius of its key, so a bucket has at most 65 members for a distance of 2.
        """
        radius = (self.max_distance + 1) // 2
        flip_masks = [
            _to_signed_int64(sum(1 << bit for bit in bits))
            for n_flips in range(radius + 1)
            for bits in combinations(range(FINGERPRINT_BITS), n_flips)
        ]
        exploded = (
            oversized.select("simhash")
            .distinct()
            .withColumn("flip", explode(lit(flip_masks)))
        )
        return exploded.withColumn("bucket", col("simhash").bitwiseXOR(col("flip")))


def find_near_duplicates(
    docs: DataFrame, ring: Pigeonring | None = None, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``simhash`` and ``component_id`` (the component's smallest id) per row.

    Null and empty texts have fingerprint 0 and are matched like any other text. ``component_id`` is
    null only if every id in the connected component is null.
    """
    components = _with_component_keys(docs, ring or Pigeonring(), shingle_words)
    return components.select(
        "doc_key.doc_id", "simhash", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, ring: Pigeonring | None = None, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep exactly one row per connected component, unchanged: the one with the smallest id.

    Documents that the Bloom filter rules out as duplicates are not shuffled.
    """
    components = _with_component_keys(docs, ring or Pigeonring(), shingle_words)
    duplicates = components.groupBy(
        "doc_key", expr("doc_key = leader AS leads")
    ).count()
    duplicates = materialize(duplicates.filter("count > 1 OR NOT leads"), "copies")
    candidates, unique_rows = split_by_bloom_filter(
        wrap_rows(docs, doc_key()), duplicates.select("doc_key")
    )
    leader_rows = candidates.join(
        duplicates.filter("NOT leads"), "doc_key", "left_anti"
    )
    return unwrap_rows(leader_rows.dropDuplicates(["doc_key"]).unionByName(unique_rows))


def _with_component_keys(
    docs: DataFrame, ring: Pigeonring, shingle_words: int
) -> DataFrame:
    """Return each row's ``doc_key``, ``simhash`` and ``leader`` (its component's smallest key)."""
    fingerprints = materialize(
        _compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    nulls_last = struct(col("doc_key.doc_id").isNull().alias("unnamed"), "doc_key")
    nodes = materialize(
        fingerprints.groupBy("simhash").agg(F.min(nulls_last).alias("first")), "nodes"
    )

    roots = connected_components(ring.links(nodes)).toDF("simhash", "root")
    members = roots.union(roots.select("root", "root").distinct())
    leaders = (
        members.join(nodes, "simhash")
        .groupBy("root")
        .agg(F.min("first").alias("leader"))
    )

    def lookup_leader_by_root(keys: DataFrame) -> DataFrame:
        """Hint a sort-merge join: broadcasting the members would put a component in one task."""
        return keys.join(leaders, "root").drop("root").hint("merge")

    def lookup_leader_by_fingerprint(keys: DataFrame) -> DataFrame:
        """Look up each leader. Most fingerprints have no edges and use their own first row."""
        member_leaders = salted_lookup(
            members, "simhash", ["root"], lookup_leader_by_root
        )
        joined = keys.join(nodes, "simhash").join(member_leaders, "simhash", "left")
        leader = coalesce("leader", "first")["doc_key"]
        return joined.select(SALTED_KEY_COLUMN, "simhash", leader.alias("leader"))

    return salted_lookup(
        fingerprints, "doc_key", ["simhash"], lookup_leader_by_fingerprint
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    ship_package(docs.sparkSession)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            hashes = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield batch.select(["doc_key"]).append_column(
                "simhash", pa.array(hashes, pa.int64())
            )

    texts = docs.select(doc_key(), text_or_empty().cast("binary").alias("text"))
    return texts.mapInArrow(
        fingerprint_batches, "doc_key struct<doc_id long, text_hash long>, simhash long"
    )


def _find_pairs_in_buckets(members: DataFrame, condition: Column) -> DataFrame:
    """Self-join buckets of bounded size and return the pairs that satisfy ``condition``."""
    left, right = (
        members.select("bucket", col("simhash").alias(side))
        for side in ("one", "other")
    )
    return (
        left.join(right, "bucket")
        .filter("one < other")
        .filter(condition)
        .select("one", "other")
    )


def _mask(bits: Iterable[int]) -> Column:
    return lit(_to_signed_int64(sum(1 << bit for bit in bits))).cast("long")


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
