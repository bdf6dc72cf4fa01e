import random
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform
from xxhash import xxh64_intdigest

from skyledger.llm.order_minhash import (
    CHARACTER_PATTERN,
    OrderMinHash,
    signature_similarity,
)
from tests.llm.texts import documents, make_edge_case_rows, random_text


def reference_kmer_tuples(text: str | None, sketch: OrderMinHash) -> list[list[int]]:
    """Return the smallest k-mer hashes under each slot's hash function, in text order."""
    words = (text or "").encode().split()
    occurrences = Counter()
    kmer_hashes = []
    for pos in range(max(len(words) - sketch.k, 0) + 1):
        kmer = reduce(
            lambda seed, word: xxh64_intdigest(word, seed),
            words[pos : pos + sketch.k],
            42,
        )
        kmer = kmer >> 31 << 31
        kmer_hashes.append(
            (
                pos,
                xxh64_intdigest((kmer + occurrences[kmer]).to_bytes(8, "little"), 42)
                >> 31
                << 31,
            )
        )
        occurrences[kmer] += 1

    def select_min_hashes(offset: int) -> list[int]:
        ranked = (
            sorted(kmer_hashes, key=lambda kmer: (kmer[1] - offset) % 2**64)
            * sketch.tuple_size
        )
        return [
            (hash_value + 2**63) % 2**64 - 2**63
            for _, hash_value in sorted(ranked[: sketch.tuple_size])
        ]

    return [
        select_min_hashes(2**63 + slot * 2**64 // sketch.slots)
        for slot in range(sketch.slots)
    ]


def compute_similarities(
    original: str, variants: list[str], sketch: OrderMinHash
) -> list[float]:
    variants_df = documents(enumerate(variants)).orderBy("doc_id")
    similarity = signature_similarity(
        sketch.signature(lit(original)), sketch.signature(col("text"))
    )
    return [value for (value,) in variants_df.select(similarity).collect()]


@pytest.mark.parametrize("sketch", [OrderMinHash(), OrderMinHash(1, 3, 8)], ids=str)
def test_signature_matches_reference_implementation(spark, sketch):
    rows = [
        (doc_id, text, reference_kmer_tuples(text, sketch))
        for doc_id, text in make_edge_case_rows()
    ]
    df = spark.createDataFrame(
        rows, "doc_id long, text string, tuples array<array<long>>"
    )
    expected = transform("tuples", lambda kmer_tuple: F.hash(kmer_tuple))
    assert df.filter(sketch.signature(col("text")) == expected).count() == len(rows)


def test_similarity_decreases_with_edit_rate():
    words = random_text(0, 2000).split()
    rng = random.Random(0)
    edit_rates = (0, 0.02, 0.1, 0.3, 1)
    variants = [
        " ".join("x" if rng.random() < rate else word for word in words)
        for rate in edit_rates
    ]
    similarities = compute_similarities(
        " ".join(words), variants, OrderMinHash(slots=256)
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0)


def test_reordering_and_repetition_lower_similarity_for_same_kmer_set():
    first = random_text(1, 1000)
    second = random_text(2, 1000)
    variants = [f"{second} {first}", f"{first} {second} " * 3]
    swapped, repeated = compute_similarities(
        f"{first} {second}", variants, OrderMinHash(k=1, slots=256)
    )
    assert 0.35 < swapped < 0.65
    assert repeated < 0.2


def test_character_kmers_support_text_without_spaces():
    text = random_text(3, 300).replace(" ", "")
    assert (
        compute_similarities(
            text, [text[:-9]], OrderMinHash(k=4, symbol=CHARACTER_PATTERN)
        )[0]
        > 0.85
    )


def test_fingerprints_match_for_equal_texts_and_treat_null_as_empty():
    rows = [(0, None), (1, ""), (2, "a b c"), (3, "a b c"), (4, "c b a")]
    fingerprints = [
        row.fingerprint
        for row in OrderMinHash().fingerprints(documents(rows)).sort("doc_id").collect()
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        2,
        2,
        4,
    ]
    assert {len(bytes.fromhex(fingerprint)) for fingerprint in fingerprints} == {256}
    assert OrderMinHash().fingerprints(documents([])).collect() == []
