import operator
import random
import re
from functools import reduce
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64
from xxhash import xxh64_intdigest

from skyledger.llm.components import connected_components
from skyledger.llm.simhash import (
    Pigeonring,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicates,
)
from skyledger.schemas import LONG, schema
from skyledger.session import create_local_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    sort_rows,
    documents,
    make_edge_case_rows,
    random_text,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def components_by_node(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def reference_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [
        (doc_id, to_signed_int64(reference_fingerprint(text))) for doc_id, text in rows
    ]
    nodes = {simhash for _, simhash in fingerprints}
    components = components_by_node(
        nodes, (pair for pair in combinations(nodes, 2) if distance(*pair) <= 2)
    )

    def get_min_doc_id(component: set) -> int | None:
        return min(
            (
                doc_id
                for doc_id, simhash in fingerprints
                if simhash in component and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, simhash, get_min_doc_id(components[simhash]))
        for doc_id, simhash in fingerprints
    ]


def make_near_duplicates() -> list[tuple]:
    words = random_text("original", 1500).split()
    return [
        (200 - i, " ".join([*words[: 9 * i], "edit", *words[9 * i :]]))
        for i in range(30)
    ]


@pytest.mark.parametrize("text", EDGE_CASE_TEXTS, ids=range(len(EDGE_CASE_TEXTS)))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint((text or "").encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("ring", [Pigeonring(), Pigeonring(3, 5)], ids=str)
def test_chain_filter_keeps_close_pairs_and_prunes_distant_pair(spark, ring):
    def count_viable_and_total(bit_count: int) -> tuple[int, int]:
        masks = [
            (to_signed_int64(sum(1 << bit for bit in bits)),)
            for bits in combinations(range(64), bit_count)
        ]
        viable = (ring.viable(col("bits"), start) for start in range(ring.segments))
        masks_df = create_local_df(spark, masks, schema(bits=LONG))
        return masks_df.filter(reduce(operator.or_, viable)).count(), len(masks)

    assert operator.eq(*count_viable_and_total(ring.max_distance))
    same_key_distant_mask = lit(0b111 << 30).cast("long")
    assert spark.range(1).select(ring.viable(same_key_distant_mask, 0)).first() == (
        False,
    )


@pytest.mark.parametrize(
    "ring", [Pigeonring(), Pigeonring(0, 2), Pigeonring(3, 8)], ids=str
)
def test_close_pairs_share_a_bucket_with_a_viable_start_segment(spark, ring):
    xor_masks = [
        (to_signed_int64(sum(1 << bit for bit in bits)),)
        for bit_count in range(ring.max_distance + 1)
        for bits in combinations(range(64), bit_count)
    ]
    bucketed_df = ring.buckets(create_local_df(spark, xor_masks, schema(simhash=LONG)))
    viable = array(
        *(ring.viable(col("simhash"), start) for start in range(ring.segments))
    )
    zero_bucket_df = bucketed_df.filter("bucket.key = 0").filter(
        viable[col("bucket.start")]
    )
    assert zero_bucket_df.select("simhash").distinct().count() == len(xor_masks)


def test_unrelated_fingerprints_rarely_share_a_bucket(spark):
    unrelated_df = spark.range(100_000).select(xxhash64("id").alias("simhash"))
    assert (
        Pigeonring()
        .buckets(unrelated_df)
        .groupBy("bucket")
        .count()
        .filter("count > 1")
        .count()
        < 5
    )


@pytest.mark.parametrize(
    "ring",
    [Pigeonring(), Pigeonring(max_bucket=4), Pigeonring(3, 6, 60), Pigeonring(1, 4, 9)],
    ids=str,
)
def test_links_match_brute_force_for_sparse_and_skewed_buckets(spark, ring):
    rng = random.Random(0)
    cluster_sizes = {0: 70, 2**64 - 1: 9, **{rng.getrandbits(64): 6 for _ in range(30)}}
    nodes = {
        to_signed_int64(
            centre
            ^ sum(1 << bit for bit in rng.sample(range(63, 30, -2), rng.randint(0, 4)))
        )
        for centre, size in cluster_sizes.items()
        for _ in range(2 * size)
    }
    links_df = ring.links(create_local_df(spark, zip(nodes), schema(simhash=LONG)))
    pairs = combinations(sorted(nodes), 2)
    assert sort_rows(links_df.collect()) == sort_rows(
        pair for pair in pairs if distance(*pair) <= ring.max_distance
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(900, 999)),
        (5, 5),
    ]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(170)]
    components = components_by_node({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_local_df(spark, edges, schema(a=LONG, b=LONG))
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (node, min(component))
        for node, component in components.items()
        if node > min(component)
    )


def test_documents_are_labelled_with_min_id_of_their_component():
    rows = [*make_edge_case_rows(), *make_near_duplicates()]
    expected = reference_components(rows)
    assert len({simhash for _, simhash, component in expected if component == 171}) > 3
    assert sort_rows(find_near_duplicates(documents(rows)).collect()) == sort_rows(
        expected
    )


def test_deduplication_keeps_one_unmodified_row_per_component():
    unique_rows = [
        (1, random_text("a")),
        (2, None),
        (2, random_text("b")),
        (None, random_text("c")),
    ]
    duplicates = [
        *unique_rows,
        (7, random_text("a").upper()),
        (None, random_text("b")),
        (9, ""),
    ]
    assert sort_rows(
        drop_near_duplicates(documents(unique_rows + duplicates)).collect()
    ) == sort_rows(documents(unique_rows).collect())


def test_deduplication_handles_empty_input():
    assert drop_near_duplicates(documents([])).collect() == []


def test_rejects_too_few_segments():
    with pytest.raises(ValueError, match="segments"):
        Pigeonring(4, 4)
