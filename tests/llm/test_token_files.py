import heapq
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.huffman import HuffmanCode, compute_code_lengths
from skyledger.llm.tasks import open_file
from skyledger.llm.token_files import ShardReader, read_token_files, write_token_files
from tests.llm.test_tokens import reference_token_ids
from tests.llm.texts import sort_rows, make_edge_case_rows, random_text


def round_trip_token_files(spark, output_dir, rows: list[tuple], **options) -> list:
    write_token_files(
        spark.createDataFrame(rows, "doc_id long, ids binary"),
        str(output_dir),
        **options,
    )
    return read_token_files(spark, str(output_dir)).collect()


@pytest.mark.parametrize("seed", range(8))
def test_length_limited_code_is_optimal(seed):
    counts = np.random.default_rng(seed).integers(1, 4, 6) ** np.arange(6)
    lengths = compute_code_lengths(counts, 3)
    candidates = (
        x for x in product((1, 2, 3), repeat=6) if sum(2.0**-bits for bits in x) <= 1
    )
    assert lengths.max() <= 3 and (0.5**lengths).sum() == 1
    assert counts @ lengths == min(counts @ x for x in candidates)


def test_loose_length_limit_matches_standard_huffman_cost():
    counts = np.random.default_rng(0).integers(0, 1000, 500)
    heap, total_bits = sorted(counts[counts > 0]), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        total_bits += merged
    assert counts @ compute_code_lengths(counts, 25) == total_bits


def test_rejects_infeasible_length_limit():
    with pytest.raises(ValueError, match="at most 2 bits"):
        compute_code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical_and_documents_are_byte_aligned():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], "u1"))
    data, offsets = code.encode(np.array([1, 4, 0, 3, 4]), np.array([0, 4, 5]))
    assert (
        "".join(f"{byte:08b}" for byte in data) == "0"
        "10"
        "110"
        "111"
        "0000000"
        "10"
        "000000"
    )
    assert offsets.tolist() == [0, 1, 3, 6, 16, 24]


def test_blocks_decode_independently_from_checkpoints():
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), 25))
    ids = np.random.default_rng(0).integers(0, 40, 1000)
    data, offsets = code.encode(ids, np.array([0, 1000]))
    decoded = code.decode(data.tobytes(), offsets[[993, 10]], np.array([7, 100]))
    assert code.lengths.max() == 25
    assert decoded.tolist() == [*ids[993:], *ids[10:110]]


def test_documents_round_trip_in_doc_id_order(spark, tmp_path):
    texts = [
        *make_edge_case_rows(),
        *((2**62 - i * 2**57, random_text(i)) for i in range(60)),
    ]
    rows = [
        *((doc_id, reference_token_ids(text)) for doc_id, text in texts),
        (77, b""),
        (78, None),
    ]
    actual = round_trip_token_files(
        spark, tmp_path, rows, shards=5, max_code_bits=14, block_tokens=16
    )
    actual.sort(key=lambda row: (row.start, len(row.ids), row.doc_id))

    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(
        (doc_id, ids or b"") for doc_id, ids in rows
    )
    sort_keys = [(row.doc_id is not None, row.doc_id) for row in actual]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) // 4 for row in actual[:-1]),
    ]

    files = sorted(tmp_path.glob("*.huff"))
    assert len(files) == 5
    with open_file(str(files[-1])) as file:
        shard = ShardReader(file)
        assert shard.ids(2, 3).to_pylist() == [dict(rows)[shard.documents["doc_id"][2]]]
    with pytest.raises(FileExistsError):
        round_trip_token_files(spark, tmp_path, rows)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(files[0].read_bytes()[:-1]))


def test_shard_count_can_exceed_shuffle_partitions(spark, tmp_path):
    rows = [
        (doc_id, np.arange(doc_id, doc_id + 10, dtype="<u4").tobytes())
        for doc_id in range(70)
    ]
    actual = round_trip_token_files(spark, tmp_path, rows, shard_tokens=100)
    assert sort_rows(actual) == sort_rows(
        (doc_id, 10 * doc_id, ids) for doc_id, ids in rows
    )
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")
    assert [shard.n_tokens for shard in manifest_df.collect()] == [100] * 7


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, b"\2\0\0\0")]])
def test_empty_and_single_token_corpora_round_trip(spark, tmp_path, rows):
    assert sort_rows(round_trip_token_files(spark, tmp_path, rows)) == [
        (doc_id, 0, ids or b"") for doc_id, ids in rows
    ]
