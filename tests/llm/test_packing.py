import zlib
from collections import Counter

import pytest

from skyledger.llm.packing import pack, write_length_buckets
from skyledger.llm.stages import WORD_VOCABULARY_FILE
from skyledger.llm.tokens import tokenize, get_tokenizer_path
from tests.llm.test_tokens import reference_token_ids
from tests.llm.texts import sort_rows, documents, make_edge_case_rows


def reference_pieces(rows: list[tuple], max_length: int = 4096) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids, start = reference_token_ids(text), 0
        while remaining := len(ids) // 4 - start:
            length = min(max_length, 1 << remaining.bit_length() - 1)
            piece_ids = ids[4 * start : 4 * (start + length)]
            pieces.append((doc_id, start, length, len(ids) // 4, zlib.crc32(piece_ids)))
            start += length
    return pieces


def tokenize_and_pack(rows: list[tuple], max_length: int = 4096):
    return pack(
        tokenize(documents(rows), get_tokenizer_path(WORD_VOCABULARY_FILE)), max_length
    )


@pytest.mark.parametrize("max_length", [4096, 64])
def test_packs_each_token_into_one_unpadded_single_document_sequence(max_length):
    sequences = (
        tokenize_and_pack(make_edge_case_rows(), max_length)
        .orderBy("sequence_id")
        .collect()
    )
    pieces = (
        (x.doc_id, x.start, x.length, x.doc_tokens, zlib.crc32(x.ids))
        for x in sequences
    )
    assert sort_rows(pieces) == sort_rows(
        reference_pieces(make_edge_case_rows(), max_length)
    )
    assert all(x.ids_crc32 == zlib.crc32(x.ids) for x in sequences)
    assert [x.sequence_id for x in sequences] == list(range(len(sequences)))
    assert [(x.length, x.batch) for x in sequences] == sorted(
        (x.length, x.batch) for x in sequences
    )

    batch_sizes = Counter((x.length, x.batch) for x in sequences)
    for (length, batch), size in batch_sizes.items():
        assert size * length == max_length or (length, batch + 1) not in batch_sizes


def test_sequence_order_is_independent_of_partitioning(settings):
    expected = sort_rows(tokenize_and_pack(make_edge_case_rows(), 128).collect())
    settings("spark.sql.shuffle.partitions", "7")
    assert (
        sort_rows(tokenize_and_pack(make_edge_case_rows(), 128).collect()) == expected
    )


def test_output_is_partitioned_by_length(spark, tmp_path):
    rows = [(1, bytes(4 * 11)), (2, None), (3, b"")]
    sequences = pack(spark.createDataFrame(rows, "doc_id long, ids binary"), 4)
    write_length_buckets(sequences, f"{tmp_path}/buckets")
    assert sorted(path.name for path in tmp_path.glob("buckets/l*")) == [
        f"length={n}" for n in (1, 2, 4)
    ]
    assert spark.read.parquet(f"{tmp_path}/buckets/length=4").count() == 2


def test_empty_input_returns_no_sequences():
    assert tokenize_and_pack([]).collect() == []


def test_max_length_must_be_power_of_two():
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_pack([], 1000)
