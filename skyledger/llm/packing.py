"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split according to the binary representation of its length, and each chunk becomes
a separate training sequence. No sequence spans documents or needs padding, and no token is dropped.
Sequences are bucketed by length, and batches with a fixed token count are drawn from each bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    crc32,
    expr,
    inline,
    lit,
    octet_length,
    struct,
    substring,
    transform,
)

from skyledger.llm.arrays import let
from skyledger.llm.ordering import with_shuffled_row_numbers
from skyledger.llm.segments import ID_BYTES
from skyledger.session import materialize

MAX_LENGTH = 4096


def pack(tokens: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """Split the output of ``tokenize`` (``doc_id`` and ``ids``) into one row per sequence.

    Each sequence has ``length`` tokens in ``ids``, with the checksum ``ids_crc32``. It begins at
    token offset ``start`` in a document of ``doc_tokens`` tokens. ``sequence_id`` is zero-based
    across all buckets, shortest first, with a deterministic shuffle within each. ``batch`` is
    zero-based within a bucket, and every batch but the bucket's last holds ``max_length`` tokens.

    Null or empty ``ids`` produce no sequences, and duplicate rows each produce their own.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    chunks = let(col("ids"), lambda ids: _split_into_chunks(ids, max_length))
    sequences = tokens.select("doc_id", inline(chunks)).withColumn(
        "ids_crc32", crc32("ids")
    )
    sequences = materialize(sequences, "sequences", compression="zstd")
    return with_shuffled_row_numbers(
        sequences, "length", ["doc_id", "start", "ids_crc32"]
    ).select(
        col("number").alias("sequence_id"),
        expr(f"place * length div {max_length}").alias("batch"),
        *sequences.columns,
    )


def write_length_buckets(sequences: DataFrame, folder: str) -> None:
    """Write the output of ``pack`` as Parquet, partitioned by sequence length."""
    ordered = sequences.sortWithinPartitions("length", "sequence_id")
    ordered.write.partitionBy("length").parquet(folder)


def _split_into_chunks(ids: Column, max_length: int) -> Column:
    """Return full-length chunks, then one chunk per set bit of the remainder, longest first."""
    total = (octet_length(ids) / ID_BYTES).cast("long")

    def build_chunk(start: Column, length: Column) -> Column:
        byte_pos = (start * ID_BYTES + 1).cast("int")
        byte_len = (length * ID_BYTES).cast("int")
        return struct(
            start.cast("long").alias("start"),
            length.cast("long").alias("length"),
            total.alias("doc_tokens"),
            substring(ids, byte_pos, byte_len).alias("ids"),
        )

    full_lengths = array_repeat(lit(max_length), (total / max_length).cast("int"))
    powers = [max_length >> shift for shift in range(1, max_length.bit_length())]
    tail_lengths = F.filter(
        lit(powers).cast("array<int>"), lambda power: total.bitwiseAND(power) > 0
    )
    return concat(
        transform(
            full_lengths, lambda length, index: build_chunk(index * length, length)
        ),
        transform(
            tail_lengths,
            lambda length: build_chunk(total - total % (2 * length), length),
        ),
    )
