"""Helpers for joining on skewed keys and bounding task size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from skyledger.session import get_shuffle_partitions

# Join key that maps lookup results back to the input rows.
SALTED_KEY_COLUMN = "_ticket"

# Size limits for data broadcast to every executor.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20
BLOOM_FILTER_WORDS = 2**20

# Target number of rows per sort or aggregation task.
TASK_ROWS = 250_000


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys``, targeting at most ``TASK_ROWS`` per task.

    Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count.
    That gives too few tasks for rows that compress well or fan out after the shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, -(-row_count // TASK_ROWS)), *keys)


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Collect and broadcast a narrow DataFrame if it is small; otherwise return it unchanged."""
    head = df.limit(limit + 1).toArrow()
    if head.num_rows > limit or head.nbytes > MAX_BROADCAST_BYTES:
        return df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Keep all rows that match ``keys_df`` and drop most others, without shuffling ``df``."""
    return split_by_bloom_filter(df, keys_df, words)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches of ``keys_df`` and non-matches.

    The Bloom filter has at most ``words`` 64-bit words, so the broadcast size is bounded for any
    number of keys. More keys only pass more false positives to the exact match downstream.
    """
    fingerprint = xxhash64(*keys_df.columns)
    word_index = pmod(fingerprint, lit(words))
    bit_index = shiftrightunsigned(fingerprint, 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    masks = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_mask")
    )
    may_match = (word_index == col("_word")) & (bit_get("_mask", bit_index) == 1)
    masks = broadcast(masks)
    return df.join(masks, may_match, "left_semi"), df.join(
        masks, may_match, "left_anti"
    )


def salted_lookup(
    df: DataFrame,
    id_column: str,
    keys: Sequence[str],
    lookup: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``lookup`` to the distinct salted keys and join the results back to ``df``.

    Rows are salted by ``id_column``, and ``lookup`` receives one row per key and salt in use. Its
    joins therefore see a hot key at most once per shuffle partition, the join back spreads that
    key over all partitions, and rare keys aren't replicated. Null keys compare as equal.

    ``lookup`` must preserve ``SALTED_KEY_COLUMN`` and may return any number of rows per key. The
    result has the non-key columns of ``df``, followed by the columns from ``lookup``.
    """
    salt = pmod(xxhash64(id_column), lit(get_shuffle_partitions(df.sparkSession)))
    salted_df = df.withColumn(
        SALTED_KEY_COLUMN, struct(*keys, salt.alias("_salt"))
    ).drop(*keys)
    distinct_keys = salted_df.select(SALTED_KEY_COLUMN).distinct()
    lookup_df = lookup(
        distinct_keys.select(
            SALTED_KEY_COLUMN, *(f"{SALTED_KEY_COLUMN}.{key}" for key in keys)
        )
    )
    return salted_df.join(lookup_df, SALTED_KEY_COLUMN).drop(SALTED_KEY_COLUMN)
