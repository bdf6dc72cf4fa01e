"""Duplicate detection for hourly data that avoids shuffling unique rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    shiftright,
    to_date,
    when,
    xxhash64,
)

from skyledger.days import HOURS_PER_DAY
from skyledger.functions import ColumnLike
from skyledger.operators.ranking import first_per_key
from skyledger.operators.skew import BLOOM_FILTER_WORDS, split_by_bloom_filter


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def _hour_and_bit() -> tuple[Column, Column]:
    """Return the hour of day (24 for a null timestamp) and its bit mask."""
    hour = coalesce(F.hour("hour_ts_utc"), lit(HOURS_PER_DAY))
    return hour, _bit_mask(hour)


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates by ``keys`` and rows that are definitely unique.

    ``keys`` must include ``hour_ts_utc``. Only an hour bitmap per series and day is shuffled.
    Duplicate hours go into a Bloom filter of at most ``words`` 64-bit words, so the broadcast size
    is bounded and more duplicates only raise the false positive rate. ``df`` is scanned once for
    the bitmaps and once per output, so it should be stored rather than expensive to recompute.
    """
    day_hash = xxhash64(
        *(to_date(key) if key == "hour_ts_utc" else key for key in keys)
    )
    _, hour_bit = _hour_and_bit()
    present_bits = bit_or(hour_bit)
    duplicate_bits = F.sum(hour_bit) - present_bits
    # The difference marks exactly the duplicate hours, unless a third occurrence causes a carry.
    is_exact = bit_count(present_bits) + bit_count(duplicate_bits) == count("*")
    daily_bitmaps = df.groupBy(day_hash.alias("_day")).agg(
        when(is_exact, duplicate_bits).otherwise(present_bits).alias("_hours")
    )

    def get_filter_position(fingerprint: ColumnLike) -> tuple[Column, list[Column]]:
        """Return a day's word index and the hash bits, above the hour bits, that identify the day.

        Hour bits alone can't distinguish days that share a word: a day loaded twice sets them all.
        """
        first_hash_bit = HOURS_PER_DAY + 1
        offsets = (
            pmod(shiftright(fingerprint, n), lit(64 - first_hash_bit))
            for n in (24, 34, 44, 54)
        )
        return pmod(fingerprint, lit(words)), [
            _bit_mask(first_hash_bit + offset) for offset in offsets
        ]

    word_index, hash_bits = get_filter_position("_day")
    day_mask = reduce(Column.bitwiseOR, hash_bits, col("_hours"))
    masks = daily_bitmaps.filter("_hours != 0").groupBy(word_index.alias("_word"))
    masks = broadcast(masks.agg(bit_or(day_mask).alias("_mask")))
    word_index, hash_bits = get_filter_position(day_hash)
    bit_checks = (col("_mask").bitwiseAND(bit) != 0 for bit in (*hash_bits, hour_bit))
    may_be_duplicate = reduce(and_, bit_checks, word_index == col("_word"))
    return df.join(masks, may_be_duplicate, "left_semi"), df.join(
        masks, may_be_duplicate, "left_anti"
    )


def split_merge_candidates(
    df: DataFrame, keys: Sequence[str], is_new: Column, words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split existing and new rows into those that may need merging and new rows that don't.

    If the new rows of a series and day cover every existing hour without duplicates, they replace
    the existing rows, which are dropped from both outputs. As in ``split_duplicate_candidates``,
    only daily aggregates are shuffled, the filter is bounded, and ``df`` is scanned three times.
    """
    series_keys = [key for key in keys if key != "hour_ts_utc"]
    # Keep minutes and seconds in the day's start so that each bit maps to exactly one key.
    with_day_start = df.withColumn(
        "_start", expr("hour_ts_utc - make_dt_interval(0, hour(hour_ts_utc))")
    )
    _, hour_bit = _hour_and_bit()
    new_bits = bit_or(when(is_new, hour_bit).otherwise(0))
    is_replaced = (new_bits == bit_or(hour_bit)) & (
        bit_count(new_bits) == count_if(is_new)
    )
    daily_flags = with_day_start.groupBy(*series_keys, "_start").agg(
        is_replaced.alias("_replaced")
    )
    merge_df, replace_df = split_by_bloom_filter(
        with_day_start, daily_flags.filter("NOT _replaced").drop("_replaced"), words
    )
    return merge_df.drop("_start"), replace_df.filter(is_new).drop("_start")


def deduplicate_hours(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Deduplicate stored hourly rows like ``first_per_key``.

    Only possible duplicates are shuffled, and those that remain are rebalanced by date.
    """
    candidates_df, unique_df = split_duplicate_candidates(df, keys)
    deduplicated_df = first_per_key(candidates_df, keys, order_by).withColumn(
        "_date", to_date("hour_ts_utc")
    )
    return unique_df.unionByName(
        deduplicated_df.hint("rebalance", "_date").drop("_date")
    )
