"""Global ordering of a table without moving all rows to a single partition."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    percentile_approx,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from skyledger.llm.arrays import count_below
from skyledger.session import get_shuffle_partitions


def range_partition_id(
    df: DataFrame, num_partitions: int, column: str = "doc_id"
) -> Column:
    """Return each row's zero-based partition id among ascending id ranges of roughly equal size.

    Only the id column is scanned to compute the boundaries. Equal ids share a partition, nulls go
    to the first one, and a partition may be empty.
    """
    fractions = _array_literal(
        [(n + 1) / num_partitions for n in range(num_partitions)], "double"
    )
    quantiles = percentile_approx(
        col(column).cast("long"), fractions, max(10_000, 10 * num_partitions)
    )
    boundaries = (df.agg(quantiles).first()[0] or [])[:-1]
    return count_below(_array_literal(boundaries, "long"), col(column))


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal in a single call, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def with_shuffled_row_numbers(
    df: DataFrame, group_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add zero-based row numbers: ``place`` within each group, ``number`` across sorted groups.

    Rows are ordered by a hash of ``keys``, independent of the input partitioning. There must be few
    groups, but they can be of any size: each is numbered in slices of the hash range, and only the
    slice counts (one row per group and shuffle partition) are prefix-summed and broadcast.
    """
    key_hash = shiftrightunsigned(xxhash64(*keys), 32)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    df = df.withColumn("slice", shiftright(key_hash * num_partitions, 32).cast("int"))

    def count_preceding(window: Window) -> Column:
        return F.sum("count").over(window.orderBy(group_col, "slice")) - col("count")

    slices = df.groupBy(group_col, "slice").count()
    slices = slices.select(
        group_col,
        "slice",
        count_preceding(Window.partitionBy(group_col)).alias("place"),
        count_preceding(Window.partitionBy()).alias("number"),
    )
    local_index = (
        row_number().over(
            Window.partitionBy(group_col, "slice").orderBy(key_hash, *keys)
        )
        - 1
    )
    return (
        df.join(broadcast(slices), [group_col, "slice"])
        .repartitionById(num_partitions, "slice")
        .withColumns({name: col(name) + local_index for name in ("place", "number")})
        .drop("slice")
    )
