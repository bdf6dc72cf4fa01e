"""Top-N, running total and row numbering operators that avoid sending a large group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from skyledger.functions import ColumnLike
from skyledger.session import materialize


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnLike],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit (up to 1000, by default) in every map task before the shuffle, so
    even a heavily skewed group shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def with_range_buckets(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Range-partition by ``order_by`` into similar-sized buckets and add the ordered bucket id.

    Range boundaries are sampled, so the result is materialized to give every reader the same ones.
    """
    bucketed = df.repartitionByRange(*order_by).withColumn(
        output_column, spark_partition_id()
    )
    return materialize(bucketed, "slices")


def with_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``weight`` within each group.

    A window over a whole group would sort it in one task. Instead, each range bucket is summed
    separately and offset by the subtotals of the preceding buckets. Group keys must not be null.
    """
    bucketed = with_range_buckets(df, [*group_by, *order_by], "_slice")
    bucket_key = [*group_by, "_slice"]
    group_window = Window.partitionBy(*group_by)
    bucket_offsets = (
        bucketed.groupBy(bucket_key)
        .agg(F.sum(weight).alias("_own"))
        .select(
            *bucket_key,
            (F.sum("_own").over(group_window.orderBy("_slice")) - col("_own")).alias(
                "_carried"
            ),
            F.sum("_own").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(bucket_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(bucket_offsets, bucket_key)
        .withColumn(
            "running_total", col("_carried") + F.sum(weight).over(running_window)
        )
        .drop("_slice", "_carried")
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers by ``order_by``, without a single-partition sort."""
    numbered = with_running_total(df, [], order_by, lit(1))
    row_number = col("running_total") + (start - 1)
    return numbered.withColumn(output_column, row_number).drop(
        "running_total", "group_total"
    )
