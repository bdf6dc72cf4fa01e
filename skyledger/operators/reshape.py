"""Helpers for generating and reshaping rows."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    date_add,
    explode,
    inline,
    isnull,
    lit,
    named_struct,
    sequence,
    when,
)


def dates_between(start: Column, end: Column) -> Column:
    """Return the array of dates from ``start`` to ``end`` inclusive, or null for an empty range."""
    return when(start <= end, sequence(start, end))


def date_spine(
    spark: SparkSession, start: date, end: date, output_column: str
) -> DataFrame:
    """Return one row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    offsets = spark.range(0, max((end - start).days, 0), numPartitions=1)
    return offsets.select(
        date_add(lit(start), col("id").cast("int")).alias(output_column)
    )


def stack(label_column: str, groups: Mapping[str, Mapping[str, Column]]) -> Column:
    """Generate one row per group, with its name in ``label_column`` followed by its columns.

    This works like ``DataFrame.unpivot``, but supports multiple value columns.
    """

    def build_struct(group: str) -> Column:
        fields = {label_column: lit(group), **groups[group]}
        return named_struct(
            *(arg for name in fields for arg in (lit(name), fields[name]))
        )

    return inline(array(*map(build_struct, groups)))


def names_matching(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def null_counts(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the array of per-column null counts."""
    return array(*(count_if(isnull(name)) for name in columns))


def with_computed_once(
    df: DataFrame, output_column: str, expression: Column
) -> DataFrame:
    """Add a column for an expensive, reused expression, such as parsed text, evaluating it once.

    With ``withColumn``, predicate pushdown inlines the expression into every filter pushed past
    the projection. A filter can't be pushed past the generator that produces its column.
    """
    return df.select("*", explode(array(expression)).alias(output_column))
