"""Window operations on regular time series.

Each series must have at most one row per time step. This bounds its length (8,784 rows a year for
hourly data), regardless of how many duplicates the source delivered.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lag, when


def with_run_ids(
    df: DataFrame, keys: Sequence[str], step: Column, output_column: str
) -> DataFrame:
    """Add an id, unique within ``keys``, for each run of consecutive steps (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(step))
    return df.withColumn(output_column, step - row_number)


def find_gaps(intervals: DataFrame, keys: Sequence[str], start: int) -> DataFrame:
    """Return the gaps before and between each key's disjoint intervals, beginning at ``start``.

    Both intervals and gaps have inclusive ``first_step`` and ``last_step`` bounds.
    """
    window = Window.partitionBy(*keys).orderBy("first_step")
    return intervals.select(
        *keys,
        (lag("last_step", 1, start - 1).over(window) + 1).alias("first_step"),
        (col("first_step") - 1).alias("last_step"),
    ).filter(col("first_step") <= col("last_step"))


def interpolate_linear(
    value_column: str, keys: Sequence[str], step_column: str, max_gap: int
) -> Column:
    """Linearly interpolate nulls in gaps of up to ``max_gap`` steps; return null for other rows."""
    window = Window.partitionBy(*keys).orderBy(step_column)
    prev_value, next_value, prev_step, next_step = (
        expr(f"{window_func}({expression}) IGNORE NULLS").over(window)
        for expression in (
            f"`{value_column}`",
            f"if(`{value_column}` IS NULL, NULL, `{step_column}`)",
        )
        for window_func in ("lag", "lead")
    )
    step_distance = next_step - prev_step
    interpolated = (
        prev_value
        + (next_value - prev_value) * (col(step_column) - prev_step) / step_distance
    )
    return when(isnull(value_column) & (step_distance <= max_gap + 1), interpolated)
