"""Compute the trailing count, mean and standard deviation of values at the same hour of day."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from skyledger import schemas
from skyledger.operators.kernels import (
    pack_rows,
    compute_trailing_statistics,
    unpack_rows,
)

# Process each series in chunks of this many days, so group size is bounded for any series length.
CHUNK_DAYS = 360

_STATISTIC_TYPES = {
    "count": schemas.LONG,
    "mean": schemas.DOUBLE,
    "std": schemas.DOUBLE,
}


def with_baselines(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    days: int,
    chunk_days: int = CHUNK_DAYS,
    packed: bool = False,
) -> DataFrame:
    """Add baseline ``_count``, ``_mean`` and sample ``_std`` columns for each value column.

    A row's baseline consists of the non-null values with the same keys and hour of day, from
    ``days`` days before its wall-clock ``time_col`` (inclusive) up to that time (exclusive). Gaps
    reduce the sample size, and identical values have a standard deviation of exactly 0. ``df``
    must have at most one row per key and hour.

    A range window gives the same result, but Spark recomputes the sliding frame for every row,
    which takes more than twice as long as processing each chunk in NumPy. All columns are
    serialized to Python, so select only the required ones first.

    ``packed`` returns the same rows, but each task packs its part of a series into arrays before
    the shuffle. This greatly reduces shuffle size when tasks hold whole days, such as when the
    input is partitioned by day.
    """
    own_chunk, last_chunk = (
        f"floor((unix_date(date({time_col})) + {n}) / {chunk_days})" for n in (0, days)
    )
    # Replicate rows near the end of a chunk into the next chunk, whose baselines also need them.
    exploded_df = df.selectExpr(
        "*", f"explode(sequence({own_chunk}, {last_chunk})) AS _stretch"
    )
    stat_fields = {
        f"{name}_{suffix}": dtype
        for name in value_cols
        for suffix, dtype in _STATISTIC_TYPES.items()
    }
    output_schema = schemas.schema(df.schema, **stat_fields)
    arrow_schema = to_arrow_schema(output_schema)
    input_cols = df.columns
    pack_keys = [*keys, "_stretch", "_own"]

    def compute_chunk_baselines(chunk: pa.Table) -> pa.Table:
        if packed:
            chunk = unpack_rows(chunk, pack_keys)
        stats = compute_trailing_statistics(
            chunk[time_col], [chunk[name] for name in value_cols], days
        )
        result = pa.table(
            [*chunk.select(input_cols).columns, *stats], schema=arrow_schema
        )
        return result.filter(chunk["_own"])

    chunked_df = exploded_df.selectExpr("*", f"_stretch = {own_chunk} AS _own")
    shuffle_input_df = _pack(chunked_df, pack_keys) if packed else chunked_df
    return shuffle_input_df.groupBy(*keys, "_stretch").applyInArrow(
        compute_chunk_baselines, output_schema
    )


def _pack(df: DataFrame, keys: list[str]) -> DataFrame:
    """Pack rows with the same ``keys`` into arrays within each partition, without a shuffle."""
    array_fields = {
        field.name: ArrayType(field.dataType) for field in df.drop(*keys).schema
    }
    packed_schema = schemas.schema(df.select(keys).schema, **array_fields)
    sorted_df = df.sortWithinPartitions(*keys)
    return sorted_df.mapInArrow(lambda batches: pack_rows(batches, keys), packed_schema)
