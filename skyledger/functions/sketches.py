"""Approximate distinct counts using fixed-size, mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, least, xxhash64

# 2^15 buckets give a standard error of 0.6 percent in at most 32 KB.
SKETCH_LOG2_BUCKETS = 15


def distinct_sketch(*columns: str) -> Column:
    """Aggregate the distinct value combinations of the given columns into an HLL sketch."""
    return hll_sketch_agg(xxhash64(*columns), SKETCH_LOG2_BUCKETS)


def estimate_distinct_count(sketch: Column, upper_bound: Column) -> Column:
    """Estimate a sketch's distinct count, capped at an upper bound from the exact row count."""
    return least(hll_sketch_estimate(sketch), upper_bound)
