"""Vectorized NumPy kernels that run on Arrow data partitioned and grouped by Spark."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Counts, means and sums of squared deviations (M2).
MomentArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


def pack_rows(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Group each batch by ``keys``, yielding the keys followed by each other column as a list."""
    for batch in batches:
        value_cols = [name for name in batch.schema.names if name not in keys]
        groups = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
        packed = groups.aggregate([(name, "list") for name in value_cols])
        yield from packed.rename_columns([*keys, *value_cols]).to_batches()


def unpack_rows(packed: pa.Table, keys: list[str]) -> pa.Table:
    """Explode the list columns produced by ``pack_rows`` back into the original rows."""
    lists = {
        name: packed[name].combine_chunks()
        for name in packed.column_names
        if name not in keys
    }
    parent_idx = next(iter(lists.values())).value_parent_indices()
    key_arrays = {key: packed[key].take(parent_idx) for key in keys}
    return pa.table(
        key_arrays | {name: values.flatten() for name, values in lists.items()}
    )


def compute_trailing_statistics(
    timestamps: pa.ChunkedArray, columns: list[pa.ChunkedArray], days: int
) -> list[pa.Array]:
    """Compute each column's trailing count, mean and standard deviation at the same hour of day.

    Time is split into blocks of the window length, so every window is a suffix of one block plus a
    prefix of the next. Both use cumulative statistics, so the cost per row is independent of the
    window length. Values are never subtracted from a running total, so an outlier cannot degrade
    the precision of windows that do not contain it.
    """
    window_seconds = days * 86400
    seconds = timestamps.to_numpy().astype("datetime64[s]").astype(np.int64)
    # Give each hour of day a large offset so that windows for different hours never overlap.
    sort_key = seconds + (seconds // 3600 % 24) * 2**40
    order = np.argsort(sort_key)
    # Find the sorted position of each row and of the oldest row in its window.
    sort_key = sort_key[order]
    rank = np.argsort(order)
    window_start = np.searchsorted(sort_key, sort_key - window_seconds)[rank]

    # Each block is one column of the grid, padded with an empty slot at both ends.
    _, starts, block = np.unique(
        sort_key // window_seconds, return_index=True, return_inverse=True
    )
    slot = np.arange(len(sort_key)) - starts[block] + 1
    grid = np.full((len(columns), slot.max() + 2, len(starts)), np.nan)
    grid[:, slot[rank], block[rank]] = [column.to_numpy() for column in columns]
    reverse_slot = np.where(
        block[window_start] == block[rank], 0, slot.max() + 1 - slot[window_start]
    )

    with np.errstate(all="ignore"):
        prefix = _running_moments(grid, slot[rank] - 1, block[rank])
        suffix = _running_moments(grid[:, ::-1], reverse_slot, block[window_start])
        count, mean, m2 = _merge_moments(prefix, suffix)
        std = np.sqrt(m2 / (count - 1))
    return [
        array
        for n, col_mean, col_std in zip(count.astype(np.int64), mean, std, strict=True)
        for array in (
            pa.array(n),
            pa.array(col_mean, mask=n < 1),
            pa.array(col_std, mask=n < 2),
        )
    ]


def _merge_moments(a: MomentArrays, b: MomentArrays) -> MomentArrays:
    """Merge the moments of two samples (Chan, Golub and LeVeque). Either sample may be empty."""
    (count_a, mean_a, m2_a), (count_b, mean_b, m2_b) = a, b
    count = count_a + count_b
    delta = np.where(count_a * count_b > 0, mean_b - mean_a, 0)
    mean_shift = delta * count_b / count
    m2_between = delta * mean_shift * count_a
    return (
        count,
        np.where(count_a > 0, mean_a + mean_shift, mean_b),
        m2_a + m2_b + m2_between,
    )


def _running_moments(
    grid: np.ndarray, slots: np.ndarray, blocks: np.ndarray
) -> MomentArrays:
    """Return the cumulative moments of each given block, up to and including the given slot.

    Values are shifted by the block's first value, which avoids catastrophic cancellation and gives
    identical values a standard deviation of exactly 0.
    """
    is_present = ~np.isnan(grid)
    origin = np.take_along_axis(grid, is_present.argmax(axis=1, keepdims=True), axis=1)
    offsets = np.where(is_present, grid - origin, 0)
    flat_idx = slots * grid.shape[2] + blocks
    count, total, sum_squares = (
        terms.cumsum(axis=1, dtype=float).reshape(len(grid), -1).take(flat_idx, axis=1)
        for terms in (is_present, offsets, offsets * offsets)
    )
    mean_offset = total / np.maximum(count, 1)
    return (
        count,
        origin[:, 0].take(blocks, axis=1) + mean_offset,
        sum_squares - total * mean_offset,
    )


def label_components(links: pa.Table) -> pa.Table:
    """Label each node in a ``source``-``target`` edge list with the smallest reachable node ID."""
    endpoints = np.concatenate([links["source"].to_numpy(), links["target"].to_numpy()])
    nodes, node_idx = np.unique(endpoints, return_inverse=True)
    source, target = np.split(node_idx, 2)
    parent = np.arange(len(nodes))
    while (source != target).any():
        np.minimum.at(parent, np.maximum(source, target), np.minimum(source, target))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        source, target = parent[source], parent[target]
    return pa.table({"node": nodes, "component": nodes[parent]})


def _flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten non-empty lists into values, each value's list index and each list's start offset."""
    sizes = lists.value_lengths().to_numpy()
    parent_idx = np.repeat(np.arange(len(lists)), sizes)
    return lists.flatten().to_numpy(), parent_idx, np.cumsum(sizes) - sizes


def remove_outliers(samples: pa.Array, z_threshold: float) -> pa.Array:
    """Sigma-clip each sample and return its final statistics.

    Values at least ``z_threshold`` standard deviations from the mean are removed until none remain.
    """
    values, sample_idx, _ = _flatten(samples)
    iterations = np.zeros(len(samples), np.int32)
    while True:
        count = np.bincount(sample_idx, minlength=len(samples))
        starts = np.cumsum(count) - count
        # Shift by the first value so that a constant sample has a standard deviation of exactly 0.
        offset = values - values[starts][sample_idx]
        mean_offset = np.add.reduceat(offset, starts) / count
        distance = np.abs(offset - mean_offset[sample_idx])
        std = np.sqrt(np.add.reduceat(distance**2, starts) / (count - 1))
        is_outlier = (std[sample_idx] > 0) & (distance >= z_threshold * std[sample_idx])
        if not is_outlier.any():
            fields = [count, iterations, values[starts] + mean_offset, std]
            return pa.StructArray.from_arrays(
                fields, ["count", "rounds", "mean", "deviation"]
            )
        iterations[np.unique(sample_idx[is_outlier])] += 1
        values = values[~is_outlier]
        sample_idx = sample_idx[~is_outlier]


def fit_weibull(samples: pa.Array, frequencies: pa.Array) -> pa.Array:
    """Fit the maximum-likelihood Weibull ``shape`` and ``scale`` to each sample of positive values.

    The log-likelihood's derivative decreases monotonically with the shape, so bisection is
    guaranteed to find its root.
    """
    values, sample_idx, starts = _flatten(samples)
    weights = frequencies.flatten().to_numpy()
    weights = weights / np.add.reduceat(weights, starts)[sample_idx]
    # Normalize by each sample's maximum so that exponentiation cannot overflow.
    sample_max = np.maximum.reduceat(values, starts)
    logs = np.log(values / sample_max[sample_idx])
    mean_log = np.add.reduceat(weights * logs, starts)

    low = np.full(len(samples), 1e-4)
    high = np.full(len(samples), 1e20)
    for _ in range(60):
        shape = np.sqrt(low * high)
        powers = weights * np.exp(shape[sample_idx] * logs)
        moment = np.add.reduceat(powers, starts)
        is_increasing = (
            1 / shape + mean_log > np.add.reduceat(powers * logs, starts) / moment
        )
        low = np.where(is_increasing, shape, low)
        high = np.where(is_increasing, high, shape)
    return pa.StructArray.from_arrays(
        [shape, sample_max * moment ** (1 / shape)], ["shape", "scale"]
    )
