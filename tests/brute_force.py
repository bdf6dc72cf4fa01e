"""Brute-force reference implementations used to verify the distributed algorithms."""

import math
import statistics
from collections.abc import Iterable

import numpy as np


def distance_km(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    def to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6371
        * math.asin(
            min(1, math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
        )
    )


def components_of(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def sigma_clip(values: list[float], passes: int = 0) -> tuple[int, int, float, float]:
    """Return the count, passes, mean and standard deviation after iterative 3-sigma clipping."""
    mean = statistics.mean(values)
    stddev = statistics.stdev(values)
    inliers = [v for v in values if not stddev or abs(v - mean) / stddev < 3 - 1e-9]
    return (
        (len(inliers), passes, mean, stddev)
        if inliers == values
        else sigma_clip(inliers, passes + 1)
    )


def pareto_log_likelihood(excesses: np.ndarray, shape: float, scale: float) -> float:
    scaled_excesses = shape * excesses / scale
    if scaled_excesses.min() <= -1:
        return -math.inf
    return -math.log(scale) - (1 + 1 / shape) * np.log1p(scaled_excesses).mean()


def max_pareto_log_likelihood(excesses: np.ndarray) -> float:
    """Maximize the log-likelihood by grid search over shape, finding each scale by bisection."""
    shapes = np.linspace(-0.5, 1, 3000)
    low = np.maximum(-shapes * excesses.max(), 0)
    high = np.full(3000, 2 * excesses.max())
    for _ in range(50):
        scales = (low + high) / 2
        mean_ratio = (excesses / (scales[:, None] + shapes[:, None] * excesses)).mean(
            axis=1
        )
        scale_too_small = (1 + shapes) * mean_ratio > 1
        low = np.where(scale_too_small, scales, low)
        high = np.where(scale_too_small, high, scales)
    return max(
        pareto_log_likelihood(excesses, *params)
        for params in zip(shapes, scales, strict=True)
    )
