import math
import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, length, stddev_samp, to_date

from skyledger.functions.clock import SECONDS_PER_DAY, epoch_seconds
from skyledger.operators import checks
from skyledger.operators.baselines import with_baselines
from skyledger.operators.components import connected_components
from skyledger.operators.neighbours import find_nearest_neighbours
from skyledger.operators.ranking import with_running_total
from skyledger.operators.skew import (
    broadcast_if_small,
    bloom_prefilter,
    salted_lookup,
    split_by_bloom_filter,
)
from skyledger.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP_NTZ, schema
from skyledger.session import create_local_df
from tests.brute_force import components_of, distance_km
from tests.builders import at, collect_sorted
from tests.compare import differences


@pytest.fixture(scope="module")
def ragged_series(spark):
    """Time series with gaps, nulls, constant runs, a large offset and one extreme outlier."""
    rng = random.Random(2)
    value_generators = {
        "noisy": lambda day_index: rng.gauss(10, 3),
        "patchy": lambda day_index: rng.choice([None, None, rng.random()]),
        "stuck": lambda day_index: 0.1 if day_index > 20 else rng.random(),
        "offset": lambda day_index: 1e6 + rng.choice([0.0, 0.5]),
        "wild": lambda day_index: 1e30 if day_index == 5 else rng.random(),
        "empty": lambda day_index: None,
    }
    rows = [
        (name, at(day_index, hour), generate(day_index))
        for name, generate in value_generators.items()
        for day_index in range(100)
        for hour in (0, 23)
        if day_index == 5 or rng.random() < 0.8
    ]
    rng.shuffle(rows)
    return create_local_df(
        spark, rows, schema(name=STRING, time=TIMESTAMP_NTZ, value=DOUBLE)
    )


@pytest.mark.parametrize("stretch_days", [7, 45, 360])
def test_baselines_match_range_window(ragged_series, stretch_days):
    window = (
        Window.partitionBy("name", F.hour("time"))
        .orderBy(epoch_seconds("time"))
        .rangeBetween(-30 * SECONDS_PER_DAY, -1)
    )
    aggregates = {"value_count": count, "value_mean": avg, "value_std": stddev_samp}
    expected_df = ragged_series.withColumns(
        {name: agg("value").over(window) for name, agg in aggregates.items()}
    )
    actual_df = with_baselines(
        ragged_series, ["name"], "time", ["value"], 30, stretch_days
    )
    assert differences(actual_df.toArrow(), expected_df.toArrow()) == []
    assert (
        actual_df.filter("value_std = 0").count()
        == expected_df.filter("value_std = 0").count()
        > 0
    )


@pytest.mark.parametrize("stretch_days", [7, 360])
def test_packed_and_unpacked_baselines_match(ragged_series, settings, stretch_days):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    args = ragged_series, ["name"], "time", ["value"], 30, stretch_days
    assert collect_sorted(with_baselines(*args, packed=True)) == collect_sorted(
        with_baselines(*args)
    )


def test_baselines_are_identical_without_rows_outside_window(ragged_series):
    def collect_baselines_from_day_70(df):
        baselines_df = with_baselines(df, ["name"], "time", ["value"], 30)
        return collect_sorted(baselines_df.filter(to_date("time") >= at(70).date()))

    recent_df = ragged_series.filter(to_date("time") >= at(40).date())
    assert collect_baselines_from_day_70(recent_df) == collect_baselines_from_day_70(
        ragged_series
    )


def test_running_totals_accumulate_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    groups = {"hot": [i % 7 for i in range(500)], "rare": [3, 4]}
    rows = [
        (name, i, weight) for name in groups for i, weight in enumerate(groups[name])
    ]
    df = create_local_df(spark, rows[::-1], schema(name=STRING, no=INT, weight=INT))
    totals_df = with_running_total(df, ["name"], ["no"], col("weight"))
    assert collect_sorted(totals_df, "name", "no", "running_total", "group_total") == [
        (name, i, total, sum(weights))
        for name, weights in groups.items()
        for i, total in enumerate(accumulate(weights))
    ]


def test_salted_lookup_requests_hot_key_once_per_salt(spark):
    keys = ["hot"] * 500 + ["rare", None]
    df = create_local_df(spark, enumerate(keys), schema(no=INT, key=STRING))
    requested_keys = []

    def lookup(keys_df):
        requested_keys.extend(collect_sorted(keys_df, "key"))
        return keys_df.withColumn("size", length("key"))

    actual_df = salted_lookup(df, "no", ["key"], lookup)
    assert collect_sorted(actual_df) == [
        (i, key, key and len(key)) for i, key in enumerate(keys)
    ]
    assert requested_keys == [(None,), *[("hot",)] * 8, ("rare",)]


def test_broadcasts_only_within_row_limit(spark):
    keys_df = spark.range(5)
    assert broadcast_if_small(keys_df, limit=4) is keys_df
    assert collect_sorted(broadcast_if_small(keys_df, limit=5)) == collect_sorted(
        keys_df
    )


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark):
    keys_df = spark.range(0, 10_000, 20)
    df = spark.range(10_000)
    assert keys_df.subtract(bloom_prefilter(df, keys_df, words=4)).isEmpty()
    assert collect_sorted(bloom_prefilter(df, keys_df)) == collect_sorted(keys_df)
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, words=16)
    assert (
        collect_sorted(candidates_df.union(unmatched_df)) == collect_sorted(df)
        and unmatched_df.count() > 5000
    )


def test_each_check_type_counts_violations(spark):
    records = [
        ("a", 0),
        ("a", 10),
        ("a", 11),
        ("b", None),
        ("b", -1),
        (None, 5),
        ("c", 5),
    ]
    df = create_local_df(spark, records, schema(key=STRING, value=INT))
    parent_df = create_local_df(spark, [("b",), ("c",)], schema(name=STRING))
    suite = [
        checks.unique(["key"]),
        checks.not_null("key"),
        checks.in_range("value", 0, 10),
        checks.accepted("key", ["a", "b"]),
        checks.holds("value", col("value") < 100),
        checks.exists_in(["key"], parent_df),
    ]
    assert collect_sorted(checks.run_checks(df, suite)) == [
        ("accepted:key", 7, 1, False),
        ("expression:value", 7, 0, True),
        ("not_null:key", 7, 1, False),
        ("range:value", 7, 2, False),
        ("relationship:key", 7, 3, False),
        ("unique", 7, 2, False),
    ]
    assert set(collect_sorted(checks.run_checks(df.limit(0), suite), "passed")) == {
        (True,)
    }


def test_nearest_neighbours_match_brute_force(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    sites = [(rng.gauss(50, 1e-4), rng.gauss(10, 1e-4)) for _ in range(80)]
    sites += [(rng.uniform(40, 60), rng.uniform(0, 20)) for _ in range(120)]
    sites += [
        (rng.uniform(-2, 2), sign * rng.uniform(178, 180)) for sign in (-1, 1) * 10
    ]
    sites += [(rng.uniform(88, 90), rng.uniform(-180, 180)) for _ in range(20)]
    sites += [(45.0, 5.0)] * 30 + [(-60.0, 0.0), (-90.0, 0.0), (-90.0, 77.0)]
    points = {f"p{i:03}": site for i, site in enumerate(sites)}
    invalid_points = [("x", math.nan, 0.0), ("y", 91.0, 10.0), ("z", 50.0, 370.0)]
    rows = [(name, *site) for name, site in points.items()] + invalid_points

    def find_neighbours_brute_force(name):
        origin = points[name]
        distances = (
            (round(distance_km(origin, site), 6), other)
            for other, site in points.items()
        )
        return [
            other for km, other in sorted(distances) if km <= 300 and other != name
        ][:3]

    df = create_local_df(
        spark, rows, schema(name=STRING, latitude=DOUBLE, longitude=DOUBLE)
    )
    actual = dict(find_nearest_neighbours(df, "name", 3, 300).collect())
    assert actual == {name: find_neighbours_brute_force(name) for name in points}


@pytest.mark.parametrize("fan_in", [4, 64])
def test_connected_components_match_brute_force(spark, fan_in):
    rng = np.random.default_rng(4)
    num_steps = 50
    width = 10
    chain = [(step * width, (step + 1) * width) for step in range(num_steps - 1)]
    sources = rng.integers(0, (num_steps - 1) * width, 300)
    targets = (sources // width + rng.integers(0, 2, 300)) * width + rng.integers(
        0, width, 300
    )
    edges = chain + list(zip(sources.tolist(), targets.tolist(), strict=True))
    edge_schema = schema(
        lane=INT, source=LONG, target=LONG, source_step=LONG, target_step=LONG
    )
    edges_df = create_local_df(
        spark, [(0, a, b, a // width, b // width) for a, b in edges], edge_schema
    )
    nodes = {node for edge in edges for node in edge}
    expected = [
        (node, min(component))
        for component in components_of(nodes, edges)
        for node in component
    ]
    assert collect_sorted(connected_components(edges_df, num_steps, fan_in)) == sorted(
        expected
    )
