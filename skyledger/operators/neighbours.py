"""Exact k-nearest-neighbour search on the globe, at a cost independent of point density.

A single fixed grid would compare all pairs in a dense region. Instead, each site (a distinct
coordinate) first derives an upper bound on its search radius from the adjacent points on a Z-order
curve. It then searches a grid whose cells are about that size, so dense regions use fine grids
and sparse regions use coarse ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    lag,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from skyledger.functions.geo import (
    cartesian_km,
    great_circle_km,
    is_valid_coordinate,
    z_order,
)
from skyledger.operators.ranking import top_n_per_group, with_range_buckets
from skyledger.operators.skew import salted_lookup
from skyledger.session import materialize

# Round distances to the millimetre so that floating-point error never breaks a tie.
DISTANCE_DECIMALS = 6

_SITE_COLUMNS = ["latitude", "longitude"]
_CELL_COLUMNS = ["cell_x", "cell_y", "cell_z"]


def find_nearest_neighbours(
    points: DataFrame, id_column: str, k: int, max_km: float
) -> DataFrame:
    """Return each point's ``neighbours``: the ids of up to ``k`` other points within ``max_km``.

    Neighbours are sorted by distance, with ties broken by the smaller id. Points with invalid
    coordinates are excluded both as query points and as candidates.
    """
    # Normalize the longitude at the poles so that each pole is a single site.
    longitude = (
        when(F.abs("latitude") == 90, 0.0)
        .otherwise(col("longitude"))
        .alias("longitude")
    )
    valid_points = points.filter(is_valid_coordinate(*_SITE_COLUMNS)).select(
        id_column, "latitude", longitude
    )
    # Points at the same site share one search. Fetch one extra result for the query point itself.
    limit = k + 1
    candidates = top_n_per_group(
        valid_points.toDF("candidate", *_SITE_COLUMNS),
        _SITE_COLUMNS,
        ["candidate"],
        limit,
        "no",
    )
    candidates = with_range_buckets(
        candidates.withColumn("curve", z_order(*_SITE_COLUMNS)),
        ["curve", *_SITE_COLUMNS],
        "slice",
    )
    sites = materialize(_compute_search_radii(candidates, k, max_km), "sites")
    nearby = _join_within_radius(sites, candidates).filter(col("distance") <= max_km)
    nearest = (
        top_n_per_group(nearby, _SITE_COLUMNS, ["distance", "candidate"], limit, "rank")
        .groupBy(_SITE_COLUMNS)
        .agg(
            sort_array(collect_list(struct("rank", "candidate")))["candidate"].alias(
                "ids"
            )
        )
    )
    matched = salted_lookup(
        valid_points,
        id_column,
        _SITE_COLUMNS,
        lambda keys_df: keys_df.join(nearest, _SITE_COLUMNS),
    )
    neighbour_ids = array_remove("ids", col(id_column))
    return matched.select(id_column, F.slice(neighbour_ids, 1, k).alias("neighbours"))


def _compute_search_radii(candidates: DataFrame, k: int, max_km: float) -> DataFrame:
    """Return each site with a ``radius`` covering its neighbours and a grid size, ``cell_km``."""
    curve_window = Window.partitionBy("slice").orderBy(
        "curve", *_SITE_COLUMNS, "candidate"
    )
    site = struct(*_SITE_COLUMNS)
    adjacent_sites = [
        lag(site, offset).over(curve_window) for offset in range(-k, k + 1) if offset
    ]
    distances = transform(
        array_compact("beside"),
        lambda other: great_circle_km(
            *_SITE_COLUMNS, other["latitude"], other["longitude"]
        ),
    )
    radius_bound = least(get(sort_array(distances), k - 1), lit(max_km))
    return (
        candidates.withColumn("beside", array(*adjacent_sites))
        .filter(col("no") == 1)
        .select(
            *_SITE_COLUMNS, (radius_bound + 2 * 10**-DISTANCE_DECIMALS).alias("radius")
        )
        .withColumn("cell_km", F.pow(2, ceil(log2(2 * col("radius")))))
    )


def _join_within_radius(sites: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each site to every candidate within its radius, probing at most eight grid cells."""

    def to_cell_index(position: Column) -> Column:
        return floor(position / col("cell_km"))

    axes = dict(zip(_CELL_COLUMNS, cartesian_km(*_SITE_COLUMNS), strict=True))
    probes = sites
    for name, axis in axes.items():
        cell_range = sequence(
            to_cell_index(axis - col("radius")), to_cell_index(axis + col("radius"))
        )
        probes = probes.withColumn(name, explode(cell_range))
    # Cell sizes are powers of two between a millimetre and the Earth's size, so there are few.
    cell_sizes = sites.select(collect_set("cell_km")).scalar()
    indexed_candidates = candidates.withColumn("cell_km", explode(cell_sizes)).select(
        "candidate",
        struct(*_SITE_COLUMNS).alias("at"),
        "cell_km",
        *(to_cell_index(axis).alias(name) for name, axis in axes.items()),
    )
    distance = F.round(
        great_circle_km(*_SITE_COLUMNS, "at.latitude", "at.longitude"),
        DISTANCE_DECIMALS,
    )
    return (
        probes.join(indexed_candidates, ["cell_km", *_CELL_COLUMNS])
        .select(*_SITE_COLUMNS, "radius", "candidate", distance.alias("distance"))
        .filter(col("distance") <= col("radius"))
    )
