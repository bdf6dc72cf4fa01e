"""Spatial analysis of anomaly flags, to distinguish regional weather from local sensor faults."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    floor,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    signum,
    struct,
    when,
)

from skyledger.functions.clock import epoch_hours
from skyledger.functions.geo import is_valid_coordinate
from skyledger.functions.labels import direction
from skyledger.measures import SCORED_VARIABLES
from skyledger.models.anomalies import is_flagged
from skyledger.operators.components import connected_components, relabel
from skyledger.operators.neighbours import find_nearest_neighbours
from skyledger.operators.skew import bloom_prefilter, salted_lookup
from skyledger.schemas import FLAG_KEY, HOUR_KEY
from skyledger.session import materialize

NEIGHBOUR_COUNT = 3
NEIGHBOUR_RADIUS_KM = 300

CELL_DEGREES = 2
_GRID_COLUMNS = 360 // CELL_DEGREES
# Includes one empty padding row below the south pole and one above the north pole.
_GRID_ROWS = 180 // CELL_DEGREES + 3
_VARIABLE_DIRECTION_COUNT = 2 * len(SCORED_VARIABLES)


def _variable_index() -> Column:
    return (array_position(lit(list(SCORED_VARIABLES)), col("variable")) - 1).cast(
        "int"
    )


def confirm_by_neighbours(
    scored_df: DataFrame,
    locations_df: DataFrame,
    neighbour_count: int = NEIGHBOUR_COUNT,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """For each flag, count the nearest cities that reported in that hour and those that agreed.

    A flag is ``confirmed`` if a neighbour was flagged in the same direction, ``isolated`` if
    neighbours reported but none agreed, and ``unchecked`` if none reported.
    """

    def anomaly_sign(name: str) -> Column:
        """Return 1 or -1 for a flagged value, 0 for a normal value and null for a missing one."""
        sign = when(is_flagged(name), signum(f"{name}_z")).when(isnotnull(name), 0)
        return sign.cast("byte").alias(name)

    signs_df = materialize(
        scored_df.select(*HOUR_KEY, *map(anomaly_sign, SCORED_VARIABLES)), "signals"
    )
    flags_df = signs_df.unpivot(
        HOUR_KEY, list(SCORED_VARIABLES), "variable", "sign"
    ).filter("sign != 0")
    neighbours_df = find_nearest_neighbours(
        locations_df, "location_id", neighbour_count, radius_km
    )
    neighbour_sign = get(array(*SCORED_VARIABLES), _variable_index())
    verdict = (
        when(col("agreeing") > 0, "confirmed")
        .when(col("reporting") > 0, "isolated")
        .otherwise("unchecked")
    )
    join_keys = ["neighbour", "hour_ts_utc"]
    probe_df = flags_df.join(neighbours_df, "location_id", "left")
    probe_df = probe_df.withColumn("neighbour", explode_outer("neighbours")).drop(
        "neighbours"
    )
    probe_df = materialize(probe_df, "neighbours")
    lookup_df = bloom_prefilter(
        signs_df.withColumnRenamed("location_id", "neighbour"),
        probe_df.select(join_keys),
    )
    # Salt the lookup: co-located cities share the same neighbours, which skews the join keys.
    return (
        salted_lookup(
            probe_df,
            "location_id",
            join_keys,
            lambda df: df.join(lookup_df, join_keys, "left"),
        )
        .groupBy(FLAG_KEY)
        .agg(
            count("neighbour").cast("int").alias("neighbours"),
            count(neighbour_sign).cast("int").alias("reporting"),
            count_if(neighbour_sign == col("sign")).cast("int").alias("agreeing"),
        )
        .withColumn("verdict", verdict)
    )


def _encode_node_id(
    hour_offset: int = 0, row_offset: int = 0, column_offset: int = 0
) -> Column:
    """Encode hour, variable/direction (``lane``) and grid cell as a node ID, applying any offsets."""
    layer_index = (col("step") + hour_offset) * _VARIABLE_DIRECTION_COUNT + col("lane")
    grid_column = pmod(col("column") + column_offset, lit(_GRID_COLUMNS))
    return (
        layer_index * _GRID_ROWS + col("row") + row_offset
    ) * _GRID_COLUMNS + grid_column


def _build_cell_edges(cells_df: DataFrame, first_step: int) -> DataFrame:
    """Build edges between adjacent flagged cell-hours, using forward offsets to avoid duplicates."""
    forward_offsets = [
        offset
        for offset in product((0, 1), (-1, 0, 1), (-1, 0, 1))
        if offset > (0, 0, 0)
    ]
    relative_step = col("step") - first_step
    adjacent_nodes = [
        struct(
            _encode_node_id(*offset).alias("target"),
            (relative_step + offset[0]).alias("target_step"),
        )
        for offset in forward_offsets
    ]
    return cells_df.select(
        "lane",
        col("node").alias("source"),
        relative_step.alias("source_step"),
        inline(array(*adjacent_nodes)),
    ).join(cells_df.select(col("node").alias("target")), "target", "left_semi")


def find_regional_events(flags_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Cluster flags into events: the connected components of adjacent grid cells and hours.

    Only flags with the same variable and direction are connected. Flags are first deduplicated to
    cell-hours, so a dense cell is one node with at most 26 edges and no flag self-join is needed.
    """
    location_cells_df = locations_df.filter(
        is_valid_coordinate("latitude", "longitude")
    ).select(
        "location_id",
        (floor(col("latitude") / CELL_DEGREES) + _GRID_ROWS // 2).alias("row"),
        pmod(floor(col("longitude") / CELL_DEGREES), lit(_GRID_COLUMNS)).alias(
            "column"
        ),
    )
    variable_direction_index = 2 * _variable_index() + (col("z_score") > 0).cast("int")
    gridded_flags_df = materialize(
        flags_df.select(*FLAG_KEY, "z_score")
        .join(location_cells_df, "location_id")
        .withColumns(
            {"lane": variable_direction_index, "step": epoch_hours("hour_ts_utc")}
        )
        .withColumn("node", _encode_node_id()),
        "flags",
    )

    first_step, last_step = (
        gridded_flags_df.select(F.min("step"), F.max("step")).fillna(0).first()
    )
    cells_df = gridded_flags_df.select(
        "node", "lane", "step", "row", "column"
    ).distinct()
    components_df = connected_components(
        _build_cell_edges(cells_df, first_step), last_step - first_step + 1
    )
    earliest_flag = F.min(struct("hour_ts_utc", "location_id"))
    return (
        relabel(gridded_flags_df, "node", components_df)
        .groupBy("node", "variable")
        .agg(
            earliest_flag["hour_ts_utc"].alias("first_hour"),
            earliest_flag["location_id"].alias("first_location_id"),
            direction(F.max("z_score")).alias("direction"),
            F.max("hour_ts_utc").alias("last_hour"),
            count("*").alias("flags"),
            count_distinct("location_id").alias("locations"),
            F.max(F.abs("z_score")).alias("peak_abs_z"),
        )
        .drop("node")
    )
