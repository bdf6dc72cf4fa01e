"""Find the connected components of a temporal graph.

Edges connect nodes in the same or consecutive time steps, and each step has a bounded number of
nodes, such as the cells of a grid. Components are found within short blocks of steps, contracted to
one node each, and then merged across progressively larger blocks. Each task processes the edges of
a bounded number of steps or block boundaries, and the number of passes is logarithmic in the time
span, regardless of path length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor

from skyledger.operators import kernels
from skyledger.session import materialize

# The number of steps per initial block, and of blocks merged at each subsequent level.
FAN_IN = 64


def connected_components(
    edges_df: DataFrame, num_steps: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, the smallest reachable node ID.

    ``edges_df`` has the node IDs ``source`` and ``target``, their ``source_step`` and
    ``target_step`` from 0 to ``num_steps - 1``, and the partition key ``lane``. Nodes with
    different ``lane`` values are never connected.
    """
    return _merge_blocks(edges_df, num_steps, fan_in, fan_in)


def _merge_blocks(
    edges_df: DataFrame, num_steps: int, block_steps: int, fan_in: int
) -> DataFrame:
    def block_id(step_col: str) -> Column:
        return floor(col(step_col) / block_steps)

    is_same_block = block_id("source_step") == block_id("target_step")
    components_df = (
        edges_df.filter(is_same_block)
        .select("lane", block_id("source_step").alias("block"), "source", "target")
        .groupBy("lane", "block")
        .applyInArrow(kernels.label_components, "node long, component long")
    )
    if block_steps >= num_steps:
        return components_df

    components_df = materialize(components_df, "components")
    cross_block_df = relabel(
        relabel(edges_df.filter(~is_same_block), "source", components_df),
        "target",
        components_df,
    )
    next_level_df = _merge_blocks(
        cross_block_df.distinct(), num_steps, block_steps * fan_in, fan_in
    )
    return components_df.join(
        next_level_df.toDF("component", "wider"), "component", "full"
    ).select(
        coalesce("node", "component").alias("node"),
        coalesce("wider", "component").alias("component"),
    )


def relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with component IDs. Unmatched nodes keep their own ID."""
    labelled_df = df.join(components_df.toDF(column, "_component"), column, "left")
    return labelled_df.withColumn(column, coalesce("_component", column)).drop(
        "_component"
    )
