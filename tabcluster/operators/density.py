"""Grid binning for scatter plots of any size, and detection of connected dense regions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabcluster.functions.columns import column
from tabcluster.operators.components import find_component_roots
from tabcluster.operators.joins import join_lookup
from tabcluster.sources.scratch import checkpoint, snapshot

# The cell itself and four of its eight neighbours; edges are undirected, so symmetry covers the rest.
_NEIGHBOR_OFFSETS = (
    "array(struct(0, 0), struct(0, 1), struct(1, -1), struct(1, 0), struct(1, 1))"
)


def grid_counts(frame: DataFrame, x: str, y: str, cell_width: float) -> DataFrame:
    """Count the ``points`` in each non-empty square grid cell (``cell_x``, ``cell_y``)."""
    if cell_width <= 0:
        raise ValueError(f"the cell width must be positive, not {cell_width}")
    cell_keys = [
        F.floor(column(x) / cell_width).alias("cell_x"),
        F.floor(column(y) / cell_width).alias("cell_y"),
    ]
    return frame.groupBy(*cell_keys).agg(F.count("*").alias("points"))


def density_islands(grid: DataFrame, threshold_divisor: int = 2000) -> DataFrame:
    """Return the dense cells with their connected region (``island``) and its point count (``island_points``).

    A cell is dense if it holds at least ``1 / threshold_divisor`` of all points. Dense cells that share a side
    or corner belong to the same region. Regions are numbered from 1 in order of their lowest cell.
    At most ``threshold_divisor`` cells can be dense, which bounds the size of the unpartitioned windows.
    """
    grid = checkpoint(grid)
    total_points = grid.agg(F.sum("points")).scalar()
    dense_cells = grid.where(F.col("points") * threshold_divisor >= total_points)
    nodes = snapshot(
        dense_cells.selectExpr(
            "*", "bigint(row_number() OVER (ORDER BY cell_x, cell_y)) AS node"
        )
    )

    with_offsets = nodes.frame.selectExpr(
        "*", f"inline({_NEIGHBOR_OFFSETS}) AS (dx, dy)"
    )
    neighbor_cells = with_offsets.selectExpr(
        "node AS src", "cell_x + dx AS cell_x", "cell_y + dy AS cell_y"
    )
    edges = join_lookup(neighbor_cells, nodes, ["cell_x", "cell_y"]).selectExpr(
        "src", "node AS dst"
    )

    component_window = Window.partitionBy("leader")
    with_components = join_lookup(
        nodes.frame, find_component_roots(edges), ["node"]
    ).withColumns(
        {
            "first_node": F.min("node").over(component_window),
            "island_points": F.sum("points").over(component_window),
        }
    )
    return with_components.selectExpr(
        "cell_x",
        "cell_y",
        "points",
        "dense_rank() OVER (ORDER BY first_node) AS island",
        "island_points",
    )
