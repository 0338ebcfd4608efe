"""Single-linkage clustering of geographic points, without comparing all pairs of points in a neighbourhood.

Points are indexed in a 3D grid, which avoids special cases at the poles and the date line. Cells are small enough
that all points in a cell are neighbours, so the graph is built on cells, and one close pair of points is enough
to connect two cells. Bounding boxes resolve most cell pairs. Sparse cells are compared point by point, and dense
cells are subdivided until they are resolved or sparse, so the result is exact at any density.
"""

import math
from collections.abc import Iterable
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmill.operators.components import connected_components
from ballotmill.sources.workspace import checkpoint

EARTH_RADIUS_KM = 6371.0

# Two cells are compared point by point if that takes at most this many comparisons, and subdivided otherwise.
DIRECT_COMPARISONS = 1024

# Distances are measured in cell side lengths. The search radius is slightly larger than a cell's diagonal, sqrt(3).
_SEARCH_RADIUS_FACTOR = 1.75
_AXES = "xyz"


def with_chain(points: DataFrame, group_col: str, max_distance_km: float) -> DataFrame:
    """Add a cluster ID, `chain`, shared by (lat, lon) points connected through hops of at most `max_distance_km`.

    Only rows with the same value in `group_col` can be neighbours. Uses great-circle distance.
    """
    indexed = checkpoint(
        points.withColumns(_grid_position(max_distance_km)).withColumn(
            "cell", _grid_cell(group_col, 0)
        )
    )
    edges = _connected_cell_pairs(
        indexed.select(group_col, *_AXES).distinct(), group_col
    )
    components = connected_components(
        edges.select(F.to_json("a").alias("a"), F.to_json("b").alias("b"))
    )
    clustered = indexed.withColumn("node", F.to_json("cell")).join(
        components, "node", "left"
    )
    return clustered.select(
        *points.columns, F.coalesce("component", "node").alias("chain")
    )


def _grid_position(max_distance_km: float) -> dict[str, Column]:
    radius = _SEARCH_RADIUS_FACTOR / (
        2 * math.sin(max_distance_km / EARTH_RADIUS_KM / 2)
    )
    lat, lon = F.radians("lat"), F.radians("lon")
    return {
        "x": F.cos(lat) * F.cos(lon) * radius,
        "y": F.cos(lat) * F.sin(lon) * radius,
        "z": F.sin(lat) * radius,
    }


def _grid_cell(group_col: str, depth: int) -> Column:
    indexes = (F.floor(F.col(axis) * 2**depth).alias(axis) for axis in _AXES)
    return F.struct(F.col(group_col).alias("kind"), *indexes)


def _parent_cell(
    cell_col: str, levels_up: int, offsets: tuple[int, ...] = (0, 0, 0)
) -> Column:
    indexes = (
        F.shiftright(F.col(f"{cell_col}.{axis}") + offset, levels_up).alias(axis)
        for axis, offset in zip(_AXES, offsets)
    )
    return F.struct(F.col(f"{cell_col}.kind").alias("kind"), *indexes)


def _cell_bounding_boxes(positions: DataFrame, group_col: str, depth: int) -> DataFrame:
    """Return a `box` struct per non-empty cell, holding the cell, its point count and the bounds of its points."""
    bounds = [F.min(axis).alias(f"min_{axis}") for axis in _AXES] + [
        F.max(axis).alias(f"max_{axis}") for axis in _AXES
    ]
    boxes = positions.groupBy(_grid_cell(group_col, depth).alias("cell")).agg(
        F.count("*").alias("points"), *bounds
    )
    return boxes.select(F.struct("*").alias("box"))


def _is_within_distance(offsets: Iterable[Column]) -> Column:
    """Return whether the vector of per-axis offsets is within the search radius."""
    x, y, z = offsets
    return x**2 + y**2 + z**2 <= _SEARCH_RADIUS_FACTOR**2


def _candidate_box_pairs(boxes: DataFrame) -> DataFrame:
    """Return box pairs (a, b) that may be in range. A cell's search radius overlaps eight blocks of 4 x 4 x 4 cells."""
    blocks = F.array(
        *(_parent_cell("a.cell", 2, offsets) for offsets in product((-2, 2), repeat=3))
    )
    exploded = boxes.toDF("a").withColumn("block", F.explode(blocks))
    pairs = exploded.join(
        boxes.toDF("b").withColumn("block", _parent_cell("b.cell", 2)), "block"
    )
    return pairs.where(F.col("a.cell") < F.col("b.cell")).select("a", "b")


def _expand_member_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each pair of boxes into all pairs (a, b) of their members, as listed in `members` (cell, member)."""
    cells = pairs.select(
        F.col("a.cell").alias("a_cell"), F.col("b.cell").alias("b_cell")
    )
    return cells.join(members.toDF("a_cell", "a"), "a_cell").join(
        members.toDF("b_cell", "b"), "b_cell"
    )


def _connected_cell_pairs(positions: DataFrame, group_col: str) -> DataFrame:
    """Return the pairs (a, b) of top-level cells that have points within the search radius of each other."""
    a, b = F.col("a"), F.col("b")
    bound_cols = [(f"min_{axis}", f"max_{axis}") for axis in _AXES]
    maybe_in_range = _is_within_distance(
        F.greatest(a[low] - b[high], b[low] - a[high], F.lit(0))
        for low, high in bound_cols
    )
    fully_in_range = _is_within_distance(
        F.greatest(a[high] - b[low], b[high] - a[low]) for low, high in bound_cols
    )
    points_in_range = _is_within_distance(a[axis] - b[axis] for axis in _AXES)
    is_sparse = F.col("a.points") <= DIRECT_COMPARISONS / F.col("b.points")

    edges_by_depth = []
    pairs = _candidate_box_pairs(_cell_bounding_boxes(positions, group_col, 0))
    for depth in count():
        pairs = checkpoint(pairs.where(maybe_in_range))
        points = positions.select(_grid_cell(group_col, depth), F.struct(*_AXES))
        point_matches = _expand_member_pairs(
            pairs.where(~fully_in_range & is_sparse), points
        ).where(points_in_range)
        box_matches = pairs.where(fully_in_range).select(
            F.col("a.cell").alias("a_cell"), F.col("b.cell").alias("b_cell")
        )
        edges = point_matches.select("a_cell", "b_cell").unionByName(box_matches)
        edges_by_depth.append(
            edges.select(
                *(_parent_cell(f"{side}_cell", depth).alias(side) for side in "ab")
            ).distinct()
        )
        dense_pairs = pairs.where(~fully_in_range & ~is_sparse)
        if dense_pairs.isEmpty():
            return reduce(DataFrame.unionByName, edges_by_depth)

        edges_by_depth[-1] = checkpoint(edges_by_depth[-1])
        root_cells = {
            f"whole_{side}": _parent_cell(f"{side}.cell", depth) for side in "ab"
        }
        unresolved = dense_pairs.withColumns(root_cells).join(
            edges_by_depth[-1].toDF(*root_cells), list(root_cells), "left_anti"
        )
        child_boxes = _cell_bounding_boxes(positions, group_col, depth + 1).select(
            _parent_cell("box.cell", 1), "box"
        )
        pairs = _expand_member_pairs(unresolved, child_boxes).select("a", "b")
