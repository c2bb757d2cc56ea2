"""Find locations within a given distance without an all-pairs comparison in dense areas.

Space is divided into grid cells small enough that all locations in a cell are within the distance.
The cells are the nodes of a graph, with an edge between two if any of their locations are in range.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    lit,
    row_number,
    size,
    struct,
    xxhash64,
)

from measurelake.functions import geo
from measurelake.storage.workspace import Workspace

POINTS_PER_BOX = 32

_SPLIT_FACTOR = 4
_SMALLEST_SIDE_M = 1e-7


class ProximityGraph:
    """A graph of locations that are at most ``metres`` apart and match on the ``scope`` columns.

    Distances are great-circle, rounded to whole metres. Locations need valid ``lat`` and ``lon``.
    """

    def __init__(
        self, metres: int, scope: Sequence[str] = (), box_points: int = POINTS_PER_BOX
    ):
        self._scope = list(scope)
        self._box_points = box_points
        self._reach = geo.metres_to_max_chord(metres)
        self._side = 0.999 * self._reach / math.sqrt(3)

    def with_nodes(self, locations: DataFrame) -> DataFrame:
        """Add each location's Cartesian ``point`` and the ``node`` it belongs to."""
        cell = geo.grid_cell(col("point"), self._side).alias("cell")
        points = locations.withColumn("point", geo.to_cartesian())
        return points.withColumn("node", struct(*self._scope, cell))

    def links(self, locations: DataFrame) -> DataFrame:
        """Return all edges ``(a, b)`` between the nodes assigned by :meth:`with_nodes`.

        Two cells are first compared using a sample of their points. If that finds no edge and the
        sample was incomplete, both are subdivided into smaller boxes, and the boxes that could still
        be in range are compared. This repeats until every pair of cells is resolved. Boxes that are
        too small to subdivide are compared using all their points.
        """
        workspace = Workspace(locations.sparkSession, "proximity")
        points = locations.select("node", "point").distinct()
        edge_dfs, side = [], self._side
        pairs = self._adjacent(self._boxes(points, side))
        while True:
            compared = workspace.store(
                f"compared-{len(edge_dfs)}", self._compare(pairs, side)
            )
            edge_dfs.append(compared.filter("linked").select("a", "b"))
            unsettled = compared.filter(~col("linked"))
            if unsettled.isEmpty():
                return reduce(DataFrame.union, edge_dfs)
            unsettled = unsettled.join(edge_dfs[-1], ["a", "b"], "left_anti")
            nodes = unsettled.select(explode(array("a", "b")).alias("node"))
            side /= _SPLIT_FACTOR
            boxes = self._boxes(points.join(nodes, "node", "left_semi"), side)
            pairs = self._parts_of(unsettled, boxes)

    def _points_for(self, side: float) -> float:
        return math.inf if side < _SMALLEST_SIDE_M else self._box_points

    def _boxes(self, points: DataFrame, side: float) -> DataFrame:
        """Sample the points of each non-empty box, keeping one extra to detect truncation."""
        boxed = points.withColumn("box", geo.grid_cell(col("point"), side))
        sample_window = Window.partitionBy("node", "box").orderBy(
            xxhash64("point"), "point"
        )
        sampled = boxed.withColumn("turn", row_number().over(sample_window))
        sampled = sampled.filter(col("turn") <= self._points_for(side) + 1)
        return sampled.groupBy("node", "box").agg(collect_list("point").alias("points"))

    def _adjacent(self, cells: DataFrame) -> DataFrame:
        """Return candidate pairs of nearby cells, joining on 64-cell blocks to limit fan-out."""
        centre = geo.build_xyz_struct(
            lambda axis: (col("box")[axis] + 0.5) * self._side
        )
        block_side = 4 * self._side
        scope = [col("node")[name].alias(name) for name in self._scope]
        blocks = geo.covering_grid_cells(centre, 2 * self._side, block_side)
        left = cells.select(
            *_endpoint_columns("a"), *scope, explode(blocks).alias("block")
        )
        right = cells.select(
            *_endpoint_columns("b"),
            *scope,
            geo.grid_cell(centre, block_side).alias("block"),
        )
        return left.join(right, [*self._scope, "block"]).filter(col("a") < col("b"))

    @staticmethod
    def _parts_of(unsettled: DataFrame, boxes: DataFrame) -> DataFrame:
        """Expand each unresolved pair of boxes into all pairs of their child boxes."""
        parent = geo.grid_cell(col("box"), _SPLIT_FACTOR)
        pairs = unsettled.withColumnsRenamed({"a_box": "a_parent", "b_box": "b_parent"})
        for end in "ab":
            children = boxes.select(
                *_endpoint_columns(end), parent.alias(f"{end}_parent")
            )
            pairs = pairs.join(children, [end, f"{end}_parent"])
        return pairs

    def _compare(self, pairs: DataFrame, side: float) -> DataFrame:
        """Return the pairs of boxes that are either ``linked`` or still unresolved."""

        def count_boxes_between(axis: str) -> Column:
            return greatest(
                F.abs(col("a_box")[axis] - col("b_box")[axis]) - 1.0, lit(0.0)
            )

        def has_neighbour(point: Column) -> Column:
            return exists(
                "b_points", lambda other: geo.chord_distance(point, other) < self._reach
            )

        is_truncated = greatest(size("a_points"), size("b_points")) > self._points_for(
            side
        )
        return (
            pairs.filter(geo.length(count_boxes_between) * side < self._reach)
            .withColumn("linked", exists("a_points", has_neighbour))
            .filter(is_truncated | col("linked"))
            .select("a", "b", "a_box", "b_box", "linked")
        )


def _endpoint_columns(end: str) -> list[Column]:
    """Return the columns of a box, aliased for one endpoint of a pair."""
    aliases = dict(node=end, box=f"{end}_box", points=f"{end}_points")
    return [col(old).alias(new) for old, new in aliases.items()]
