"""Exact geospatial k-nearest-neighbour search whose cost doesn't grow with local density.

Each location gets an adaptive search radius, based on the smallest enclosing grid cell known to
contain enough stations. The radius ranges from a few metres in dense areas to the maximum distance
for isolated locations, and each search uses a grid resolution that matches its radius.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from measurelake.functions import geo
from measurelake.operators.lookups import look_up
from measurelake.storage.workspace import checkpoint_reliably

# A station this much farther away can round to the same distance and win the tie-break on id.
_ROUNDING_TOLERANCE_M = 1.01


def nearest_neighbours(
    stations_df: DataFrame, k: int = 5, max_distance_m: int = 10_000
) -> DataFrame:
    """Find up to ``k`` nearest neighbours of each station within ``max_distance_m``.

    Returns ``station_id``, ``neighbour_id``, ``rank_no`` and ``distance_m``. Distances are
    great-circle, rounded to whole metres; ties are broken by id. Stations without valid coordinates
    are excluded.
    """
    valid_df = stations_df.filter(geo.has_valid_coordinates()).select(
        "station_id", geo.to_cartesian().alias("spot")
    )
    # Co-located stations share one search, which fetches one extra result to allow for self-matches.
    search_k = k + 1
    targets_df = checkpoint_reliably(
        _top_n_per_location(valid_df, search_k, "station_id")
    )
    max_radius = geo.metres_to_max_chord(max_distance_m)
    grid_df = _assign_grid_cells(targets_df, max_radius)
    candidates_df = _find_candidates(
        _search_radii(grid_df, search_k, max_radius), grid_df
    )
    nearest_df = (
        _top_n_per_location(candidates_df, search_k, "distance_m", "neighbour_id")
        .groupBy("spot")
        .agg(
            sort_array(collect_list(struct("distance_m", "neighbour_id"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.filter(
        "nearest", lambda candidate: candidate["neighbour_id"] != col("station_id")
    )
    ranked_df = look_up(valid_df, checkpoint_reliably(nearest_df), ["spot"]).select(
        "station_id", posexplode(F.slice(neighbours, 1, k)).alias("position", "found")
    )
    rank_no = (col("position") + 1).alias("rank_no")
    return ranked_df.select(
        "station_id", "found.neighbour_id", rank_no, "found.distance_m"
    )


def _side() -> Column:
    """Return the grid cell side length in metres for the row's ``level``."""
    return F.pow(2.0, col("level"))


def _top_n_per_location(df: DataFrame, n: int, *order: str) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("spot").orderBy(*order))
    return df.withColumn("turn", row_number).filter(col("turn") <= n)


def _assign_grid_cells(targets_df: DataFrame, max_radius: float) -> DataFrame:
    max_level = max(math.ceil(math.log2(max_radius)), 0)
    exploded_df = targets_df.withColumn(
        "level", explode(sequence(lit(0), lit(max_level)))
    )
    return exploded_df.withColumn("cell", geo.grid_cell(col("spot"), _side()))


def _search_radii(
    grid_df: DataFrame, min_stations: int, max_radius: float
) -> DataFrame:
    """Compute each location's ``radius``, an upper bound on the distance to its nearest stations."""
    location = col("spot")
    cell_stats_df = grid_df.groupBy("level", "cell").agg(
        count("*").alias("stations"),
        geo.build_xyz_struct(lambda axis: F.min(location[axis])).alias("low"),
        geo.build_xyz_struct(lambda axis: F.max(location[axis])).alias("high"),
    )
    dense_cells_df = checkpoint_reliably(
        cell_stats_df.filter(col("stations") >= min_stations)
    )
    max_corner_distance = geo.length(
        lambda axis: greatest(
            location[axis] - col("low")[axis], col("high")[axis] - location[axis]
        )
    )
    radius = least(F.min(max_corner_distance) + _ROUNDING_TOLERANCE_M, lit(max_radius))
    locations_df = look_up(
        grid_df.filter(col("turn") == 1), dense_cells_df, ["level", "cell"], "left"
    )
    return locations_df.groupBy("spot").agg(radius.alias("radius"))


def _find_candidates(radii_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Return the stations within each location's search radius."""
    location, radius = col("spot"), col("radius")
    level = greatest(ceil(log2(radius)), lit(0)).cast("int")
    probes_df = radii_df.withColumn("level", level)
    probes_df = probes_df.withColumn(
        "cell", explode(geo.covering_grid_cells(location, radius, _side()))
    )
    targets_df = grid_df.select(
        "level",
        "cell",
        col("station_id").alias("neighbour_id"),
        location.alias("target"),
    )
    chord_distance = geo.chord_distance(location, col("target"))
    candidates_df = probes_df.join(targets_df, ["level", "cell"]).filter(
        chord_distance < radius
    )
    return candidates_df.select(
        "spot", "neighbour_id", geo.chord_to_metres(chord_distance).alias("distance_m")
    )
