"""Geospatial column expressions on a spherical Earth model.

A *point* is a struct of Earth-centred Cartesian coordinates ``x``, ``y`` and ``z`` in metres, and a
*cell* is a struct of three indices into a cubic grid over that space. Unlike a latitude/longitude
grid, cells have a uniform size and need no special handling at the poles or the antimeridian.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    flatten,
    floor,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates(lat: str = "lat", lon: str = "lon") -> Column:
    """Return true if both coordinates are non-null and in range. The result is never null."""
    return coalesce(col(lat).between(-90, 90) & col(lon).between(-180, 180), lit(False))


def build_xyz_struct(component_fn: Callable[[str], Column]) -> Column:
    """Build a struct with one field per axis."""
    return struct(*(component_fn(axis).alias(axis) for axis in AXES))


def length(component_fn: Callable[[str], Column]) -> Column:
    """Return the Euclidean norm of the vector with components ``component_fn(axis)``."""
    x, y, z = (component_fn(axis) for axis in AXES)
    return sqrt(x * x + y * y + z * z)


def to_cartesian(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """Convert latitude and longitude in degrees to a Cartesian point."""
    phi, lam = radians(lat), radians(lon)
    unit_vector = dict(x=cos(phi) * cos(lam), y=cos(phi) * sin(lam), z=sin(phi))
    # Adding zero normalizes -0.0 to 0.0, so that each location has a single representation.
    return build_xyz_struct(lambda axis: unit_vector[axis] * EARTH_RADIUS_M + 0.0)


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return length(lambda axis: a[axis] - b[axis])


def chord_to_metres(chord: Column) -> Column:
    """Convert a chord length to great-circle distance, rounded to whole metres."""
    half_angle = asin(least(chord / (2 * EARTH_RADIUS_M), lit(1.0)))
    return floor(2 * EARTH_RADIUS_M * half_angle + 0.5)


def metres_to_max_chord(metres: int) -> float:
    """Return the chord length below which rounded great-circle distance is at most ``metres``."""
    return 2 * EARTH_RADIUS_M * math.sin((metres + 0.5) / (2 * EARTH_RADIUS_M))


def grid_cell(point: Column, size: Column | float) -> Column:
    """Return the grid cell of edge length ``size`` that contains a point."""
    return build_xyz_struct(lambda axis: floor(point[axis] / size))


def covering_grid_cells(
    point: Column, radius: Column | float, size: Column | float
) -> Column:
    """Return an array of cells of edge length ``size`` covering ``radius`` around a point."""
    xs, ys, zs = (
        sequence(
            floor((point[axis] - radius) / size), floor((point[axis] + radius) / size)
        )
        for axis in AXES
    )

    def z_cells(x: Column, y: Column) -> Column:
        return transform(zs, lambda z: build_xyz_struct(dict(x=x, y=y, z=z).get))

    return flatten(
        flatten(transform(xs, lambda x: transform(ys, lambda y: z_cells(x, y))))
    )
