"""A continuous hourly concentration map with a prediction interval for each estimate.

Each station's log concentration is distributed to the four corners of its cell with bilinear
weights, on a coarse, a medium and a fine grid. Query points are interpolated from their cell corners
with the same weighting. Each grid refines the coarser grid's estimate according to how much data it
has locally. Stations are never joined to each other or to query points, so the cost is linear in both.

The grid blending weights and interval widths are calibrated by leave-one-out cross-validation
over stations.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    exp,
    explode,
    expr,
    floor,
    inline,
    lit,
    log,
    percentile_approx,
    pmod,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from measurelake.functions.geo import has_valid_coordinates
from measurelake.functions.times import epoch_hour_to_timestamp
from measurelake.functions.values import is_comparable
from measurelake.operators.resampling import hourly_means
from measurelake.operators.sizing import broadcast_if_small, repartition_to_cores
from measurelake.sources.tables import load
from measurelake.storage.workspace import checkpoint_reliably

# Cell sizes in degrees, from coarse to fine. Each divides 360.
GRID_DEGREES = (12.0, 3.0, 0.75)

# Candidate prior weights for the coarser estimate on each finer grid, as equivalent station counts.
_PRIOR_WEIGHTS = (0.03, 0.2, 1.0, 5.0)

_POLLUTANT_HOUR_KEY = ["pollutant", "hour"]
_CELL_KEY = [*_POLLUTANT_HOUR_KEY, "degrees", "row", "col"]
_CORNERS = tuple(product((0, 1), (0, 1)))
_HAS_DATA = "weight_0 > 1e-9"


def compute_hourly_station_levels(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the log ``level`` per catalog station, pollutant and ``hour``, with coordinates."""
    hourly = hourly_means(readings.filter(is_comparable() & (F.col("value") > 0)))
    coordinates = catalog.filter(has_valid_coordinates()).select(
        "station_id", "lat", "lon"
    )
    geolocated = hourly.join(coordinates, "station_id")
    return geolocated.select(
        "station_id",
        *_POLLUTANT_HOUR_KEY,
        "lat",
        "lon",
        log("hourly_mean").alias("level"),
    )


class ConcentrationSurface:
    """Spatial interpolation model fitted on the output of :func:`compute_hourly_station_levels`.

    ``coverage`` is the fraction of measurements that the prediction intervals should contain.
    """

    def __init__(self, observations: DataFrame, coverage: float = 0.9):
        self._cells = broadcast_if_small(
            checkpoint_reliably(_aggregate_cell_corners(observations))
        )
        held_out = checkpoint_reliably(
            self._with_sums(observations, without_own=True).filter(_HAS_DATA)
        )

        candidates = list(product(_PRIOR_WEIGHTS, repeat=len(GRID_DEGREES) - 1))
        candidate_errors = (
            F.abs(F.col("level") - _blend_grid_estimates(candidate))
            for candidate in candidates
        )
        losses = held_out.agg(*map(avg, candidate_errors)).first()
        self.prior_weights = min(zip((loss or 0.0 for loss in losses), candidates))[1]

        self._level = _blend_grid_estimates(self.prior_weights)
        remoteness = _remoteness_score()
        error = F.col("level") - self._level
        abs_error = F.abs(error)
        regression_aggs = regr_intercept(abs_error, remoteness), regr_slope(
            abs_error, remoteness
        )
        coefficients = held_out.agg(*regression_aggs).first()
        intercept, slope = (max(value or 0.0, 0.0) for value in coefficients)
        self._spread = max(intercept, 0.01) + slope * remoteness
        quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
        scaled_error_quantiles = percentile_approx(
            error / self._spread, quantile_levels, 1_000
        )
        self._bounds = held_out.agg(scaled_error_quantiles).first()[0] or [None, None]

    def coarse_cells(self) -> DataFrame:
        """Return the coarse grid cells that have data, per pollutant and hour."""
        return self._cells.filter(F.col("degrees") == GRID_DEGREES[0]).select(
            *_CELL_KEY
        )

    def estimate(self, points: DataFrame) -> DataFrame:
        """Add ``estimate``, ``low`` and ``high`` to rows with a pollutant, hour and coordinates.

        All three are null where even the coarse grid has no station. The interval is also null if
        no station had a leave-one-out prediction.
        """
        low, high = (self._level + self._spread * lit(bound) for bound in self._bounds)
        levels = dict(estimate=self._level, low=low, high=high)
        return self._with_sums(points, without_own=False).select(
            *points.columns, *(exp(level).alias(name) for name, level in levels.items())
        )

    def _with_sums(self, points: DataFrame, without_own: bool) -> DataFrame:
        """Add nearby stations' summed weights (``weight_n``) and weighted levels (``total_n``) per grid."""
        for grid_index, degrees in enumerate(GRID_DEGREES):
            corner_weights = _bilinear_weights()
            weight, total = (
                sum(
                    w * zeroifnull(f"{name}{corner}")
                    for corner, w in enumerate(corner_weights)
                )
                for name in ("w", "t")
            )
            if without_own:
                self_weight = sum(w * w for w in corner_weights)
                weight = weight - self_weight
                total = total - self_weight * F.col("level")
            cells = self._cells.filter(F.col("degrees") == degrees)
            joined = _with_grid_cell(points, lit(degrees)).join(
                cells, _CELL_KEY, "left"
            )
            points = joined.select(
                *points.columns,
                weight.alias(f"weight_{grid_index}"),
                total.alias(f"total_{grid_index}"),
            )
        return points


def build_concentration_map(
    readings: DataFrame, catalog: DataFrame, degrees: float = 0.25
) -> DataFrame:
    """Evaluate the surface on a network-wide grid, for every coarse cell and hour with data.

    The grid covers the bounding box of all reporting stations. A station more than one coarse cell
    from the others gets a separate box, so one bad coordinate cannot greatly inflate the grid.
    """
    observations = checkpoint_reliably(
        compute_hourly_station_levels(readings, catalog).drop("station_id")
    )
    surface = ConcentrationSurface(observations)
    # Safe to broadcast: there is at most one bounding box per coarse cell worldwide.
    bounding_boxes = broadcast(_compute_bounding_boxes(observations, degrees))
    cells = repartition_to_cores(surface.coarse_cells(), F.hash(*_CELL_KEY)).join(
        bounding_boxes, ["row", "col"]
    )
    points = cells.withColumn("lat", explode("lats")).withColumn("lon", explode("lons"))
    estimates = surface.estimate(
        points.select(*_POLLUTANT_HOUR_KEY, "lat", "lon").filter(
            has_valid_coordinates()
        )
    )
    hour_start = epoch_hour_to_timestamp(F.col("hour")).alias("hour_start")
    valid_estimates = estimates.filter(F.col("estimate").isNotNull())
    return valid_estimates.select(
        "pollutant", hour_start, "lat", "lon", "estimate", "low", "high"
    )


def pollution_surface(
    spark: SparkSession, data_dir: str, degrees: float = 0.25
) -> DataFrame:
    """Estimate hourly concentrations with 90% intervals on a network-wide grid (default 0.25 degrees)."""
    curated = load(spark, data_dir, "curated_readings")
    return build_concentration_map(
        curated, load(spark, data_dir, "station_catalog"), degrees
    )


def _compute_bounding_boxes(observations: DataFrame, degrees: float) -> DataFrame:
    """Return each coarse cell's grid lines within the bounding box of stations in it and adjacent cells."""
    cell_size = GRID_DEGREES[0]
    locations = observations.select("lat", "lon").distinct()
    grid_lines = []
    for axis, index_col in (("lat", "row"), ("lon", "col")):
        cell_index = floor(F.col(axis) / cell_size)
        locations = locations.withColumn(
            index_col, explode(sequence(cell_index - 1, cell_index + 1))
        )
        line_indices = sequence(
            floor(F.min(axis) / degrees), floor(F.max(axis) / degrees) + 1
        )
        box_lines = transform(line_indices, lambda index: index * degrees)
        cell_lines = F.filter(
            box_lines, lambda line: floor(line / cell_size) == F.col(index_col)
        )
        grid_lines.append(cell_lines.alias(f"{axis}s"))
    bounding_boxes = locations.groupBy("row", "col").agg(*grid_lines)
    return bounding_boxes.withColumn("col", pmod("col", lit(round(360 / cell_size))))


def _wrap_grid_column(col: Column) -> Column:
    return pmod(col, (360 / F.col("degrees")).cast("long"))


def _with_grid_cell(points: DataFrame, degrees: Column) -> DataFrame:
    row, col = (floor(F.col(name) / F.col("degrees")) for name in ("lat", "lon"))
    return points.withColumn("degrees", degrees).withColumns(
        {"row": row, "col": _wrap_grid_column(col)}
    )


def _bilinear_weights() -> list[Column]:
    """Return a point's bilinear weights for the four corners of its cell."""
    grid_coords = (F.col(name) / F.col("degrees") for name in ("lat", "lon"))
    lat_frac, lon_frac = (coord - floor(coord) for coord in grid_coords)
    return [
        (lat_frac if dy else 1 - lat_frac) * (lon_frac if dx else 1 - lon_frac)
        for dy, dx in _CORNERS
    ]


def _aggregate_cell_corners(observations: DataFrame) -> DataFrame:
    """Sum the weights (``w0``-``w3``) and weighted levels (``t0``-``t3``) at each cell's corners."""

    def shift_indices(corner: int, sign: int) -> list[Column]:
        dy, dx = _CORNERS[corner]
        row = F.col("row") + sign * dy
        col = _wrap_grid_column(F.col("col") + sign * dx)
        return [row.alias("row"), col.alias("col")]

    grid_key = [*_POLLUTANT_HOUR_KEY, "degrees"]
    contributions = [
        struct(
            *shift_indices(corner, 1),
            F.sum(weight).alias("w"),
            F.sum(weight * F.col("level")).alias("t"),
        )
        for corner, weight in enumerate(_bilinear_weights())
    ]
    nodes = (
        _with_grid_cell(observations, explode(lit(list(GRID_DEGREES))))
        .groupBy(*_CELL_KEY)
        .agg(array(*contributions).alias("gifts"))
        .select(*grid_key, inline("gifts"))
        .groupBy(*_CELL_KEY)
        .agg(F.sum("w").alias("w"), F.sum("t").alias("t"))
    )
    corners = range(len(_CORNERS))
    adjacent_cells = [
        struct(*shift_indices(corner, -1), lit(corner).alias("corner"))
        for corner in corners
    ]
    corner_sums = [
        F.sum(when(F.col("corner") == corner, F.col(name))).alias(f"{name}{corner}")
        for name, corner in product("wt", corners)
    ]
    cells = nodes.select(*grid_key, "w", "t", inline(array(*adjacent_cells)))
    return cells.groupBy(*_CELL_KEY).agg(*corner_sums)


def _blend_grid_estimates(prior_weights: tuple[float, ...]) -> Column:
    """Return the blended log estimate, using each grid's estimate as the prior for the next finer one."""
    level = f"if({_HAS_DATA}, total_0 / weight_0, NULL)"
    for grid_index, prior_weight in enumerate(prior_weights, start=1):
        level = f"(total_{grid_index} + {prior_weight} * {level}) / (weight_{grid_index} + {prior_weight})"
    return expr(level)


def _remoteness_score() -> Column:
    """Return a score from 0 to 1 for how far a point is from stations."""
    finer_grids = range(1, len(GRID_DEGREES))
    return sum(
        1 / (1 + F.col(f"weight_{grid_index}")) for grid_index in finer_grids
    ) / len(finer_grids)
