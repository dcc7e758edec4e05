"""Column expressions for locations, boxes, grid nodes and map cells."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodgrid.functions.lexicons import EUROPE_BOX, GRID_LAT0, GRID_LON0, GRID_STEP, Box


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ring_centre(ring: Column) -> Column:
    """Plain mean of a ring's vertices, summed in stored order; null for a null or empty ring."""
    n = F.size(ring)
    lat_sum = F.aggregate(ring, F.lit(0.0), lambda acc, p: acc + p["lat"])
    lon_sum = F.aggregate(ring, F.lit(0.0), lambda acc, p: acc + p["lon"])
    return F.when(
        ring.isNotNull() & (n > 0),
        F.struct((lat_sum / n).alias("lat"), (lon_sum / n).alias("lon")),
    )


def approx_location(geo: Column | str = "geo", place: Column | str = "place") -> Column:
    """The exact point when there is one, else the centre of the place's ring, else null."""
    geo, place = _col(geo), _col(place)
    exact = F.struct(geo["lat"].alias("lat"), geo["lon"].alias("lon"))
    return F.when(geo.isNotNull(), exact).otherwise(ring_centre(place["ring"]))


def location_source(geo: Column | str = "geo", place: Column | str = "place") -> Column:
    """'point', 'place' or 'none': where approx_location took the location from."""
    geo, place = _col(geo), _col(place)
    ring = place["ring"]
    return (
        F.when(geo.isNotNull(), F.lit("point"))
        .when(ring.isNotNull() & (F.size(ring) > 0), F.lit("place"))
        .otherwise(F.lit("none"))
    )


def point_in_box(lat: Column | str, lon: Column | str, box: Box = EUROPE_BOX) -> Column:
    """True inside the box (edges included); false when either coordinate is null."""
    lat, lon = _col(lat), _col(lon)
    inside = lat.between(box.south, box.north) & lon.between(box.west, box.east)
    return F.coalesce(inside, F.lit(False))


def ring_overlaps_box(ring: Column, box: Box = EUROPE_BOX) -> Column:
    """The ring's bounding rectangle overlaps the box; false for a null or empty ring."""
    lats = F.transform(ring, lambda p: p["lat"])
    lons = F.transform(ring, lambda p: p["lon"])
    overlap = (
        (F.array_max(lats) >= box.south)
        & (F.array_min(lats) <= box.north)
        & (F.array_max(lons) >= box.west)
        & (F.array_min(lons) <= box.east)
    )
    return F.coalesce(overlap, F.lit(False))


def post_in_box(geo: Column | str = "geo", place: Column | str = "place", box: Box = EUROPE_BOX) -> Column:
    """Location filter: the point is in the box, or without a point the place overlaps it."""
    geo, place = _col(geo), _col(place)
    return F.when(geo.isNotNull(), point_in_box(geo["lat"], geo["lon"], box)).otherwise(
        ring_overlaps_box(place["ring"], box)
    )


def grid_node(
    lat: Column | str,
    lon: Column | str,
    lat0: float = GRID_LAT0,
    lon0: float = GRID_LON0,
    step: float = GRID_STEP,
) -> tuple[Column, Column]:
    """Nearest node (y, x) of a regular grid: floor((coord - origin) / step + 0.5)."""
    lat, lon = _col(lat), _col(lon)
    y = F.floor((lat - F.lit(lat0)) / F.lit(step) + F.lit(0.5))
    x = F.floor((lon - F.lit(lon0)) / F.lit(step) + F.lit(0.5))
    return y, x


# Map raster: Mercator with true scale at 9 degrees on a 6,370,997 m sphere,
# 100 km cells counted from the box's south-west corner (33 N, 27 W).
MERCATOR_RADIUS_M = 6370997.0
MERCATOR_TRUE_SCALE_DEG = 9.0
MAP_CELL_M = 100000.0
MAP_SOUTH = 33.0
MAP_WEST = -27.0
MAP_CELLS_X = 79
MAP_CELLS_Y = 81


def _mercator_y(lat_deg: Column) -> Column:
    return F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat_deg) / 2))


def mercator_cell(lat: Column | str, lon: Column | str) -> tuple[Column, Column]:
    """Map cell (cell_y, cell_x) of a point, truncated toward zero; null off the raster."""
    lat, lon = _col(lat), _col(lon)
    k = MERCATOR_RADIUS_M * math.cos(math.radians(MERCATOR_TRUE_SCALE_DEG))
    m0 = math.log(math.tan(math.pi / 4 + math.radians(MAP_SOUTH) / 2))
    fx = F.lit(k) * F.radians(lon - F.lit(MAP_WEST)) / F.lit(MAP_CELL_M)
    fy = F.lit(k) * (_mercator_y(lat) - F.lit(m0)) / F.lit(MAP_CELL_M)
    # Truncation keeps values in (-1, n) and maps them to 0..n-1; NaN fails both tests.
    cell_x = F.when((fx > -1) & (fx < MAP_CELLS_X), fx.cast("int"))
    cell_y = F.when((fy > -1) & (fy < MAP_CELLS_Y), fy.cast("int"))
    both = cell_x.isNotNull() & cell_y.isNotNull()
    return F.when(both, cell_y), F.when(both, cell_x)
