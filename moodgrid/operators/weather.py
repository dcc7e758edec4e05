"""Attach gridded surface weather to located rows.

The weather grid is keyed by (cycle_ms, y, x): a six-hour cycle and a regular
node index. A row's cycle is its time floored to six hours and its node the
nearest one, so the lookup is a plain equi-join on computed integers that
Catalyst plans as one shuffle (or broadcast) join, with AQE splitting skewed
keys at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgrid.functions.geo import grid_node
from moodgrid.functions.lexicons import GRID_LAT0, GRID_LON0, GRID_STEP, WEATHER_METRICS, Box
from moodgrid.functions.time import cycle_start_ms, forecast_request_url

GRID_KEYS = ("cycle_ms", "y", "x")


def distinct_grid(grid: DataFrame, metrics: Sequence[str] = WEATHER_METRICS) -> DataFrame:
    """One row per grid key; a cycle loaded twice counts once."""
    return grid.select(*GRID_KEYS, *metrics).dropDuplicates(list(GRID_KEYS))


def add_grid_keys(
    df: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    time_ms: str = "created_at_ms",
    lat0: float = GRID_LAT0,
    lon0: float = GRID_LON0,
    step: float = GRID_STEP,
) -> DataFrame:
    """Add cycle_ms, y and x: the six-hour cycle and the nearest grid node of each row."""
    y, x = grid_node(lat, lon, lat0, lon0, step)
    return df.withColumn("cycle_ms", cycle_start_ms(time_ms)).withColumn("y", y).withColumn("x", x)


def attach_weather(
    df: DataFrame,
    grid: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    time_ms: str = "created_at_ms",
    metrics: Sequence[str] = WEATHER_METRICS,
    lat0: float = GRID_LAT0,
    lon0: float = GRID_LON0,
    step: float = GRID_STEP,
) -> DataFrame:
    """Left-join each row to its cycle and grid node, adding one nullable column per metric.

    Rows whose cycle or node is missing keep null metrics; the row count never
    changes because the grid is reduced to one row per key first. Unknown
    metrics and output columns that already exist are rejected up front.
    """
    unknown = [m for m in metrics if m not in grid.columns]
    if unknown:
        raise ValueError(f"weather grid has no metric {unknown}; it has {grid.columns}")
    clash = [c for c in (*GRID_KEYS, *metrics) if c in df.columns]
    if clash:
        raise ValueError(f"input already has output columns {clash}")
    keyed = add_grid_keys(df, lat, lon, time_ms, lat0, lon0, step)
    return keyed.join(distinct_grid(grid, metrics), list(GRID_KEYS), "left")


class WeatherJoiner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage for :func:`attach_weather`; the grid is a Parquet path so the stage can be saved."""

    gridPath = Param(Params._dummy(), "gridPath", "Parquet path of the weather grid", TypeConverters.toString)
    latitudeCol = Param(Params._dummy(), "latitudeCol", "latitude column", TypeConverters.toString)
    longitudeCol = Param(Params._dummy(), "longitudeCol", "longitude column", TypeConverters.toString)
    timeCol = Param(Params._dummy(), "timeCol", "epoch-ms time column", TypeConverters.toString)
    metrics = Param(Params._dummy(), "metrics", "grid metrics to attach", TypeConverters.toListString)
    origin = Param(Params._dummy(), "origin", "grid origin (lat0, lon0) and step", TypeConverters.toListFloat)

    def __init__(self, gridPath: str = "", latitudeCol: str = "lat", longitudeCol: str = "lon",
                 timeCol: str = "created_at_ms", metrics: Sequence[str] = WEATHER_METRICS,
                 origin: Sequence[float] = (GRID_LAT0, GRID_LON0, GRID_STEP)):
        super().__init__()
        self._setDefault(gridPath="", latitudeCol="lat", longitudeCol="lon", timeCol="created_at_ms",
                         metrics=list(WEATHER_METRICS), origin=[GRID_LAT0, GRID_LON0, GRID_STEP])
        self._set(gridPath=gridPath, latitudeCol=latitudeCol, longitudeCol=longitudeCol,
                  timeCol=timeCol, metrics=list(metrics), origin=list(origin))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        grid = dataset.sparkSession.read.parquet(self.getOrDefault(self.gridPath))
        lat0, lon0, step = self.getOrDefault(self.origin)
        return attach_weather(
            dataset, grid, self.getOrDefault(self.latitudeCol), self.getOrDefault(self.longitudeCol),
            self.getOrDefault(self.timeCol), self.getOrDefault(self.metrics), lat0, lon0, step,
        )


class ForecastUrlGenerator(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage adding the forecast request URL of each row's six-hour cycle.

    The box is given as (south, west, north, east); its edges are truncated to
    whole degrees in the request. The default box is the whole globe.
    """

    inputCol = Param(Params._dummy(), "inputCol", "epoch-ms time column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "URL column", TypeConverters.toString)
    box = Param(Params._dummy(), "box", "south, west, north, east", TypeConverters.toListFloat)

    def __init__(self, inputCol: str = "created_at_ms", outputCol: str = "forecast_url", box: Sequence[float] = (-90.0, -180.0, 90.0, 180.0)):
        super().__init__()
        self._setDefault(inputCol="created_at_ms", outputCol="forecast_url", box=[-90.0, -180.0, 90.0, 180.0])
        self._set(inputCol=inputCol, outputCol=outputCol, box=list(box))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        source = self.getOrDefault(self.inputCol)
        kind = dataset.schema[source].dataType.simpleString()
        if kind != "bigint":
            raise TypeError(f"{source} must be an epoch-ms bigint, not {kind}")
        south, west, north, east = self.getOrDefault(self.box)
        url = forecast_request_url(F.col(source), Box(south, west, north, east))
        return dataset.withColumn(self.getOrDefault(self.outputCol), url)
