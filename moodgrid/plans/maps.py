"""Map frames of exported polarity points: per-cycle groups and the polarity raster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.functions.geo import mercator_cell
from moodgrid.functions.time import frame_title
from moodgrid.operators.raster import fold_polarity
from moodgrid.plans.corpora import PARSED_HAPPINESS_POINTS_SQL, happiness_points
from moodgrid.session import work_path
from moodgrid.sources.sinks import write_table


def happiness_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cycle and 100 km Mercator cell: the map's folded polarity, point count and plain mean.

    Points are folded in file then line order as ``v = (v + p) / 2`` from 0, so a
    lone point shows half its polarity; cells off the raster are dropped and
    empty cells are simply absent.
    """
    pts = happiness_points(spark, data_dir)
    cy, cx = mercator_cell("lat", "lon")
    cells = pts.select("file", "line_no", "cycle", "polarity", cy.alias("cell_y"), cx.alias("cell_x"))
    cells = cells.where(F.col("cell_y").isNotNull())
    folded = fold_polarity(cells, ["cycle", "cell_y", "cell_x"], "polarity", "file", "line_no")
    return folded.select("cycle", "cell_y", "cell_x", "polarity", "points", "mean_polarity")


def cycle_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map frame per cycle: its title, point count and mean polarity.

    The points are also written partitioned by cycle, so a renderer can read one
    frame's points without scanning the others.
    """
    pts = happiness_points(spark, data_dir)
    path = work_path(spark, "tables", "frame_points", data_dir)
    write_table(pts.select("cycle", "lat", "lon", "polarity"), path, partition_by=["cycle"])
    frames = pts.groupBy("cycle").agg(F.count(F.lit(1)).alias("points"), F.avg("polarity").alias("mean_polarity"))
    return frames.select("cycle", frame_title("cycle").alias("title"), "points", "mean_polarity")


# Reference SQL (DuckDB, landed tables as views): one frame per cycle.
CYCLE_FRAMES_SQL = f"""
select cycle, substr(cycle, 1, 4) || '-' || substr(cycle, 5, 2) || '-' || substr(cycle, 7, 2) || ' H' || substr(cycle, 9, 2) as title,
       count(*) as points, avg(polarity) as mean_polarity
from ({PARSED_HAPPINESS_POINTS_SQL})
group by cycle
"""
