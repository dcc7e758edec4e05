"""Locations, boxes, grid nodes, map cells and six-hour cycles."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from moodgrid.functions.geo import approx_location, grid_node, location_source, mercator_cell, post_in_box
from moodgrid.functions.time import cycle_start_ms, cycle_text, forecast_request_url, frame_title, utc_day
from moodgrid.sources.tables import POSTS_SCHEMA


@pytest.mark.parametrize(
    "ms, cycle",
    [(1451606399999, "2015123118"), (1451606400000, "2016010100"), (1451627999999, "2016010100"), (1451628000000, "2016010106"), (-1, "1969123118")],
)
def test_cycles(spark, ms, cycle):
    row = spark.range(1).select(cycle_text(F.lit(ms)).alias("c"), cycle_start_ms(F.lit(ms)).alias("s")).first()
    assert row.c == cycle
    assert row.s % 21_600_000 == 0 and row.s <= ms < row.s + 21_600_000


def test_cycle_text_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = spark.range(1).select(cycle_text(F.lit(1451606400000)).alias("c"), utc_day(F.lit(1451606399999)).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.c == "2016010100" and str(row.d) == "2015-12-31"


def test_request_url_and_title(spark):
    row = spark.range(1).select(forecast_request_url(F.lit(1451628000000)).alias("u"), frame_title(F.lit("2026030206")).alias("t")).first()
    assert "file=gfs.t06z.pgrb2.0p25.f000" in row.u
    assert "&leftlon=-27&rightlon=45&toplat=73&bottomlat=33&" in row.u
    assert row.u.endswith("dir=%2Fgfs.2016010106")
    assert row.t == "2026-03-02 H06"


def _post(geo, cc, ring):
    place = None if cc is None and ring is None else {"country_code": cc, "ring": ring}
    return (1, 0, None, 1, "en", "x", geo, place)


def test_approx_location(spark):
    ring = [{"lat": 50.0, "lon": 0.0}, {"lat": 52.0, "lon": 0.0}, {"lat": 52.0, "lon": 2.0}, {"lat": 50.0, "lon": 2.0}]
    rows = [
        _post(None, "GB", ring),
        _post(None, None, None),
        _post({"lat": 0.0, "lon": 0.0}, "GB", ring),
        _post(None, "GB", []),
    ]
    df = spark.createDataFrame(rows, POSTS_SCHEMA)
    got = df.select(approx_location().alias("l"), location_source().alias("s"), post_in_box().alias("b")).collect()
    assert (got[0].l.lat, got[0].l.lon, got[0].s, got[0].b) == (51.0, 1.0, "place", True)
    assert (got[1].l, got[1].s, got[1].b) == (None, "none", False)
    assert (got[2].l.lat, got[2].l.lon, got[2].s, got[2].b) == (0.0, 0.0, "point", False)
    assert (got[3].l, got[3].s, got[3].b) == (None, "none", False)


def test_grid_node(spark):
    y, x = grid_node(F.lit(51.51), F.lit(-0.13), 33.0, -27.0, 0.25)
    row = spark.range(1).select(y.alias("y"), x.alias("x")).first()
    assert (row.y, row.x) == (74, 107)


def _py_cell(lat, lon):
    k = 6370997 * math.cos(math.radians(9))

    def m(p):
        return math.log(math.tan(math.pi / 4 + math.radians(p) / 2))

    cx = math.trunc(k * math.radians(lon + 27) / 100000)
    cy = math.trunc(k * (m(lat) - m(33)) / 100000)
    return (cy, cx) if 0 <= cx < 79 and 0 <= cy < 81 else (None, None)


@pytest.mark.parametrize(
    "lat, lon, cell",
    [(51.5063, -0.1271, (27, 29)), (32.9, -27.1, (0, 0)), (72.99, 44.99, (None, None)), (10.0, 0.0, (None, None))],
)
def test_mercator_cell(spark, lat, lon, cell):
    cy, cx = mercator_cell(F.lit(lat), F.lit(lon))
    row = spark.range(1).select(cy.alias("y"), cx.alias("x")).first()
    assert (row.y, row.x) == cell == _py_cell(lat, lon)
