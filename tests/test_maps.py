"""Map raster and cell volumes against a plain Python computation over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from moodgrid.plans.maps import happiness_raster
from moodgrid.plans.posts import grid_cell_post_volume

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _number(text):
    if not NUMBER.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def _cell(lat, lon):
    k = 6370997 * math.cos(math.radians(9))

    def m(p):
        return math.log(math.tan(math.pi / 4 + math.radians(p) / 2))

    fx = k * math.radians(lon + 27) / 100000
    fy = k * (m(lat) - m(33)) / 100000
    if -1 < fx < 79 and -1 < fy < 81:
        return math.trunc(fy), math.trunc(fx)
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raster_matches_sequential_fold(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = pq.read_table(os.path.join(path, "happiness_lines.parquet")).to_pylist()
    cells = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["file"], r["line_no"])):
        parts = r["line"].split(",")
        if len(parts) != 4 or not re.fullmatch(r"[0-9]{10}", parts[2]):
            continue
        lat, lon, pol = _number(parts[0]), _number(parts[1]), _number(parts[3])
        if lat is None or lon is None or pol is None:
            continue
        cell = _cell(lat, lon)
        if cell is not None:
            cells[(parts[2], *cell)].append(pol)
    expected = {}
    for key, values in cells.items():
        v = 0.0
        for p in values:
            v = (v + p) / 2
        expected[key] = (v, len(values), sum(values) / len(values))
    got = {(r.cycle, r.cell_y, r.cell_x): (r.polarity, r.points, r.mean_polarity) for r in happiness_raster(spark, path).collect()}
    assert got.keys() == expected.keys()
    for key, (v, n, mean) in expected.items():
        assert got[key][1] == n
        assert got[key][0] == pytest.approx(v, rel=1e-9, abs=1e-15)
        assert got[key][2] == pytest.approx(mean, rel=1e-9)


def _nulls_first(value):
    return (value is not None, value if value is not None else 0)


def _delivery_key(r):
    """Earliest delivery first; ties by creation, user, tag, place, country and point, nulls first."""
    geo, place = r["geo"], r["place"]
    return (
        r["received_at"], r["created_at_ms"], r["user_id"], _nulls_first(r["lang"]),
        place is not None, _nulls_first(place["country_code"] if place else None),
        geo is not None, _nulls_first(geo["lat"] if geo else None), _nulls_first(geo["lon"] if geo else None),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cell_volume_matches_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = pq.read_table(os.path.join(path, "post_stream.parquet")).to_pylist()
    first = {}
    for r in rows:
        geo, place = r["geo"], r["place"]
        key = _delivery_key(r)
        if r["post_id"] not in first or key < first[r["post_id"]][0]:
            first[r["post_id"]] = (key, r["created_at_ms"], geo, place)
    counts = defaultdict(int)
    for _, ms, geo, place in first.values():
        if geo is not None:
            lat, lon = geo["lat"], geo["lon"]
        elif place is not None and place["ring"]:
            lat = sum(p["lat"] for p in place["ring"]) / len(place["ring"])
            lon = sum(p["lon"] for p in place["ring"]) / len(place["ring"])
        else:
            continue
        cell = _cell(lat, lon)
        if cell is None:
            continue
        start = ms - ms % 21_600_000
        day, rest = divmod(start, 86_400_000)
        cycle = (dt.date(1970, 1, 1) + dt.timedelta(days=day)).strftime("%Y%m%d") + f"{rest // 3_600_000:02d}"
        counts[(cycle, *cell)] += 1
    got = {(r.cycle, r.cell_y, r.cell_x): r.posts for r in grid_cell_post_volume(spark, path).collect()}
    assert got == dict(counts)
