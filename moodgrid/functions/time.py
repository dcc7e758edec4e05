"""Column expressions for epoch-millisecond times and six-hour weather cycles.

All results are in UTC whatever the session time zone, because they are
computed from whole days and hours of the epoch instead of from a rendered
timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodgrid.functions.lexicons import EUROPE_BOX, FORECAST_URL_BASE, Box

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
CYCLE_MS = 21_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cycle_start_ms(ms: Column | str) -> Column:
    """Start of the six-hour cycle (00, 06, 12 or 18 UTC) holding an epoch-ms time."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(CYCLE_MS))


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-ms time (floor division, so times before 1970 work)."""
    ms = _col(ms)
    days = F.floor(ms / F.lit(DAY_MS)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ms: Column | str) -> Column:
    """UTC hour of day (0-23) of an epoch-ms time."""
    return (F.pmod(_col(ms), F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")


def cycle_text(ms: Column | str) -> Column:
    """Six-hour cycle of an epoch-ms time as yyyyMMddHH in UTC."""
    start = cycle_start_ms(ms)
    return F.concat(F.date_format(utc_day(start), "yyyyMMdd"), F.lpad(utc_hour(start).cast("string"), 2, "0"))


def frame_title(cycle: Column | str) -> Column:
    """Map frame title of a yyyyMMddHH cycle, e.g. '2026-03-02 H06'."""
    c = _col(cycle)
    return F.concat(
        F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"),
        F.substring(c, 7, 2), F.lit(" H"), F.substring(c, 9, 2),
    )


def forecast_request_url(ms: Column | str, box: Box = EUROPE_BOX, base: str = FORECAST_URL_BASE) -> Column:
    """Forecast-filter request for the cycle holding an epoch-ms time.

    Box edges are truncated toward zero, as whole degrees.
    """
    start = cycle_start_ms(ms)
    hh = F.lpad(utc_hour(start).cast("string"), 2, "0")
    day = F.date_format(utc_day(start), "yyyyMMdd")
    fixed = (
        "&lev_2_m_above_ground=on&lev_surface=on&var_PRES=on&var_TMP=on&var_RH=on&subregion="
        f"&leftlon={int(box.west)}&rightlon={int(box.east)}"
        f"&toplat={int(box.north)}&bottomlat={int(box.south)}&dir=%2Fgfs."
    )
    return F.concat(
        F.lit(f"{base}?file=gfs.t"), hh, F.lit("z.pgrb2.0p25.f000"), F.lit(fixed), day, hh,
    )
