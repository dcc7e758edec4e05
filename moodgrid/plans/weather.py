"""Jobs that relate located posts to the six-hourly weather grid.

Located geo posts come from the geo archive (one copy per distinct line); the
weather grid is reduced to one row per (cycle_ms, y, x) before any join. Reports
that only need counts per grid node aggregate the posts per node first and join
the much smaller result, so neither the join nor a hot node grows with the
number of posts.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml import Pipeline
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodgrid.functions.lexicons import EUROPE_BOX, GRID_COLS, GRID_ROWS, WEATHER_METRICS
from moodgrid.functions.text import emoticon_label
from moodgrid.functions.time import CYCLE_MS, cycle_text, forecast_request_url
from moodgrid.operators.weather import GRID_KEYS, add_grid_keys, attach_weather, distinct_grid
from moodgrid.plans.corpora import PARSED_GEO_LINES_SQL, distinct_geo_posts, parsed_geo_lines, sql_double, sql_emoticon_label, sql_long
from moodgrid.plans.posts import SQL_FIRST_POSTS, SQL_RING_MEAN, located_post_points
from moodgrid.session import work_path
from moodgrid.sources.sinks import write_csv
from moodgrid.sources.tables import weather_grid

# First cycle of the study span (2026-03-02 00:00 UTC) and its length in cycles.
SPAN_START_MS = 1_772_409_600_000
SPAN_CYCLES = 120

WEATHER_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("created_at_ms", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
    ]
)


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located post (once) with its cycle, grid node and weather; unmatched posts keep nulls."""
    pts = located_post_points(spark, data_dir)
    joined = attach_weather(pts, weather_grid(spark, data_dir))
    return joined.select("post_id", "lat", "lon", "cycle_ms", "y", "x", *WEATHER_METRICS)


def cycle_post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located posts per six-hour cycle and how many of them have weather.

    Posts are counted per grid key before the join, so only one row per
    (cycle, node) meets the grid.
    """
    keyed = add_grid_keys(located_post_points(spark, data_dir))
    per_key = keyed.groupBy(*GRID_KEYS).agg(F.count(F.lit(1)).alias("n"))
    grid = distinct_grid(weather_grid(spark, data_dir), ["temperature"])
    joined = per_key.join(grid, list(GRID_KEYS), "left")
    return joined.groupBy("cycle_ms").agg(
        F.sum("n").alias("located"),
        F.sum(F.when(F.col("temperature").isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("with_weather"),
    )


def weather_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct forecast requests (one per six-hour cycle) the parsed geo posts need, with their counts."""
    lines = parsed_geo_lines(spark, data_dir)
    per_cycle = lines.groupBy(cycle_text("created_at_ms").alias("cycle")).agg(
        F.min("created_at_ms").alias("_t"), F.count(F.lit(1)).alias("posts")
    )
    return per_cycle.select("cycle", forecast_request_url("_t", EUROPE_BOX).alias("url"), "posts")


def grid_cycle_audit(
    spark: SparkSession, data_dir: str, span_start_ms: int = SPAN_START_MS, cycles: int = SPAN_CYCLES
) -> DataFrame:
    """Per cycle of the span (missing cycles included): rows, distinct nodes, null humidity, completeness."""
    grid = weather_grid(spark, data_dir)
    per_cycle = grid.groupBy("cycle_ms").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("y", "x").alias("nodes"),
        F.count_if(F.col("humidity").isNull()).alias("null_humidity"),
        F.count_if(F.col("temperature").isNull() | F.col("pressure").isNull() | F.col("humidity").isNull()).alias("_null_any"),
    )
    span = spark.range(cycles).select((F.lit(span_start_ms) + F.col("id") * CYCLE_MS).alias("cycle_ms"))
    joined = span.join(per_cycle, "cycle_ms", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "cycle_ms",
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("nodes", zero).alias("nodes"),
        F.coalesce("null_humidity", zero).alias("null_humidity"),
        ((F.coalesce(F.col("nodes"), zero) == GRID_ROWS * GRID_COLS) & (F.coalesce(F.col("_null_any"), zero) == 0)).alias(
            "complete"
        ),
    )


def _between(metric: str) -> Column:
    """The metric's own value, or one on the line between its nearest known values in time at the same node."""
    node = Window.partitionBy("y", "x")
    known = F.when(F.col(metric).isNotNull(), F.struct(F.col("cycle_ms").alias("at"), F.col(metric).alias("value")))
    # Both look back, one of them in reversed time: a frame that looks ahead is computed anew for each row.
    before, after = (F.last(known, ignorenulls=True).over(node.orderBy(time).rowsBetween(Window.unboundedPreceding, -1)) for time in ("cycle_ms", F.desc("cycle_ms")))
    way = (F.col("cycle_ms") - before["at"]) / (after["at"] - before["at"])
    return F.coalesce(F.col(metric), before["value"] + way * (after["value"] - before["value"]), before["value"], after["value"])


def fill_weather_gaps(spark: SparkSession, data_dir: str, span_start_ms: int = SPAN_START_MS, cycles: int = SPAN_CYCLES) -> DataFrame:
    """The grid with a row for every node and cycle of the span, missing values drawn from the node's own neighbouring cycles.

    Between two known values lies a straight line; before the first and after the last, the value stays. A node
    has one row per cycle, so its history fits one task. ``filled`` marks rows with a drawn value.
    """
    last_ms = span_start_ms + (cycles - 1) * CYCLE_MS
    span = F.sequence(F.lit(span_start_ms), F.lit(last_ms), F.lit(CYCLE_MS))
    grid = distinct_grid(weather_grid(spark, data_dir).where(F.array_contains(span, F.col("cycle_ms"))))
    every = grid.select("y", "x").distinct().select(F.explode(span).alias("cycle_ms"), "y", "x")
    rows = every.join(grid, list(GRID_KEYS), "left")
    full = rows.select(*GRID_KEYS, *WEATHER_METRICS, *[_between(m).alias(f"full_{m}") for m in WEATHER_METRICS])
    drawn = [F.col(m).isNull() & F.col(f"full_{m}").isNotNull() for m in WEATHER_METRICS]
    return full.select(*GRID_KEYS, *[F.col(f"full_{m}").alias(m) for m in WEATHER_METRICS], reduce(or_, drawn).alias("filled"))


def labelled_geo_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed geo lines with an emoticon label (rows with both or neither dropped)."""
    rows = distinct_geo_posts(spark, data_dir).withColumn("label", emoticon_label("raw_text"))
    return rows.where(F.col("label").isNotNull())


def _labelled_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = add_grid_keys(labelled_geo_posts(spark, data_dir))
    return keyed.groupBy(*GRID_KEYS).agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("label") == 1.0).alias("positive")
    )


def grid_node_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled geo posts per grid node and cycle, next to that node's weather (unmatched keys dropped)."""
    per_key = _labelled_per_key(spark, data_dir)
    grid = distinct_grid(weather_grid(spark, data_dir))
    return per_key.join(grid, list(GRID_KEYS), "inner").select(*GRID_KEYS, "labelled", "positive", *WEATHER_METRICS)


def node_sentiment_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid node: how the positive share and the temperature changed since the cycle just before.

    Only nodes with labelled posts and weather in both cycles have a row; a gap is never bridged.
    """
    rows = grid_node_sentiment(spark, data_dir).withColumn("share", F.col("positive") / F.col("labelled"))
    history = Window.partitionBy("y", "x").orderBy("cycle_ms")
    before = F.lag(F.struct("cycle_ms", "labelled", "share", "temperature")).over(history)
    paired = rows.withColumn("before", before).where(F.col("before.cycle_ms") == F.col("cycle_ms") - CYCLE_MS)
    return paired.select(
        *GRID_KEYS, "labelled", F.col("before.labelled").alias("previous_labelled"), "share", F.col("before.share").alias("previous_share"),
        (F.col("share") - F.col("before.share")).alias("share_change"), (F.col("temperature") - F.col("before.temperature")).alias("temperature_change"),
    )


def temperature_band_sentiment(spark: SparkSession, data_dir: str, band_k: float = 2.0) -> DataFrame:
    """Positive share of labelled geo posts per two-kelvin temperature band."""
    per_key = _labelled_per_key(spark, data_dir)
    grid = distinct_grid(weather_grid(spark, data_dir), ["temperature"]).where(F.col("temperature").isNotNull())
    joined = per_key.join(grid, list(GRID_KEYS), "inner")
    band = (F.lit(band_k) * F.floor(F.col("temperature") / F.lit(band_k))).cast("double")
    counts = joined.groupBy(band.alias("band")).agg(F.sum("labelled").alias("labelled"), F.sum("positive").alias("positive"))
    return counts.select("band", "labelled", "positive", (F.col("positive") / F.col("labelled")).alias("share"))


def emoticon_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between the emoticon label and each weather metric, over rows where it is known.

    A node's weather is the same for all its posts, so the sums behind r come
    from per-node counts: n posts and s positive labels per (cycle, node) give
    sum(l) = s, sum(l^2) = s, sum(m) = n m, sum(m^2) = n m^2 and sum(l m) = s m.
    Only one row per node meets the grid, and a hot node is collapsed before
    the join. Correlation is null when either side is constant.
    """
    per_key = _labelled_per_key(spark, data_dir)
    joined = per_key.join(distinct_grid(weather_grid(spark, data_dir)), list(GRID_KEYS), "inner")
    sums = []
    for m in WEATHER_METRICS:
        known, v = F.col(m).isNotNull(), F.col(m)
        # Doubles, for the products of counts below would overflow an integer with billions of posts.
        labelled, positive = F.col("labelled").cast("double"), F.col("positive").cast("double")
        sums += [
            F.sum(F.when(known, labelled).otherwise(F.lit(0.0))).alias(f"{m}_n"),
            F.sum(F.when(known, positive).otherwise(F.lit(0.0))).alias(f"{m}_sl"),
            F.sum(F.when(known, labelled * v)).alias(f"{m}_sm"),
            F.sum(F.when(known, labelled * v * v)).alias(f"{m}_smm"),
            F.sum(F.when(known, positive * v)).alias(f"{m}_slm"),
        ]
    # One pass computes every metric's sums; the row is then unpivoted.
    totals = joined.agg(*sums)
    per_metric = []
    for m in WEATHER_METRICS:
        n, sl, sm, smm, slm = (F.col(f"{m}_{x}") for x in ("n", "sl", "sm", "smm", "slm"))
        cov = n * slm - sl * sm
        var_l = n * sl - sl * sl
        var_m = n * smm - sm * sm
        # A constant metric leaves only rounding noise in var_m: treat it as zero.
        varies = var_m > F.lit(1e-12) * n * smm
        r = F.when((var_l > 0) & varies, cov / F.sqrt(var_l.cast("double") * var_m))
        per_metric.append(F.struct(F.lit(m).alias("metric"), F.coalesce(n, F.lit(0)).cast("bigint").alias("rows"), r.alias("correlation")))
    return totals.select(F.explode(F.array(*per_metric)).alias("s")).select("s.*")


def weather_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct geo posts with the weather at their cycle and node; the text is dropped, so rows may repeat."""
    rows = attach_weather(distinct_geo_posts(spark, data_dir), weather_grid(spark, data_dir))
    return rows.select("lat", "lon", "created_at_ms", *WEATHER_METRICS)


def export_weather(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Write the weather at each located geo post as headerless CSV and return the export."""
    path = work_path(spark, "exports", "weather", data_dir)
    write_csv(weather_export_rows(spark, data_dir), path, single_file)
    return spark.read.schema(WEATHER_EXPORT_SCHEMA).csv(path)


def scale_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported weather rows with all metrics known, each metric scaled to [0, 1] by its min and max.

    A metric whose min equals its max scales to 0.5. The rows are those of
    the written weather export, so the join behind them runs once and both the
    scaler fit and the scaling read the small export.
    """
    rows = export_weather(spark, data_dir).dropna(subset=list(WEATHER_METRICS))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(WEATHER_METRICS), outputCol="_raw"),
            MinMaxScaler(inputCol="_raw", outputCol="_scaled"),
        ]
    ).fit(rows)
    scaled = model.transform(rows).withColumn("_s", vector_to_array("_scaled"))
    return scaled.select("lat", "lon", "created_at_ms", *[F.col("_s")[i].alias(m) for i, m in enumerate(WEATHER_METRICS)])



# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements of the same results over the landed tables as views.

SQL_CYCLE_START = "({t} - (({t} % 21600000) + 21600000) % 21600000)"

GRID_CYCLE_AUDIT_SQL = f"""
with span as (select {SPAN_START_MS} + i * {CYCLE_MS} as cycle_ms from range({SPAN_CYCLES}) t(i)),
g as (
  select cycle_ms, count(*) as rows, count(distinct y::varchar || ',' || x::varchar) as nodes,
         count(*) filter (where humidity is null) as null_humidity,
         count(*) filter (where temperature is null or pressure is null or humidity is null) as null_any
  from weather_grid group by cycle_ms)
select s.cycle_ms, coalesce(g.rows, 0) as rows, coalesce(g.nodes, 0) as nodes,
       coalesce(g.null_humidity, 0) as null_humidity,
       coalesce(g.nodes, 0) = {GRID_ROWS * GRID_COLS} and coalesce(g.null_any, 0) = 0 as complete
from span s left join g on g.cycle_ms = s.cycle_ms
"""

SQL_KNOWN_METRIC = (
    "(select cycle_ms as at_{m}_{side}, y, x, {m} as {m}_{side} from grid where {m} is not null)"
)


def _sql_filled(metric: str) -> str:
    """SQL: the metric from the rows before and after, as joined below."""
    return (
        f"coalesce(g.{metric}, {metric}_b + (r.cycle_ms - at_{metric}_b) / (at_{metric}_a - at_{metric}_b) * ({metric}_a - {metric}_b), "
        f"{metric}_b, {metric}_a)"
    )


def _sql_neighbours(metric: str) -> str:
    before, after = (SQL_KNOWN_METRIC.format(m=metric, side=side) for side in "ba")
    return f"""
asof left join {before} b_{metric} on b_{metric}.y = r.y and b_{metric}.x = r.x and r.cycle_ms >= at_{metric}_b
asof left join {after} a_{metric} on a_{metric}.y = r.y and a_{metric}.x = r.x and r.cycle_ms <= at_{metric}_a"""


FILLED_GRID_SQL = f"""
with span as (select {SPAN_START_MS} + i * {CYCLE_MS} as cycle_ms from range({SPAN_CYCLES}) t(i)),
grid as (select distinct cycle_ms, y, x, temperature, pressure, humidity from weather_grid where cycle_ms in (from span)),
r as (select cycle_ms, y, x from span, (select distinct y, x from grid)),
filled as (
  select r.cycle_ms, r.y, r.x, {", ".join(f"g.{m} as own_{m}, {_sql_filled(m)} as {m}" for m in WEATHER_METRICS)}
  from r left join grid g on g.cycle_ms = r.cycle_ms and g.y = r.y and g.x = r.x {"".join(_sql_neighbours(m) for m in WEATHER_METRICS)})
select cycle_ms, y, x, temperature, pressure, humidity,
       {" or ".join(f"(own_{m} is null and {m} is not null)" for m in WEATHER_METRICS)} as filled
from filled
"""

WEATHER_MANIFEST_SQL = f"""
select strftime(epoch_ms(c), '%Y%m%d%H') as cycle,
       'http://nomads.ncep.noaa.gov/cgi-bin/filter_gfs_0p25.pl?file=gfs.t' || strftime(epoch_ms(c), '%H')
       || 'z.pgrb2.0p25.f000&lev_2_m_above_ground=on&lev_surface=on&var_PRES=on&var_TMP=on&var_RH=on&subregion='
       || '&leftlon=-27&rightlon=45&toplat=73&bottomlat=33&dir=%2Fgfs.' || strftime(epoch_ms(c), '%Y%m%d%H') as url,
       count(*) as posts
from (select {SQL_CYCLE_START.format(t="created_at_ms")} as c from ({PARSED_GEO_LINES_SQL}))
group by c
"""

POST_WEATHER_SQL = f"""
with l as (
  select post_id, created_at_ms, {SQL_RING_MEAN.format(c="lat")} as lat, {SQL_RING_MEAN.format(c="lon")} as lon
  from {SQL_FIRST_POSTS.format(where="")}),
k as (
  select post_id, lat, lon, {SQL_CYCLE_START.format(t="created_at_ms")} as cycle_ms,
         cast(floor(lat - 33 + 0.5) as bigint) as y, cast(floor(lon + 27 + 0.5) as bigint) as x
  from l where lat is not null),
g as (select distinct cycle_ms, y, x, temperature, pressure, humidity from weather_grid)
select k.post_id, k.lat, k.lon, k.cycle_ms, k.y, k.x, g.temperature, g.pressure, g.humidity
from k left join g on g.cycle_ms = k.cycle_ms and g.y = k.y and g.x = k.x
"""

CYCLE_POST_VOLUME_SQL = f"""
select cycle_ms, count(*) as located, count(temperature) as with_weather
from ({POST_WEATHER_SQL})
group by cycle_ms
"""

SQL_DISTINCT_GEO_POSTS = f"""
  select lat, lon, created_at_ms, raw_text
  from (select {sql_double("split_part(line, ',', 1)")} as lat, {sql_double("split_part(line, ',', 2)")} as lon,
               {sql_long("split_part(line, ',', 3)")} as created_at_ms,
               regexp_extract(line, '^[^,]*,[^,]*,[^,]*,(.*)$', 1) as raw_text,
               regexp_matches(line, '^[^,]*,[^,]*,[^,]*,') as enough
        from (select distinct line from geo_archive))
  where enough and lat is not null and lon is not null and created_at_ms is not null
"""

SQL_GEO_WEATHER = f"""
  select p.*, g.temperature, g.pressure, g.humidity, k_cycle as cycle_ms, k_y as y, k_x as x
  from (select *, {SQL_CYCLE_START.format(t="created_at_ms")} as k_cycle,
               cast(floor(lat - 33 + 0.5) as bigint) as k_y, cast(floor(lon + 27 + 0.5) as bigint) as k_x
        from ({{rows}})) p
  left join (select distinct cycle_ms, y, x, temperature, pressure, humidity from weather_grid) g
    on g.cycle_ms = p.k_cycle and g.y = p.k_y and g.x = p.k_x
"""

SQL_LABELLED_GEO = f"""
  select * from (select *, {sql_emoticon_label("raw_text")} as label from ({SQL_DISTINCT_GEO_POSTS})) where label is not null
"""

WEATHER_EXPORT_SQL = f"""
select lat, lon, created_at_ms, temperature, pressure, humidity
from ({SQL_GEO_WEATHER.format(rows=SQL_DISTINCT_GEO_POSTS)})
"""

GRID_NODE_SENTIMENT_SQL = f"""
with p as (
  select label, {SQL_CYCLE_START.format(t="created_at_ms")} as cycle_ms,
         cast(floor(lat - 33 + 0.5) as bigint) as y, cast(floor(lon + 27 + 0.5) as bigint) as x
  from ({SQL_LABELLED_GEO})),
g as (select distinct cycle_ms, y, x, temperature, pressure, humidity from weather_grid)
select g.cycle_ms, g.y, g.x, count(*) as labelled, count(*) filter (where p.label = 1.0) as positive,
       any_value(g.temperature) as temperature, any_value(g.pressure) as pressure, any_value(g.humidity) as humidity
from p join g on g.cycle_ms = p.cycle_ms and g.y = p.y and g.x = p.x
group by g.cycle_ms, g.y, g.x
"""

NODE_SENTIMENT_CHANGE_SQL = f"""
with nodes as ({GRID_NODE_SENTIMENT_SQL})
select a.cycle_ms, a.y, a.x, a.labelled, b.labelled as previous_labelled, a.positive / a.labelled as share,
       b.positive / b.labelled as previous_share, a.positive / a.labelled - b.positive / b.labelled as share_change,
       a.temperature - b.temperature as temperature_change
from nodes a join nodes b on b.y = a.y and b.x = a.x and b.cycle_ms = a.cycle_ms - 21600000
"""

TEMPERATURE_BAND_SQL = f"""
select 2 * floor(temperature / 2) as band, count(*) as labelled, count(*) filter (where label = 1.0) as positive,
       (count(*) filter (where label = 1.0))::double / count(*) as share
from ({SQL_GEO_WEATHER.format(rows=SQL_LABELLED_GEO)})
where temperature is not null
group by 1
"""

WEATHER_CORRELATION_SQL = f"""
with r as ({SQL_GEO_WEATHER.format(rows=SQL_LABELLED_GEO)})
select 'temperature' as metric, count(temperature) as rows, corr(label, temperature) as correlation from r
union all
select 'pressure', count(pressure), corr(label, pressure) from r
union all
select 'humidity', count(humidity), corr(label, humidity) from r
"""
