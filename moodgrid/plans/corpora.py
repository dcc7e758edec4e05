"""Archive counts, parsers and the three labelled training corpora.

* polarity corpus: hand-labelled CSV lines, labels 0/4 scaled to 0.0/1.0;
* emoticon corpus: keyword-collected text lines, weakly labelled by emoticons;
* country corpus: the same with country and time, read from tar batches.

Jobs that write a table return it read back from storage; malformed input is
dropped and counted during the write (``DataFrame.observe``), never fatal.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodgrid.functions.text import clean_text, emoticon_label, is_marker_line, strip_retweet
from moodgrid.operators.dedupe import distinct_values
from moodgrid.session import work_path
from moodgrid.sources.archives import (
    parse_country_record,
    parse_geo_line,
    parse_happiness_line,
    parse_polarity_line,
    unpack_tar_record,
)
from moodgrid.sources.sinks import write_table
from moodgrid.sources.tables import archive_lines, spread_small
from moodgrid.sources.tar import read_tar_lines

log = logging.getLogger("moodgrid")


def _observed_write(spark: SparkSession, df: DataFrame, flag: str, path: str, what: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write the well-formed rows of ``df`` and log how many were malformed, in one pass."""
    obs = Observation(f"{what}_quality")
    observed = df.observe(obs, F.count(F.lit(1)).alias("lines"), F.count_if(~F.col(flag)).alias("malformed"))
    write_table(observed.where(F.col(flag)).drop(flag), path, partition_by)
    stats = obs.get
    log.info("%s: %s lines read, %s malformed and dropped", what, stats.get("lines"), stats.get("malformed"))
    return spark.read.parquet(path)


# ---------------------------------------------------------------- counters


def count_text_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived text lines, repeats and blanks included, without collector marker lines."""
    lines = archive_lines(spark, data_dir, "text_archive")
    return lines.agg(F.count_if(~is_marker_line("line")).alias("records"))


def count_country_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the tar-batched country archive (headers removed first), without marker lines."""
    lines = archive_lines(spark, data_dir, "country_archive")
    return lines.agg(F.count_if(~is_marker_line(unpack_tar_record("line"))).alias("records"))


def count_geo_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All archived geo lines, malformed and repeated ones included."""
    return archive_lines(spark, data_dir, "geo_archive").agg(F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------- line parsers


def unpack_country_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country archive lines as clean records: tar headers and NUL padding removed, nothing else."""
    lines = archive_lines(spark, data_dir, "country_archive")
    return lines.select("file", "line_no", unpack_tar_record("line").alias("record"))


def geo_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every geo line with its parsed fields and a well_formed flag."""
    return parse_geo_line(archive_lines(spark, data_dir, "geo_archive"))


def parsed_geo_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed geo lines as typed rows, repeats kept."""
    return geo_records(spark, data_dir).where("well_formed").select(
        "file", "line_no", "lat", "lon", "created_at_ms", "raw_text"
    )


def geo_posts(lines: DataFrame) -> DataFrame:
    """One copy of each distinct geo ``line``, parsed; malformed lines dropped."""
    return parse_geo_line(lines.select("line").distinct()).where("well_formed").select("lat", "lon", "created_at_ms", "raw_text")


def distinct_geo_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The :func:`geo_posts` of the geo archive."""
    return geo_posts(archive_lines(spark, data_dir, "geo_archive"))


def ingest_geo_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse geo lines into typed rows, writing them and counting the malformed ones."""
    parsed = geo_records(spark, data_dir).select(
        "file", "line_no", "lat", "lon", "created_at_ms", "raw_text", "well_formed"
    )
    return _observed_write(spark, parsed, "well_formed", work_path(spark, "tables", "geo_lines", data_dir), "geo archive")


def happiness_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported polarity points as typed rows with their file position; bad lines dropped."""
    parsed = parse_happiness_line(archive_lines(spark, data_dir, "happiness_lines"))
    return parsed.where("well_formed").select("file", "line_no", "lat", "lon", "cycle", "polarity")


def ingest_happiness_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return happiness_points(spark, data_dir)


def archive_malformed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive and file: all lines and the malformed ones the parsers drop."""
    country = parse_country_record(
        archive_lines(spark, data_dir, "country_archive").withColumn("record", unpack_tar_record("line"))
    ).select(F.lit("country").alias("archive"), "file", "well_formed")
    geo = geo_records(spark, data_dir).select(F.lit("geo").alias("archive"), "file", "well_formed")
    polarity = parse_polarity_line(archive_lines(spark, data_dir, "polarity_lines")).select(
        F.lit("polarity").alias("archive"), "file", "well_formed"
    )
    return (
        country.unionByName(geo).unionByName(polarity)
        .groupBy("archive", "file")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("well_formed")).alias("malformed"))
    )


# ---------------------------------------------------------------- corpora


def polarity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every polarity line parsed, with its label, split and a well_formed flag (neutral excluded)."""
    parsed = parse_polarity_line(archive_lines(spark, data_dir, "polarity_lines"))
    return parsed.select(
        "raw_text",
        (F.col("polarity") / 4).alias("label"),
        F.when(F.col("file").contains("/test"), F.lit("test")).otherwise(F.lit("train")).alias("split"),
        "well_formed",
        "polarity",
    )


def polarity_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The polarity corpus without writing it: raw_text, label, split; repeats kept."""
    rows = polarity_rows(spark, data_dir)
    return rows.where("well_formed").where(F.col("polarity") != 2).select("raw_text", "label", "split")


def polarity_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hand-labelled corpus partitioned by split (train/test) and return it."""
    rows = polarity_rows(spark, data_dir)
    rows = rows.where(~F.col("well_formed") | (F.col("polarity") != 2)).drop("polarity")
    path = work_path(spark, "tables", "polarity_corpus", data_dir)
    out = _observed_write(spark, rows, "well_formed", path, "polarity lines", partition_by=["split"])
    return out.select("raw_text", "label", "split")


def emoticon_texts(lines: DataFrame) -> DataFrame:
    """Distinct retweet-stripped texts of collected ``line`` rows with an emoticon label; marker lines dropped."""
    texts = distinct_values(spread_small(lines.select("line")), strip_retweet("line"), "raw_text")
    texts = texts.where(~is_marker_line("raw_text"))
    return texts.withColumn("label", emoticon_label("raw_text")).where(F.col("label").isNotNull())


def emoticon_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The :func:`emoticon_texts` of the text archive (no write)."""
    return emoticon_texts(archive_lines(spark, data_dir, "text_archive"))


def emoticon_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the emoticon-labelled corpus (raw_text, label) and return it."""
    path = work_path(spark, "tables", "emoticon_corpus", data_dir)
    write_table(emoticon_labelled(spark, data_dir), path)
    return spark.read.parquet(path)


def country_archive_lines(spark: SparkSession, data_dir: str, archives: str | None = None) -> DataFrame:
    """Records of the country archive table, or of the ``.tar.gz`` archives that match the pattern ``archives``."""
    if archives is not None:
        return read_tar_lines(spark, archives).select("line")
    return archive_lines(spark, data_dir, "country_archive").select("line")


def country_records(lines: DataFrame) -> DataFrame:
    """Distinct stripped country records (markers dropped), parsed, with a well_formed flag."""
    records = distinct_values(spread_small(lines.select("line")), strip_retweet(unpack_tar_record("line")), "record")
    records = records.where(~is_marker_line("record"))
    return parse_country_record(records)


def country_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country corpus without writing it: country_code, time_stamp, raw_text, label."""
    parsed = country_records(country_archive_lines(spark, data_dir)).where("well_formed")
    labelled = parsed.withColumn("label", emoticon_label("raw_text")).where(F.col("label").isNotNull())
    return labelled.select("country_code", "time_stamp", "raw_text", "label")


def country_corpus(spark: SparkSession, data_dir: str, archives: str | None = None) -> DataFrame:
    """Write the labelled country corpus and return it; malformed records are counted.

    The records come from the landed table, or from ``archives``, a pattern for ``.tar.gz`` files.
    """
    parsed = country_records(country_archive_lines(spark, data_dir, archives)).withColumn("label", emoticon_label("raw_text"))
    rows = parsed.where(~F.col("well_formed") | F.col("label").isNotNull()).select(
        "country_code", "time_stamp", "raw_text", "label", "well_formed"
    )
    path = work_path(spark, "tables", "country_corpus", data_dir)
    return _observed_write(spark, rows, "well_formed", path, "country records")


def clean_text_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: corpus rows, texts that clean to '' and distinct cleaned texts."""
    corpus = country_labelled(spark, data_dir).withColumn("clean", clean_text("raw_text"))
    return corpus.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("clean") == "").alias("empty_after_clean"),
        F.count_distinct("clean").alias("distinct_clean"),
    )


# ---------------------------------------------------------------- reference SQL
#
# The same results stated in DuckDB SQL over the landed tables registered as
# views under their own names; the tests compare each job with its statement.

DECIMAL_SQL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def sql_double(expr: str) -> str:
    """SQL for a finite double when the whole field is a decimal number, else null."""
    return (
        f"(case when regexp_full_match({expr}, '{DECIMAL_SQL_PATTERN}') and isfinite(try_cast({expr} as double)) "
        f"then try_cast({expr} as double) end)"
    )


def sql_long(expr: str) -> str:
    """SQL for a long when the whole field is a base-10 integer that fits, else null."""
    return f"(case when regexp_full_match({expr}, '[+-]?[0-9]+') then try_cast({expr} as bigint) end)"


SQL_MARKER_LINE = "(starts_with({x}, 'collected') or starts_with({x}, 'Collected'))"
SQL_TAR_RECORD = "rtrim(case when starts_with(line, 'collected-') then substr(line, 513) else line end, chr(0))"

TEXT_ARCHIVE_RECORDS_SQL = f"""
select count(*) filter (where not {SQL_MARKER_LINE.format(x="line")}) as records
from text_archive
"""

COUNTRY_ARCHIVE_RECORDS_SQL = f"""
select count(*) filter (where not {SQL_MARKER_LINE.format(x="r")}) as records
from (select {SQL_TAR_RECORD} as r from country_archive)
"""

GEO_ARCHIVE_LINES_SQL = "select count(*) as records from geo_archive"

UNPACKED_COUNTRY_RECORDS_SQL = f"select file, line_no, {SQL_TAR_RECORD} as record from country_archive"

PARSED_GEO_LINES_SQL = f"""
with f as (
  select file, line_no, line,
         regexp_matches(line, '^[^,]*,[^,]*,[^,]*,') as enough,
         split_part(line, ',', 1) as f_lat, split_part(line, ',', 2) as f_lon, split_part(line, ',', 3) as f_ms,
         regexp_extract(line, '^[^,]*,[^,]*,[^,]*,(.*)$', 1) as raw_text
  from geo_archive),
p as (
  select file, line_no, line, enough, raw_text,
         {sql_double("f_lat")} as lat, {sql_double("f_lon")} as lon, {sql_long("f_ms")} as created_at_ms
  from f)
select file, line_no, lat, lon, created_at_ms, raw_text
from p where enough and lat is not null and lon is not null and created_at_ms is not null
"""

PARSED_HAPPINESS_POINTS_SQL = f"""
with f as (select file, line_no, string_split(line, ',') as parts from happiness_lines),
p as (
  select file, line_no, len(parts) as n, {sql_double("parts[1]")} as lat, {sql_double("parts[2]")} as lon,
         parts[3] as cycle, {sql_double("parts[4]")} as polarity
  from f)
select file, line_no, lat, lon, cycle, polarity
from p
where n = 4 and lat is not null and lon is not null and regexp_full_match(cycle, '[0-9]{{10}}') and polarity is not null
"""

SQL_POLARITY_FIELDS = f"""
  select file, line, fields, fields[6] as raw_text, {sql_double("fields[1]")} as polarity,
         contains(line, '","') and list_bool_and(list_transform(fields, lambda x: x <> '')) as ok
  from (select file, line, list_transform(string_split(line, '","'), lambda x: replace(x, '"', '')) as fields
        from polarity_lines)
"""

POLARITY_CORPUS_SQL = f"""
select raw_text, polarity / 4 as label, case when contains(file, '/test') then 'test' else 'train' end as split
from ({SQL_POLARITY_FIELDS})
where ok and polarity is not null and polarity <> 2
"""

MALFORMED_LINES_SQL = f"""
with country as (
  select 'country' as archive, file,
         not regexp_matches({SQL_TAR_RECORD}, '(?s)\\|\\|.*\\|\\|') as bad
  from country_archive),
geo as (
  select 'geo' as archive, g.file, p.file is null as bad
  from geo_archive g left join ({PARSED_GEO_LINES_SQL}) p on p.file = g.file and p.line_no = g.line_no),
polarity as (
  select 'polarity' as archive, file, not (ok and polarity is not null) as bad from ({SQL_POLARITY_FIELDS}))
select archive, file, count(*) as lines, count(*) filter (where bad) as malformed
from (select * from country union all select * from geo union all select * from polarity)
group by archive, file
"""


def sql_strip_retweet(expr: str) -> str:
    """SQL: one leading 'RT' removed, then characters up to U+0020 trimmed at both ends."""
    return f"regexp_replace(regexp_replace({expr}, '^RT', ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _sql_any(expr: str, markers) -> str:
    return "(" + " or ".join(f"contains({expr}, '{m}')" for m in markers) + ")"


def sql_emoticon_label(expr: str) -> str:
    """SQL: 1.0 for only positive markers, 0.0 for only negative ones, else null."""
    from moodgrid.functions.lexicons import NEGATIVE_MARKERS, POSITIVE_MARKERS

    pos, neg = _sql_any(expr, POSITIVE_MARKERS), _sql_any(expr, NEGATIVE_MARKERS)
    return f"(case when {pos} and not {neg} then 1.0::double when {neg} and not {pos} then 0.0::double end)"


EMOTICON_CORPUS_SQL = f"""
select raw_text, label
from (select raw_text, {sql_emoticon_label("raw_text")} as label
      from (select distinct {sql_strip_retweet("line")} as raw_text from text_archive)
      where not {SQL_MARKER_LINE.format(x="raw_text")})
where label is not null
"""

SQL_COUNTRY_RECORDS = f"""
  select record,
         regexp_matches(record, '(?s)\\|\\|.*\\|\\|') as well_formed,
         split_part(record, '||', 1) as country_code,
         coalesce({sql_long("regexp_replace(split_part(record, '||', 2), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')")}, 0) as time_stamp,
         regexp_extract(record, '(?s)^(.*?)\\|\\|(.*?)\\|\\|(.*)$', 3) as raw_text
  from (select distinct {sql_strip_retweet(SQL_TAR_RECORD)} as record from country_archive)
  where not {SQL_MARKER_LINE.format(x="record")}
"""

COUNTRY_CORPUS_SQL = f"""
select country_code, time_stamp, raw_text, label
from (select *, {sql_emoticon_label("raw_text")} as label from ({SQL_COUNTRY_RECORDS}) where well_formed)
where label is not null
"""
