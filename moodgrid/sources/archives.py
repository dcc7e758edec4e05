"""Parsers for the line archives the collectors and exporters write.

Each parser adds typed columns and a ``well_formed`` flag rather than failing
on bad input, so jobs can drop malformed lines and report how many there were.
Numbers must look like numbers in full: ``NaN``, ``null``, a letter O in a
time or an empty field make a line malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgrid.functions.lexicons import TAR_HEADER_CHARS, TAR_MEMBER_PREFIX
from moodgrid.functions.text import trim_blanks

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
LONG_PATTERN = r"^[+-]?[0-9]+$"
CYCLE_PATTERN = r"^[0-9]{10}$"


def parse_double(field: Column) -> Column:
    """A finite double when the whole field is a decimal number, else null."""
    value = F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_long(field: Column) -> Column:
    """A long when the whole field is a base-10 integer that fits, else null."""
    return F.when(field.rlike(LONG_PATTERN), field.try_cast("bigint"))


def parse_long_or_zero(field: Column) -> Column:
    """The blank-trimmed field as a base-10 long, or 0 when it is not one."""
    return F.coalesce(parse_long(trim_blanks(field)), F.lit(0).cast("bigint"))


# ---------------------------------------------------------------- tar lines


def unpack_tar_record(line: Column | str = "line") -> Column:
    """Record text of a line read from a tar archive as plain text.

    A tar member starts with a 512-character header glued in front of its first
    record; the archive ends in NUL padding. Both are removed so the first
    record of each member is kept.
    """
    line = F.col(line) if isinstance(line, str) else line
    body = F.when(
        line.startswith(TAR_MEMBER_PREFIX), F.substring(line, TAR_HEADER_CHARS + 1, 1 << 30)
    ).otherwise(line)
    return F.regexp_replace(body, r"\x00+\z", "")


# ---------------------------------------------------------------- country lines


def parse_country_record(df: DataFrame, record: str = "record") -> DataFrame:
    """Split ``ISO3||epoch_ms||text`` at the first two separators.

    Adds country_code, time_stamp (0 when the time is not a number), raw_text and
    well_formed (false with fewer than two separators). Text holding ``||`` or
    ending in ``|`` stays whole.
    """
    parts = F.split(F.col(record), r"\|\|", 3)
    return (
        df.withColumn("_parts", parts)
        .withColumn("well_formed", F.size("_parts") == 3)
        .withColumn("country_code", F.get(F.col("_parts"), 0))
        .withColumn("time_stamp", parse_long_or_zero(F.get(F.col("_parts"), 1)))
        .withColumn("raw_text", F.get(F.col("_parts"), 2))
        .drop("_parts")
    )


def format_country_line(iso3: Column, created_at_ms: Column, text: Column) -> Column:
    """``iso3||epoch_ms||text``; a null code is written as ''."""
    return F.concat_ws("||", F.coalesce(iso3, F.lit("")), created_at_ms.cast("string"), text)


# ---------------------------------------------------------------- geo lines


def parse_geo_line(df: DataFrame, line: str = "line") -> DataFrame:
    """Split ``lat,lon,epoch_ms,text`` at the first three commas.

    Adds lat, lon, created_at_ms, raw_text (commas kept) and well_formed: at least
    three commas, finite coordinates and a base-10 time.
    """
    parts = F.split(F.col(line), ",", 4)
    lat = parse_double(F.get(F.col("_parts"), 0))
    lon = parse_double(F.get(F.col("_parts"), 1))
    ms = parse_long(F.get(F.col("_parts"), 2))
    return (
        df.withColumn("_parts", parts)
        .withColumn("lat", lat)
        .withColumn("lon", lon)
        .withColumn("created_at_ms", ms)
        .withColumn("raw_text", F.get(F.col("_parts"), 3))
        .withColumn(
            "well_formed",
            (F.size("_parts") == 4)
            & F.col("lat").isNotNull()
            & F.col("lon").isNotNull()
            & F.col("created_at_ms").isNotNull(),
        )
        .drop("_parts")
    )


def plain_decimal(value: Column) -> Column:
    """A double as its shortest round-trip digits in plain decimal notation.

    Spark writes doubles below 1e-3 or from 1e7 in magnitude in scientific
    notation (``5.0E-4``); those are expanded to plain digits (``0.0005``).
    """
    text = value.cast("string")
    parts = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(text, parts, 1)
    digits = F.regexp_replace(F.concat(F.regexp_extract(text, parts, 2), F.regexp_extract(text, parts, 3)), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exponent = F.regexp_extract(text, parts, 4).cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.length(digits) - 1 <= exponent
    large = F.when(
        whole, F.concat(sign, digits, F.repeat(F.lit("0"), exponent - F.length(digits) + 1), F.lit(".0"))
    ).otherwise(F.concat(sign, F.substr(digits, F.lit(1), exponent + 1), F.lit("."), F.substr(digits, exponent + 2)))
    return F.when(~text.contains("E"), text).when(exponent < 0, small).otherwise(large)


def format_geo_line(lat: Column, lon: Column, created_at_ms: Column, text: Column) -> Column:
    """``lat,lon,epoch_ms,text`` with the numbers in their shortest plain decimal form."""
    return F.concat_ws(",", plain_decimal(lat), plain_decimal(lon), created_at_ms.cast("string"), text)


# ---------------------------------------------------------------- polarity CSV


def parse_polarity_line(df: DataFrame, line: str = "line") -> DataFrame:
    """Parse a quoted polarity record (polarity, id, date, query, user, text).

    Fields are split at every ``","`` and stripped of quotes, so text holding an
    embedded ``","`` is cut there. Adds polarity, raw_text (field 5, null when
    the record is shorter) and well_formed: the separator occurs, no field is
    empty and field 0 is a number.
    """
    fields = F.transform(F.split(F.col(line), '","'), lambda f: F.replace(f, F.lit('"'), F.lit("")))
    return (
        df.withColumn("_fields", fields)
        .withColumn("polarity", parse_double(F.get(F.col("_fields"), 0)))
        .withColumn("raw_text", F.get(F.col("_fields"), 5))
        .withColumn(
            "well_formed",
            F.col(line).contains('","')
            & F.forall("_fields", lambda f: f != F.lit(""))
            & F.col("polarity").isNotNull(),
        )
        .drop("_fields")
    )


# ---------------------------------------------------------------- happiness CSV


def parse_happiness_line(df: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``lat,lon,yyyyMMddHH,polarity``: exactly four fields, three numbers and a cycle."""
    parts = F.split(F.col(line), ",")
    return (
        df.withColumn("_parts", parts)
        .withColumn("lat", parse_double(F.get(F.col("_parts"), 0)))
        .withColumn("lon", parse_double(F.get(F.col("_parts"), 1)))
        .withColumn("cycle", F.get(F.col("_parts"), 2))
        .withColumn("polarity", parse_double(F.get(F.col("_parts"), 3)))
        .withColumn(
            "well_formed",
            (F.size("_parts") == 4)
            & F.col("lat").isNotNull()
            & F.col("lon").isNotNull()
            & F.coalesce(F.col("cycle").rlike(CYCLE_PATTERN), F.lit(False))
            & F.col("polarity").isNotNull(),
        )
        .drop("_parts")
    )
