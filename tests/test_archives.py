"""Archive line parsers, tar unpacking and the corpus rules built on them."""

from __future__ import annotations

import io
import os
import tarfile

from pyspark.sql import functions as F

from moodgrid.sources.archives import (
    format_country_line,
    format_geo_line,
    parse_country_record,
    parse_geo_line,
    parse_happiness_line,
    parse_polarity_line,
    unpack_tar_record,
)
from moodgrid.sources.tar import read_tar_lines


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_polarity_lines(spark):
    # Made-up corpus lines in the six-field quoted layout.
    rows = parse_polarity_line(
        lines_df(
            spark,
            [
                '"4","1","d","q","u","say ""hi"" now"',
                '"4","1","d","q","u",""',
                '"0","1","d","q","u","bad","extra"',
                '"x","1","d","q","u","text"',
                "4,1,d,q,u,unquoted",
                '"4","short"',
            ],
        )
    ).collect()
    assert (rows[0].well_formed, rows[0].raw_text, rows[0].polarity) == (True, "say hi now", 4.0)
    assert rows[1].well_formed is False
    assert (rows[2].well_formed, rows[2].raw_text) == (True, "bad")
    assert rows[3].well_formed is False
    assert rows[4].well_formed is False
    assert (rows[5].well_formed, rows[5].raw_text) == (True, None)


def test_country_records(spark):
    df = parse_country_record(
        lines_df(spark, ["GBR||1||a :)||b", "GBR||x||a :)", "||1||a :)", "a :)", "FRA|| 12 ||t|"]).withColumnRenamed("line", "record")
    )
    got = [(r.well_formed, r.country_code, r.time_stamp, r.raw_text) for r in df.collect()]
    assert got[0] == (True, "GBR", 1, "a :)||b")
    assert got[1] == (True, "GBR", 0, "a :)")
    assert got[2] == (True, "", 1, "a :)")
    assert got[3][0] is False
    assert got[4] == (True, "FRA", 12, "t|")


def test_tar_header_and_padding(spark):
    header = "collected-1.text/part-00000" + "\x00" * (512 - len("collected-1.text/part-00000"))
    df = lines_df(spark, [header + "GBR||1||hi\x00\x00", "ESP||2||yo", "\x00\x00\x00", "collected stuff"])
    got = [r[0] for r in df.select(unpack_tar_record("line")).collect()]
    assert got == ["GBR||1||hi", "ESP||2||yo", "", "collected stuff"]


def test_geo_lines(spark):
    df = parse_geo_line(
        lines_df(
            spark,
            [
                "48.85,2.35,1451606400000,cold, but lovely",
                "48.85,2.35,1451606400000",
                "NaN,1,2,x",
                "null,null,wind",
                "51.4;10.6;1772429849279;x",
                "44.2,25.5,17730000000O0,ok",
                ",,,text",
                "1.5e1,-2,3,",
            ],
        )
    )
    got = [(r.well_formed, r.lat, r.lon, r.created_at_ms, r.raw_text) for r in df.collect()]
    assert got[0] == (True, 48.85, 2.35, 1451606400000, "cold, but lovely")
    assert [g[0] for g in got[1:7]] == [False] * 6
    assert got[7] == (True, 15.0, -2.0, 3, "")


def test_happiness_lines(spark):
    df = parse_happiness_line(lines_df(spark, ["48.85,2.35,2016010100,0.91", "48.85,2.35,20160101,0.9", "1,2,2016010100,0.5,9"]))
    got = [(r.well_formed, r.cycle, r.polarity) for r in df.collect()]
    assert got == [(True, "2016010100", 0.91), (False, "20160101", 0.9), (False, "2016010100", 0.5)]


def test_format_then_parse_round_trip(spark):
    df = spark.createDataFrame([(51.5063, -0.1271, 1451606400000, "a, b")], "lat double, lon double, ms bigint, text string")
    geo = df.select(format_geo_line(F.col("lat"), F.col("lon"), F.col("ms"), F.col("text")).alias("line"))
    back = parse_geo_line(geo).first()
    assert (back.lat, back.lon, back.created_at_ms, back.raw_text) == (51.5063, -0.1271, 1451606400000, "a, b")
    country = df.select(format_country_line(F.lit("GBR"), F.col("ms"), F.col("text")).alias("record"))
    back = parse_country_record(country).first()
    assert (back.country_code, back.time_stamp, back.raw_text) == ("GBR", 1451606400000, "a, b")


def test_read_tar_lines(spark, tmp_path):
    """Members are unpacked, so a member's first line is not glued to its header."""
    path = tmp_path / "batch.tar.gz"
    with tarfile.open(path, "w:gz") as tar:
        for name, body in [("collected-1/part-00000", "GBR||1||a :)\nFRA||2||b :(\n"), ("collected-1/part-00001", "DEU||3||c\r\nESP||4||d")]:
            data = body.encode("utf-8")
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    rows = read_tar_lines(spark, os.path.join(str(tmp_path), "*.tar.gz")).orderBy("member", "line_no").collect()
    assert [(r.member, r.line_no, r.line) for r in rows] == [
        ("collected-1/part-00000", 1, "GBR||1||a :)"),
        ("collected-1/part-00000", 2, "FRA||2||b :("),
        ("collected-1/part-00001", 1, "DEU||3||c"),
        ("collected-1/part-00001", 2, "ESP||4||d"),
    ]


def _pack(path, members):
    with tarfile.open(path, "w:gz") as tar:
        for name, body in members:
            info = tarfile.TarInfo(name)
            info.size = len(body)
            tar.addfile(info, io.BytesIO(body))


def test_several_archives_and_odd_members(spark, tmp_path):
    _pack(tmp_path / "a.tar.gz", [("n" * 180, b"long name\n\n"), ("empty", b""), ("bytes", b"\xff\x00|\r")])
    _pack(tmp_path / "b.tar.gz", [("many", b"".join(b"line %d\n" % i for i in range(25_000)))])
    rows = read_tar_lines(spark, str(tmp_path / "*.tar.gz"))
    few = rows.where("member <> 'many'").orderBy("member", "line_no").collect()
    assert [(r.member[:5], r.line_no, r.line) for r in few] == [("bytes", 1, "\ufffd\x00|"), ("nnnnn", 1, "long name"), ("nnnnn", 2, "")]
    many = rows.where("member = 'many'")
    assert many.count() == many.where(F.concat(F.lit("line "), F.col("line_no") - 1) == F.col("line")).count() == 25_000


def test_an_archive_is_read_as_its_lines_are_needed():
    from moodgrid.sources.tar import _archive_lines

    packed = io.BytesIO()
    with tarfile.open(fileobj=packed, mode="w") as tar:
        info = tarfile.TarInfo("large")
        info.size = 50_000_000
        tar.addfile(info, io.BytesIO(b"a line of text.\n\n\n\n\n" * 2_500_000))
    content, taken = packed.getvalue(), []

    def pieces():
        for start in range(0, len(content), 100_000):
            taken.append(start)
            yield content[start : start + 100_000]

    assert next(_archive_lines("large.tar", pieces()))[2:] == (1, "a line of text.")
    assert len(taken) < 10


def test_country_corpus_from_archives(spark, sf0001, tmp_path):
    from moodgrid.plans.corpora import country_corpus, unpack_country_archive

    records = [r.record for r in unpack_country_archive(spark, sf0001).orderBy("file", "line_no").collect()]
    halves = [records[::2], records[1::2]]
    for i, half in enumerate(halves):
        _pack(tmp_path / f"{i}.tar.gz", [(f"collected-{i}/part-00000", "\n".join(half).encode())])
    from_table = sorted(map(tuple, country_corpus(spark, sf0001).collect()))
    assert from_table == sorted(map(tuple, country_corpus(spark, sf0001, str(tmp_path / "*.tar.gz")).collect()))


from hypothesis import given, settings
from hypothesis import strategies as st

# Made-up record fields for the round-trip property.
_TEXT = st.text(alphabet=st.sampled_from(list("ab |:,)(😍\t")), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.floats(-90, 90, allow_nan=False), st.floats(-180, 180, allow_nan=False), st.integers(0, 2**41), _TEXT, st.sampled_from(["GBR", "", "NAM"]))
def test_record_formats_round_trip(spark, lat, lon, ms, text, iso3):
    df = spark.createDataFrame([(lat, lon, ms, text)], "lat double, lon double, ms bigint, text string")
    geo = parse_geo_line(df.select(format_geo_line(F.col("lat"), F.col("lon"), F.col("ms"), F.col("text")).alias("line"))).first()
    assert (geo.well_formed, geo.lat, geo.lon, geo.created_at_ms, geo.raw_text) == (True, lat, lon, ms, text)
    rec = df.select(format_country_line(F.lit(iso3), F.col("ms"), F.col("text")).alias("record"))
    back = parse_country_record(rec).first()
    assert (back.well_formed, back.country_code, back.time_stamp, back.raw_text) == (True, iso3, ms, text)


def test_plain_decimal(spark):
    from moodgrid.sources.archives import plain_decimal

    values = [48.85, -0.1271, 0.0005, -0.00001234, 0.0, 1.0, 12345678.9, 1.5e20, 51.00000000000001]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(plain_decimal(F.col("v"))).collect()]
    assert got == ["48.85", "-0.1271", "0.0005", "-0.00001234", "0.0", "1.0", "12345678.9", "150000000000000000000.0", "51.00000000000001"]
    assert [float(g) for g in got] == values


def test_read_lines_plain_and_gzip(spark, tmp_path):
    import gzip

    from moodgrid.sources.tables import read_lines

    (tmp_path / "a.text").write_text("RT one :)\ntwo\n", encoding="utf-8")
    with gzip.open(tmp_path / "b.gz", "wt", encoding="utf-8") as handle:
        handle.write("three 😍\r\nfour\n")
    rows = read_lines(spark, str(tmp_path / "*")).collect()
    assert sorted(r.line for r in rows) == ["RT one :)", "four", "three 😍", "two"]
    assert all(r.file.endswith(("a.text", "b.gz")) for r in rows)
