"""Read text lines straight out of ``*.tar.gz`` collector batches.

Spark's text reader decompresses an archive as it goes and hands over its bytes
piece by piece, tar headers included; Python's ``tarfile`` walks through them as a
stream. So a task holds a few thousand lines at a time, however large its archive
is. An archive is one task, since gzip can't be read from the middle.
"""

from __future__ import annotations

import itertools
import re
import tarfile
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAR_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Lines handed back to Spark at once.
BATCH_LINES = 10_000

_LINE_BREAK = re.compile(r"\r\n|\r|\n")


class ByteStream:
    """A readable file made of pieces that arrive one after the other."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.pieces = iter(pieces)
        self.left = memoryview(b"")

    def read(self, size: int) -> bytes:
        parts, missing = [], size
        while missing:
            if not self.left:
                piece = next(self.pieces, None)
                if piece is None:
                    break
                self.left = memoryview(piece)
            parts.append(self.left[:missing])
            self.left = self.left[len(parts[-1]) :]
            missing -= len(parts[-1])
        return b"".join(parts)


def _archive_lines(path: str, pieces: Iterable[bytes]) -> Iterator[tuple[str, str, int, str]]:
    with tarfile.open(fileobj=ByteStream(pieces), mode="r|") as archive:
        for member in archive:
            handle = archive.extractfile(member) if member.isfile() else None
            number = itertools.count(1)
            for raw in handle or ():
                text = raw.decode("utf-8", errors="replace")
                lines = _LINE_BREAK.split(text)
                for line in lines[:-1] if lines[-1] == "" else lines:
                    yield path, member.name, next(number), line


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines of all archives in a partition; each archive's pieces follow one another."""
    pieces = ((path, b"\n".join(part) + b"\n") for batch in batches for path, part in batch.groupby("file", sort=False)["piece"])
    for path, own in itertools.groupby(pieces, key=lambda p: p[0]):
        rows = _archive_lines(path, (data for _, data in own))
        while some := list(itertools.islice(rows, BATCH_LINES)):
            yield pd.DataFrame(some, columns=TAR_LINES_SCHEMA.names)


def read_tar_lines(spark: SparkSession, path_glob: str) -> DataFrame:
    """Lines of every regular member of the gzip-compressed tar archives matching ``path_glob``."""
    pieces = spark.read.option("lineSep", "\n").text(path_glob).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    return pieces.mapInPandas(_unpack, schema=TAR_LINES_SCHEMA)
