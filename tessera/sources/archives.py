"""CSV members of ZIP archives that are held as bytes, one archive a row.

Each archive is opened in a task, and its members are parsed as streams, so a
task holds the packed bytes and a batch of lines.  Columns are found by name in
every member's own header, since the order differs between archives.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import saved
from ..workers import ship_package

#: Lines in an output batch.
BATCH = 20_000
#: Kinds of rows: a parsed line, a member that is not there, and a file that is no archive.
LINE, MISSING, UNREADABLE = "line", "missing", "unreadable"


def _lines(archive: zipfile.ZipFile, member: str, columns: tuple[str, ...]) -> Iterator[list[str | None]]:
    """The named fields of every line; an empty or absent field is None."""
    with archive.open(member) as packed:
        rows = csv.reader(io.TextIOWrapper(packed, "utf-8-sig", errors="replace", newline=""))
        header = next(rows, [])
        places = [header.index(c) if c in header else None for c in columns]
        for row in rows:
            if row:
                yield [row[p] or None if p is not None and p < len(row) else None for p in places]


def read_members(spark: SparkSession, archives: DataFrame, members: Mapping[str, tuple[str, ...]]) -> DataFrame:
    """``path, kind, member, line, fields`` of the wanted ``members`` of all ``archives`` (``path, content``).

    ``members`` maps the exact name of a top-level member to the columns wanted.
    ``fields`` holds their text as given.  A member that an archive lacks and a
    file that cannot be read give one row each, of their own ``kind``.
    """
    ship_package(spark)
    csv_limit = (1 << 31) - 1

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(csv_limit)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                    try:
                        archive = zipfile.ZipFile(pa.BufferReader(content.as_buffer()) if content.is_valid else io.BytesIO())
                    except zipfile.BadZipFile:
                        yield path, UNREADABLE, None, None, None
                        continue
                    names = set(archive.namelist())
                    for member, columns in members.items():
                        if member not in names:
                            yield path, MISSING, member, None, None
                            continue
                        for n, fields in enumerate(_lines(archive, member, columns)):
                            yield path, LINE, member, n, fields

        held: list[tuple] = []
        for row in rows():
            held.append(row)
            if len(held) == BATCH:
                yield _batch(held)
                held = []
        if held:
            yield _batch(held)

    return saved(spark, archives.select("path", "content").mapInArrow(
        parse, "path string, kind string, member string, line long, fields array<string>"), "archive-lines")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.string())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["path", "kind", "member", "line", "fields"])


def member_rows(lines: DataFrame, member: str, columns: tuple[str, ...]) -> DataFrame:
    """``path, line`` and the named columns of one member."""
    return lines.where((F.col("kind") == LINE) & (F.col("member") == member)).select(
        "path", "line", *[F.col("fields")[i].alias(c) for i, c in enumerate(columns)])


def first_rows(lines: DataFrame, member: str, columns: tuple[str, ...], key: str) -> DataFrame:
    """``path`` and the named columns of the first line of each ``key`` in each archive."""
    return (member_rows(lines, member, columns).groupBy("path", key)
            .agg(F.min_by(F.struct(*[c for c in columns if c != key]), "line").alias("r")).select("path", key, "r.*"))


def problems(lines: DataFrame) -> DataFrame:
    """``path, kind, member`` of missing members and unreadable files."""
    return lines.where(F.col("kind") != LINE).select("path", "kind", "member")
