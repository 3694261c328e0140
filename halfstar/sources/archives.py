"""Lines of a named member of many zip archives in a folder.

Archives are listed and loaded by Spark's ``binaryFile`` source, one archive
per row, so a folder of thousands of archives spreads over the cluster. A
small per-batch Python helper opens each archive with ``zipfile`` and unpacks
its member a piece at a time, so a member of any size takes bounded memory. A
zip archive cannot be split, and ``binaryFile`` limits one packed file to
2 GB; larger deliveries should be unpacked and read as text.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_SCHEMA = "archive string, member string, line_no bigint, line string"
PIECE_BYTES = 1 << 20
UNREADABLE, ENCODING = "unreadable", "encoding"


def _pieces(packed: zipfile.ZipFile, member: str) -> Iterator[bytes]:
    with packed.open(member) as source:
        while piece := source.read(PIECE_BYTES):
            yield piece


def _line_blocks(pieces: Iterator[bytes]) -> Iterator[list[bytes]]:
    """The lines of the joined ``pieces``, some at a time; what follows the last line end is a line too."""
    open_line: list[bytes] = []
    for piece in pieces:
        first, *more = piece.split(b"\n")
        open_line.append(first)
        if more:
            yield [b"".join(open_line), *more[:-1]]
            open_line = more[-1:]
    yield [b"".join(open_line)]


def _decoded(lines: list[bytes]) -> tuple[list[str], list[str | None]]:
    """Lines as text, and 'encoding' for each that is not UTF-8 (its bad bytes are replaced)."""
    try:
        return b"\n".join(lines).decode().split("\n"), [None] * len(lines)
    except UnicodeDecodeError:
        texts = [line.decode(errors="replace") for line in lines]
        return texts, [None if text.encode() == line else ENCODING for text, line in zip(texts, lines)]


def _member_lines(tolerant: bool):
    def rows(archive: str, member: str, first: int, lines: list[str | None], problems: list[str | None]) -> pa.RecordBatch:
        n = len(lines)
        columns = [pa.array([archive] * n, pa.string()), pa.array([member] * n, pa.string()),
                   pa.array(range(first, first + n), pa.int64()), pa.array(lines, pa.string())]
        names = ["archive", "member", "line_no", "line"]
        if tolerant:
            return pa.RecordBatch.from_arrays([*columns, pa.array(problems, pa.string())], names=[*names, "problem"])
        return pa.RecordBatch.from_arrays(columns, names=names)

    def read(archive: str, member: str, content: pa.Scalar) -> Iterator[pa.RecordBatch]:
        with zipfile.ZipFile(io.BytesIO(content.as_buffer())) as packed:
            if member not in packed.namelist():
                return
            if tolerant:
                # Damage can show at the very end, so the member is checked before its first line is given out.
                for _ in _pieces(packed, member):
                    pass
            number = 1
            for block in _line_blocks(_pieces(packed, member)):
                lines, problems = _decoded(block)
                if not tolerant and any(problems):
                    raise ValueError(f"{archive} holds lines that are not UTF-8")
                yield rows(archive, member, number, lines, problems)
                number += len(lines)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, member, content in zip(*(batch.column(c) for c in ("archive", "member", "content"))):
                archive, member = archive.as_py(), member.as_py()
                try:
                    yield from read(archive, member, content)
                except (zipfile.BadZipFile, zlib.error, EOFError):
                    if not tolerant:
                        raise
                    yield rows(archive, member, 0, [None], [UNREADABLE])
    return run


def _archives(spark: SparkSession, folder: str, member: str | None) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    archive = F.element_at(F.split(F.col("path"), "/"), -1)
    name = F.lit(member) if member is not None else F.regexp_replace(archive, r"\.zip$", "")
    return files.select(archive.alias("archive"), name.alias("member"), "content")


def zip_member_lines(spark: SparkSession, folder: str, member: str | None = None) -> DataFrame:
    """One row per line of ``member`` in each ``*.zip`` of ``folder``.

    With no ``member``, each archive's member is its own file name without
    '.zip'. Lines split on '\\n' only, so a carriage return stays in the line.
    A damaged archive or line fails the job.
    """
    return _archives(spark, folder, member).mapInArrow(_member_lines(tolerant=False), LINES_SCHEMA)


def damaged_member_lines(spark: SparkSession, folder: str, member: str | None = None) -> DataFrame:
    """Like ``zip_member_lines``, with a ``problem`` instead of a failure.

    A line that is not UTF-8 has the problem 'encoding', and its bad bytes are
    replaced. An archive that cannot be read to its end gives no lines but
    one row with ``line_no`` 0 and the problem 'unreadable'.
    """
    return _archives(spark, folder, member).mapInArrow(_member_lines(tolerant=True), LINES_SCHEMA + ", problem string")
