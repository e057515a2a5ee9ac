"""Validate zip archives and read their CSV members as rows.

An archive is stored in a row's binary ``content`` or, if too large, in a file at ``location`` that tasks open through
an Arrow file system. Spark has no zip reader, so this is the only ingestion step that runs in Python workers. A
compressed member is not splittable, so a single task streams it without holding the decompressed data in memory. That
task splits the text into record-aligned chunks, which can then be parsed in parallel.
"""

from __future__ import annotations

import codecs
import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pandas_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from granary.sources.chunks import CHUNK_BYTES, Chunk, split_into_chunks

# Column holding any fields beyond the width of the header. Null for well-formed records.
EXTRA_FIELDS_COLUMN = "surplus"
_CHUNKS_SCHEMA = (
    "archive_id bigint, domain string, member string, "
    "chunk struct<first_row_no: bigint, header: array<string>, encoding: string, text: binary>"
)
# Exceptions that zipfile raises for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class CsvMemberSpec:
    """The file name suffix and header-to-column mapping of a CSV member."""

    suffix: str
    fields: Mapping[str, str]

    def chunks(
        self, archive: zipfile.ZipFile, latin1_members: Collection[int] = ()
    ) -> Iterator[Chunk]:
        """Yield chunks from the first member of an open archive that matches the suffix."""
        member_index = next(
            (
                i
                for i, name in enumerate(archive.namelist())
                if name.endswith(self.suffix)
            ),
            None,
        )
        if member_index is not None:
            with archive.open(archive.infolist()[member_index]) as stream:
                yield from split_into_chunks(
                    stream, "latin-1" if member_index in latin1_members else "utf-8"
                )

    def columns(self, chunk: Chunk) -> dict[str, pa.Array]:
        """Parse a chunk into ``row_no``, ``EXTRA_FIELDS_COLUMN`` and the mapped columns present in its header."""
        header, (*parsed, extra_fields) = [
            name.strip() for name in chunk.header
        ], chunk.parse()
        mapped = {
            column: parsed[header.index(name)]
            for name, column in self.fields.items()
            if name in header
        }
        return {
            "row_no": pa.array(chunk.first_row_no + np.arange(len(extra_fields))),
            EXTRA_FIELDS_COLUMN: extra_fields,
            **mapped,
        }


def archive_inspection_expr(archives_df: DataFrame) -> Column:
    """Return a struct of each archive's ``size_bytes``, ``sha256``, ``members`` and ``latin1_members``.

    ``members`` lists the member names, or is null if the archive is unreadable or any member fails its checksum.
    ``latin1_members`` lists the indices of members that are not valid UTF-8, detected in the same pass. All fields are
    null for a row with no archive.
    """
    fields = {
        "size_bytes": "bigint",
        "sha256": "string",
        "members": "array<string>",
        "latin1_members": "array<int>",
    }

    @pandas_udf(", ".join(map(" ".join, fields.items())))
    def inspect(contents: pd.Series, locations: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            list(map(_inspect_archive, contents, locations)),
            columns=list(fields),
            dtype=object,
        )

    return inspect(*_source_columns(archives_df))


def resolve_location(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    return arrow_fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def can_stream(location: str) -> bool:
    """Return whether Arrow supports an existing file's URI and has the credentials to open it."""
    try:
        _open_archive(None, location).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _source_columns(archives_df: DataFrame) -> list[Column]:
    types = {"content": "binary", "location": "string"}
    return [
        (
            col(name)
            if name in archives_df.columns
            else lit(None).cast(types[name]).alias(name)
        )
        for name in types
    ]


def _open_archive(content: bytes | None, location: str | None) -> BinaryIO:
    if pd.isna(location):
        return io.BytesIO(content)
    fs, path = resolve_location(location)
    return fs.open_input_file(path)


def _inspect_archive(content: bytes | None, location: str | None) -> tuple:
    if pd.isna(content) and pd.isna(location):
        return None, None, None, None
    with _open_archive(content, location) as file:
        digest = hashlib.file_digest(file, "sha256").hexdigest()
        size = file.seek(0, io.SEEK_END)
        try:
            with zipfile.ZipFile(file) as archive:
                # ZipFile.testzip opens members by name, so it skips the first of two members with the same name.
                latin1_members = [
                    i
                    for i, entry in enumerate(archive.infolist())
                    if not _verify_member_and_detect_utf8(archive, entry)
                ]
                return size, digest, archive.namelist(), latin1_members
        except _CORRUPT_ARCHIVE_ERRORS:
            return size, digest, None, None


def _verify_member_and_detect_utf8(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> bool:
    """Return whether a member is valid UTF-8. Always reads to EOF so that a checksum mismatch raises."""
    with archive.open(entry) as stream:
        blocks = iter(lambda: stream.read(CHUNK_BYTES), b"")
        try:
            for _ in codecs.iterdecode(blocks, "utf-8"):
                pass
        except UnicodeDecodeError:
            for _ in blocks:
                pass
            return False
    return True


def read_members(
    archives_df: DataFrame,
    member_specs: Mapping[str, CsvMemberSpec],
    spread_over: int | None = None,
) -> DataFrame:
    """Read the first member matching each spec from every valid archive, with all CSV fields as strings.

    ``archives_df`` must include ``latin1_members`` from archive inspection. Each output row has ``archive_id``,
    ``row_no`` (1-based, in file order), ``domain``, the spec's key as ``member``, the columns of all specs and
    ``EXTRA_FIELDS_COLUMN``. Empty fields and columns missing from the member are null.

    ``spread_over`` repartitions the chunks into that many partitions before parsing, so that one large member is parsed
    in parallel. If omitted, chunks are parsed in the task that splits them, with no shuffle.
    """
    columns = [
        *dict.fromkeys(
            column for spec in member_specs.values() for column in spec.fields.values()
        ),
        EXTRA_FIELDS_COLUMN,
    ]
    output_columns = ["archive_id", "row_no", "domain", "member", *columns]
    chunk_schema = StructType.fromDDL(_CHUNKS_SCHEMA)

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in _iter_rows(batches):
            with _open_archive(
                row["content"], row["location"]
            ) as file, zipfile.ZipFile(file) as archive:
                for member_type, spec in member_specs.items():
                    metadata = {
                        "archive_id": row["archive_id"],
                        "domain": row["domain"],
                        "member": member_type,
                    }
                    for chunk in spec.chunks(archive, row["latin1_members"]):
                        yield {**metadata, "chunk": asdict(chunk)}

    def parse_chunks(chunk_rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        for row in chunk_rows:
            fields = member_specs[row["member"]].columns(Chunk(**row.pop("chunk")))
            null_column = pa.nulls(len(fields["row_no"]), pa.string())
            fields |= {
                name: pa.repeat(value, len(null_column)) for name, value in row.items()
            }
            yield pa.record_batch(
                [fields.get(name, null_column) for name in output_columns],
                output_columns,
            )

    def extract_chunk_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist([chunk], to_arrow_schema(chunk_schema))
            for chunk in extract_chunks(batches)
        )

    schema = ", ".join(
        f"{name} {'bigint' if name in ('archive_id', 'row_no') else 'string'}"
        for name in output_columns
    )
    source_df = archives_df.select(
        "archive_id", "domain", "latin1_members", *_source_columns(archives_df)
    )
    if spread_over is None:
        return source_df.mapInArrow(
            lambda batches: parse_chunks(extract_chunks(batches)), schema
        )
    chunks_df = source_df.mapInArrow(extract_chunk_batches, chunk_schema).repartition(
        spread_over, "archive_id", "chunk.first_row_no"
    )
    return chunks_df.mapInArrow(
        lambda batches: parse_chunks(_iter_rows(batches)), schema
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())
