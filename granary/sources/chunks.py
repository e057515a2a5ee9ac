"""Split a CSV stream into numbered, record-aligned chunks that can be parsed independently."""

from __future__ import annotations

import codecs
import csv
import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv

CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Chunk:
    """Consecutive raw CSV records, starting at record ``first_row_no``. The header is record 0."""

    first_row_no: int
    header: list[str]
    encoding: str
    text: bytes

    def parse(self) -> list[pa.Array]:
        """Return one column per header field, plus one for any extra fields. Empty fields are null.

        Arrow's parser is several times faster than Python's, but rejects records with too few or too many fields. In
        that case only this chunk falls back to Python's parser, so no records or fields are lost.
        """
        text = self.text.decode(self.encoding)
        column_types = {str(i): pa.string() for i in range(len(self.header))}
        # Prepend a newline so that Arrow does not treat a leading U+FEFF as a byte-order mark.
        content = f"\n{text}".encode()
        try:
            table = arrow_csv.read_csv(
                pa.py_buffer(content),
                arrow_csv.ReadOptions(
                    column_names=list(column_types),
                    block_size=len(content) + 1,
                    use_threads=False,
                ),
                arrow_csv.ParseOptions(newlines_in_values=True),
                arrow_csv.ConvertOptions(
                    column_types=column_types,
                    null_values=[""],
                    strings_can_be_null=True,
                ),
            )
        except pa.ArrowInvalid:
            return _ragged_records_to_columns(_parse_records(text), len(column_types))
        return [
            *(column.combine_chunks() for column in table.columns),
            pa.nulls(len(table), pa.string()),
        ]


def split_into_chunks(
    stream: BinaryIO, encoding: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Chunk]:
    """Yield the data records of a UTF-8 or Latin-1 stream in chunks of about ``chunk_bytes``, or one oversized record."""
    buffer = stream.read(len(codecs.BOM_UTF8))
    header = None
    row_no = 1
    if encoding == "utf-8":
        buffer = buffer.removeprefix(codecs.BOM_UTF8)
    while (block := stream.read(max(chunk_bytes, len(buffer)))) or buffer.strip(
        b"\r\n"
    ):
        buffer += block
        record_ends = find_record_ends(buffer).tolist()
        start = 0
        if not block and not record_ends:
            record_ends = [len(buffer)]
        if record_ends and header is None:
            start = record_ends.pop(0)
            (header,) = _parse_records(buffer[:start].decode(encoding))
        if record_ends:
            yield Chunk(row_no, header, encoding, buffer[start : record_ends[-1]])
            row_no = row_no + len(record_ends)
            start = record_ends[-1]
        buffer = buffer[start:]


def find_record_ends(text: bytes) -> np.ndarray:
    """Return the offset just past the line break of each complete record in ``text``, ignoring empty lines.

    A line break ends a record unless it is inside quotes, which can be determined without parsing. An even-length run
    of quotes leaves the quoting state unchanged. An odd-length run closes a quoted field, opens one at the start of a
    field, and is literal text anywhere else. The state is therefore always unquoted after an odd-length run that is
    not at the start of a field, and from there it depends only on parity.
    """
    characters = np.frombuffer(b"\n" + text, np.uint8)
    is_newline = (characters == ord("\n")) | (characters == ord("\r"))
    line_ends = np.flatnonzero(is_newline[1:] & ~is_newline[:-1]) + 1
    before_runs, run_ends = (
        np.flatnonzero(np.diff(characters == ord('"'), append=False)).reshape(-1, 2).T
    )
    before_odd_runs = before_runs[(run_ends - before_runs) & 1 == 1]
    at_field_start = is_newline[before_odd_runs] | (
        characters[before_odd_runs] == ord(",")
    )
    run_numbers = np.arange(1, len(before_odd_runs) + 1)
    is_quoted = np.r_[
        0, (run_numbers - np.maximum.accumulate(run_numbers * ~at_field_start)) & 1
    ]
    return line_ends[is_quoted[np.searchsorted(before_odd_runs, line_ends)] == 0]


def _parse_records(text: str) -> list[list[str]]:
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    return list(filter(None, csv.reader(io.StringIO(text, newline=""))))


def _ragged_records_to_columns(
    records: list[list[str]], n_columns: int
) -> list[pa.Array]:
    normalized_records = ((record + [""] * n_columns)[:n_columns] for record in records)
    columns = [
        [field or None for field in column] for column in zip(*normalized_records)
    ]
    columns.append(
        [
            ",".join(record[n_columns:]) if len(record) > n_columns else None
            for record in records
        ]
    )
    return [pa.array(column, pa.string()) for column in columns]
