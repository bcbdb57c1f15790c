"""Files and row batches as tasks see them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs


def filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, given as a path or a URI, and the path on it."""
    if ":/" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; NULL counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def in_slices(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``most_bytes``, or of one row where a row is larger."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * most_bytes / max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
