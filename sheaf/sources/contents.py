"""SHA-256 of whole files of any size, read block by block on the executors.

The files must sit on storage that every executor mounts as a POSIX path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20
HASHED = "path string, sha256 string, n_bytes long, error string"


def file_hash(path: str, block_bytes: int = BLOCK_BYTES) -> tuple[str, int]:
    """Upper-case hex SHA-256 and length of a file; the digest carries over from block to block."""
    digest, size = hashlib.sha256(), 0
    with open(path, "rb") as f:
        while block := f.read(block_bytes):
            digest.update(block)
            size += len(block)
    return digest.hexdigest().upper(), size


def hash_files(files: DataFrame, tasks: int | None = None) -> DataFrame:
    """``path, sha256, n_bytes, error`` of every distinct ``path`` in ``files``.

    A file that is missing, is a folder or can't be read to its end has a NULL hash and its error.
    NULL paths and an empty table give no rows.  A task holds one block of one file at a time;
    ``tasks`` (four for each core by default) bounds how many files a lost executor reads again.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path in batch.column(0).to_pylist():
                try:
                    rows.append((path, *file_hash(path), None))
                except (OSError, ValueError) as exc:
                    rows.append((path, None, None, f"{type(exc).__name__}: {exc}"))
            columns = zip(("path", "sha256", "n_bytes", "error"), (pa.string(), pa.string(), pa.int64(), pa.string()), zip(*rows))
            yield pa.RecordBatch.from_pydict({name: pa.array(values, kind) for name, kind, values in columns})

    n = tasks or 4 * files.sparkSession.sparkContext.defaultParallelism
    return files.select("path").dropna().distinct().repartition(n, "path").mapInArrow(hashed, HASHED)
