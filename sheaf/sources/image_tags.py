"""Tags of image files, read from their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StructType

from sheaf.functions.tiff import Damaged, read_fields
from sheaf.tables import SCHEMAS

TAG_ROWS = StructType([*SCHEMAS["image_tags"].fields]).add("damaged", BooleanType())
RATIONALS = pa.list_(pa.struct([("num", pa.int64()), ("den", pa.int64())]))
ARROW_TAG_ROWS = pa.schema(
    [("path", pa.string()), ("ifd", pa.string()), ("tag_id", pa.int32()), ("text", pa.string()), ("ints", pa.list_(pa.int64())),
     ("rationals", RATIONALS), ("raw", pa.binary()), ("damaged", pa.bool_())]
)
BATCH_FIELDS = 20_000


def file_rows(path: str | None, content: bytes | None) -> list[dict]:
    """Rows of one file: its fields, or a single damaged one."""
    try:
        fields = read_fields(content or b"")
    except Damaged:
        return [{"path": path, "damaged": True}]
    return [
        {"path": path, "ifd": f.ifd, "tag_id": f.tag_id, "damaged": False,
         f.kind: [{"num": n, "den": d} for n, d in f.values] if f.kind == "rationals" else f.values}
        for f in fields
    ]


def extract_tags(files: DataFrame) -> DataFrame:
    """One row per tag of every image in ``files`` (``path`` and ``content``, as Spark's ``binaryFile`` source gives them).

    Reads TIFF, JPEG, PNG and WEBP.  Rows have the columns of the image tag table and ``damaged``;
    ``ifd`` is IFD0, EXIF or GPS, or IFD1 and so on for the directories of further pictures in the
    file.  Short, long and signed numbers go to ``ints``, bytes and undefined values to ``raw``;
    fields of other types, such as floating-point numbers, are skipped.  A file that can't be
    read as a whole gives one row with ``damaged`` true and nothing else but its path; so do null
    and empty contents.  An image without tags gives no row.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows += file_rows(path.as_py(), content.as_py())
                if len(rows) >= BATCH_FIELDS:
                    yield pa.RecordBatch.from_pylist(rows, ARROW_TAG_ROWS)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, ARROW_TAG_ROWS)

    return files.select("path", "content").mapInArrow(extract, TAG_ROWS)
