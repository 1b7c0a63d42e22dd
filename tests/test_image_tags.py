"""Tag blocks in small files built by hand for the test."""

import struct

import pytest

from sheaf.functions.tiff import Damaged, read_fields
from sheaf.sources.image_tags import extract_tags

# Two fields, then a second directory with one: a short text in place, two shorts in place, a rational behind an offset.
FIELDS = [("IFD0", 271, "text", "ab"), ("IFD0", 258, "ints", [8, 9]), ("IFD1", 282, "rationals", [(72, 1)])]


def block(order: str) -> bytes:
    first = struct.pack(order + "H", 2) + struct.pack(order + "HHI", 271, 2, 3) + b"ab\0\0" + struct.pack(order + "HHIHH", 258, 3, 2, 8, 9)
    at = 8 + len(first) + 4
    second = struct.pack(order + "HHHIIIII", 1, 282, 5, 1, at + 18, 0, 72, 1)
    return {"<": b"II", ">": b"MM"}[order] + struct.pack(order + "HI", 42, 8) + first + struct.pack(order + "I", at) + second


def jpeg(tags: bytes) -> bytes:
    def segment(marker: int, data: bytes) -> bytes:
        return bytes([0xFF, marker]) + struct.pack(">H", len(data) + 2) + data

    return b"\xff\xd8" + segment(0xE0, b"JFIF\0") + b"\xff" + segment(0xE1, b"other") + segment(0xE1, b"Exif\0\0" + tags) + b"\xff\xda pixels"


def png(tags: bytes) -> bytes:
    chunks = [(b"IHDR", b"\0" * 13), (b"eXIf", tags), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(struct.pack(">I", len(d)) + n + d + b"sum!" for n, d in chunks)


def webp(tags: bytes) -> bytes:
    chunks = [(b"VP8X", b"\0" * 9), (b"EXIF", tags)]
    return b"RIFF\0\0\0\0WEBP" + b"".join(n + struct.pack("<I", len(d)) + d + b"\0" * (len(d) % 2) for n, d in chunks)


@pytest.mark.parametrize("order", "<>")
@pytest.mark.parametrize("wrap", [bytes, jpeg, png, webp])
def test_every_container_and_byte_order(wrap, order):
    assert [tuple(f) for f in read_fields(wrap(block(order)))] == FIELDS


def test_every_cut_is_noticed():
    whole = block("<")
    for end in range(len(whole)):
        with pytest.raises(Damaged):
            read_fields(whole[:end])


def test_images_without_tags_give_no_fields():
    assert read_fields(b"\xff\xd8\xff\xda pixels") == read_fields(b"\x89PNG\r\n\x1a\n") == []


def test_rows(spark):
    back_to_itself = bytearray(block("<"))
    back_to_itself[34:38] = struct.pack("<I", 8)
    files = [("a.tif", block(">")), ("a.tif", block(">")), ("loop.tif", bytes(back_to_itself)), ("b.txt", b"text"), ("null", None), ("no", jpeg(b"")[:20])]
    rows = extract_tags(spark.createDataFrame(files, "path string, content binary").selectExpr("1 AS ifd", "*")).collect()
    assert sorted(r.path for r in rows if r.damaged) == ["b.txt", "loop.tif", "null"]
    read = [(r.path, r.ifd, r.tag_id, r.text, r.ints, r.rationals, r.raw) for r in rows if not r.damaged]
    one = [("a.tif", "IFD0", 271, "ab", None, None, None), ("a.tif", "IFD0", 258, None, [8, 9], None, None),
           ("a.tif", "IFD1", 282, None, None, [(72, 1)], None)]
    assert sorted(read, key=repr) == sorted(one * 2, key=repr)
    assert extract_tags(spark.createDataFrame([], "path string, content binary")).collect() == []
