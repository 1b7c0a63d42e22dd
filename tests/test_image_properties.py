"""Pixel depth and flags from headers built by hand for the test, one or more for each format."""

import struct

from sheaf.operators.images import PIXEL_REMARKS, image_properties, image_dimensions

PALETTE, ALPHA, DEEP = PIXEL_REMARKS.values()


def png(bits, colour_type):
    return b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR" + struct.pack(">IIBB", 7, 5, bits, colour_type)


def bmp(bits):
    return b"BM" + bytes(16) + struct.pack("<iiHH", 7, -5, 1, bits)


def webp(flags, chunk=b"VP8X"):
    return b"RIFF\0\0\0\0WEBP" + chunk + struct.pack("<IB", 10, flags) + bytes(3) + b"\x06\0\0\x04\0\0"


def jpeg(frame):
    """A segment of three bytes, then the frame: precision, height, width and number of components."""
    return b"\xff\xd8\xff\xe0\0\x05abc" + frame + b"\0\x11" + struct.pack(">BHHB", 8, 5, 7, 3)


HEADS = [
    (png(8, 2), (24, False, False, False, "")),
    (png(16, 6), (64, False, True, True, f"{ALPHA}, {DEEP}")),
    (png(4, 3), (4, True, False, False, PALETTE)),
    (png(8, 4), (16, False, True, False, ALPHA)),
    (png(8, 5), None),
    (png(8, 2)[:25], None),
    (b"GIF89a", (8, True, False, False, PALETTE)),
    (bmp(8), (8, True, False, False, PALETTE)),
    (bmp(24), (24, False, False, False, "")),
    (bmp(24)[:29], None),
    (jpeg(b"\xff\xc2"), (24, False, False, False, "")),
    (jpeg(b"\xff\xc2")[:-1], None),
    (jpeg(b"\xff\xc4"), None),
    (webp(16), (32, False, True, False, ALPHA)),
    (webp(2), (24, False, False, False, "")),
    (webp(16, b"VP8L"), None),
]


def test_depth_and_flags(spark):
    rows = [(i, f"p{i}", False, head) for i, (head, _) in enumerate(HEADS)] + [(90, "text", False, b"no image"), (91, "dir", True, None)]
    files = spark.createDataFrame(rows, "file_id long, path string, is_dir boolean, head binary")
    found = {r.file_id: tuple(r)[3:] for r in image_properties(files).collect()}
    assert found == {i: want or (None,) * 5 for i, (_, want) in enumerate(HEADS)}
    sizes = {r.file_id: (r.width, r.height) for r in image_dimensions(files).collect()}
    assert {sizes[i] for i in (0, 7, 10, 13)} == {(7, 5)}
