"""Image signatures and header dimensions read from the first bytes of a file.

Everything is a built-in expression over the ``head`` bytes, so it stays in whole-stage
code generation; no Python runs per file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File signatures, in the order they are tested: leading bytes (hex) -> detected type.
SIGNATURES = [
    ("FFD8FF", ".jpg"),
    ("89504E470D0A1A0A", ".png"),
    ("474946383761", ".gif"),  # ASCII GIF87a
    ("474946383961", ".gif"),  # ASCII GIF89a
    ("424D", ".bmp"),  # ASCII BM
]
RIFF = "52494646"  # ASCII RIFF at bytes 0-3
WEBP = "57454250"  # ASCII WEBP at bytes 8-11
VP8X = "56503858"  # ASCII VP8X at bytes 12-15
JPEG_FRAME_MARKERS = (0xC0, 0xC1, 0xC2, 0xC3)


def detect_format(head: Column) -> Column:
    """'.jpg', '.png', '.gif', '.bmp' or '.webp' from the leading bytes; NULL when none matches."""
    h = F.hex(head)
    out = None
    for sig, fmt in SIGNATURES:
        cond = h.startswith(sig)
        out = F.when(cond, F.lit(fmt)) if out is None else out.when(cond, F.lit(fmt))
    webp = h.startswith(RIFF) & (F.substring(h, 17, 8) == F.lit(WEBP))
    return out.when(webp, F.lit(".webp"))


def _byte(h: Column, offset: int | Column) -> Column:
    """Unsigned byte at 0-based ``offset`` of the hex text ``h``."""
    off = F.lit(offset) if isinstance(offset, int) else offset
    return F.conv(F.substring(h, off * 2 + 1, 2), 16, 10).cast("long")


def _le(h: Column, offset: int, n: int) -> Column:
    v = F.lit(0).cast("long")
    for i in range(n):
        v = v + _byte(h, offset + i) * F.lit(1 << (8 * i))
    return v


def _be(h: Column, offset: int, n: int) -> Column:
    v = F.lit(0).cast("long")
    for i in range(n):
        v = v * F.lit(256) + _byte(h, offset + i)
    return v


def _jpeg_size(head: Column) -> Column:
    """struct(height, width, marker) from the first SOF0-SOF3 segment and its place; NULL when the head ends first."""
    h = F.hex(head)
    n = F.length(head)

    def b(o: Column) -> Column:
        return F.conv(F.substring(h, o * 2 + 1, 2), 16, 10).cast("int")

    init = F.struct(F.lit(2).alias("pos"), F.lit(0).alias("state"), F.lit(None).cast("int").alias("hh"),
                    F.lit(None).cast("int").alias("ww"))

    def step(acc, _i):
        pos = acc["pos"]
        walking = acc["state"] == F.lit(0)
        marker = b(pos + 1)
        is_frame = marker.isin(*JPEG_FRAME_MARKERS)
        seg = b(pos + 2) * F.lit(256) + b(pos + 3)
        found = F.struct(pos.alias("pos"), F.lit(1).alias("state"),
                         (b(pos + 5) * F.lit(256) + b(pos + 6)).alias("hh"),
                         (b(pos + 7) * F.lit(256) + b(pos + 8)).alias("ww"))
        failed = F.struct(pos.alias("pos"), F.lit(2).alias("state"), F.lit(None).cast("int").alias("hh"),
                          F.lit(None).cast("int").alias("ww"))
        moved = F.struct((pos + F.lit(2) + seg).alias("pos"), F.lit(0).alias("state"),
                         F.lit(None).cast("int").alias("hh"), F.lit(None).cast("int").alias("ww"))
        return (
            F.when(~walking, acc)
            .when((pos + F.lit(1) >= n) | (b(pos) != F.lit(0xFF)), failed)
            .when(is_frame & (pos + F.lit(8) >= n), failed)
            .when(is_frame, found)
            .when(pos + F.lit(3) >= n, failed)
            .otherwise(moved)
        )

    walked = F.aggregate(F.sequence(F.lit(1), F.floor(F.coalesce(n, F.lit(0)) / 4).cast("int") + 1), init, step)
    found = F.struct(walked["hh"].alias("height"), walked["ww"].alias("width"), walked["pos"].alias("marker"))
    return F.when(walked["state"] == F.lit(1), found)


def header_size(head: Column, fmt: Column) -> Column:
    """struct(width int, height int) from the header bytes of a file of type ``fmt``.

    NULL fields when a needed byte lies beyond ``head`` (or a WEBP file is not VP8X).
    """
    h = F.hex(head)
    n = F.length(head)
    png = F.when(n >= 24, F.struct(_be(h, 16, 4).alias("w"), _be(h, 20, 4).alias("h")))
    gif = F.when(n >= 10, F.struct(_le(h, 6, 2).alias("w"), _le(h, 8, 2).alias("h")))

    def signed(v: Column) -> Column:
        return F.when(v >= F.lit(1 << 31), v - F.lit(1 << 32)).otherwise(v)

    bmp = F.when(n >= 26, F.struct(signed(_le(h, 18, 4)).alias("w"), F.abs(signed(_le(h, 22, 4))).alias("h")))
    webp = F.when(
        (n >= 30) & (F.substring(h, 25, 8) == F.lit(VP8X)),
        F.struct((_le(h, 24, 3) + 1).alias("w"), (_le(h, 27, 3) + 1).alias("h")),
    )
    jpg = _jpeg_size(head)
    jpg = F.struct(jpg["width"].cast("long").alias("w"), jpg["height"].cast("long").alias("h"))
    size = (
        F.when(fmt == F.lit(".png"), png)
        .when(fmt == F.lit(".gif"), gif)
        .when(fmt == F.lit(".bmp"), bmp)
        .when(fmt == F.lit(".webp"), webp)
        .when(fmt == F.lit(".jpg"), jpg)
    )
    return F.struct(size["w"].try_cast("int").alias("width"), size["h"].try_cast("int").alias("height"))


# Samples per pixel for each PNG colour type: grey, RGB, palette, grey with alpha, RGB with alpha.
PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
WEBP_ALPHA = 16  # the alpha bit of a WEBP file's flags


def pixel_depth(head: Column, fmt: Column) -> Column:
    """Bits per pixel from the header bytes of a file of type ``fmt``; NULL when a needed byte lies beyond ``head``."""
    h = F.hex(head)
    n = F.length(head)
    samples = F.lit(None).cast("long")
    for colour_type, count in PNG_SAMPLES.items():
        samples = F.when(_byte(h, 25) == colour_type, F.lit(count)).otherwise(samples)
    marker = _jpeg_size(head)["marker"]
    webp = F.when(_byte(h, 20).bitwiseAND(F.lit(WEBP_ALPHA)) != 0, 32).otherwise(24)
    return (
        F.when(fmt == ".png", F.when(n >= 26, _byte(h, 24) * samples))
        .when(fmt == ".gif", F.lit(8))
        .when(fmt == ".bmp", F.when(n >= 30, _le(h, 28, 2)))
        .when(fmt == ".jpg", F.when(marker + 9 < n, _byte(h, marker + 4) * _byte(h, marker + 9)))
        .when(fmt == ".webp", F.when((n >= 21) & (F.substring(h, 25, 8) == VP8X), webp))
        .cast("int")
    )


def pixel_flags(head: Column, fmt: Column, depth: Column) -> dict[str, Column]:
    """Whether pixels point into a palette, have alpha, or have 16 bits a channel; NULL when ``depth`` is."""
    h = F.hex(head)
    png = fmt == ".png"
    flags = {
        "is_indexed": (fmt == ".gif") | (png & (_byte(h, 25) == 3)) | ((fmt == ".bmp") & depth.between(1, 8)),
        "is_alpha": (png & _byte(h, 25).isin(4, 6)) | ((fmt == ".webp") & (depth == 32)),
        "is_extended": png & (_byte(h, 24) == 16),
    }
    return {name: F.when(depth.isNotNull(), flag) for name, flag in flags.items()}


def sha256_hex(content: Column) -> Column:
    """Upper-case hex SHA-256 of the bytes."""
    return F.upper(F.sha2(content, 256))
