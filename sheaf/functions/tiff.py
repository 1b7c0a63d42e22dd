"""Tag directories inside image bytes: where they start in each kind of file, and the fields in them.

A tag block starts with its byte order and the place of its first directory.  A directory lists
fields of twelve bytes each; a value of more than four bytes stands elsewhere in the block, behind
an offset.  Offsets count from the start of the block and may point anywhere, so a damaged file
can lead a reader out of the block or round in circles.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import Any, NamedTuple

# Field types: number -> struct code of one element and the column that takes the values.
# 1 bytes, 2 text, 3 and 8 short, 4 and 9 long, 5 and 10 rational, 6 signed byte, 7 undefined, 13 directory offset.
FIELD_TYPES = {
    1: ("s", "raw"), 2: ("s", "text"), 3: ("H", "ints"), 4: ("I", "ints"), 5: ("II", "rationals"), 6: ("b", "ints"),
    7: ("s", "raw"), 8: ("h", "ints"), 9: ("i", "ints"), 10: ("ii", "rationals"), 13: ("I", "ints"),
}
# Tags of the main directory that hold the offset of another one.
POINTERS = {34665: "EXIF", 34853: "GPS"}


class Damaged(ValueError):
    """The bytes don't hold what their own lengths and offsets promise."""


class Field(NamedTuple):
    """One field; ``values`` belongs to the column ``kind``: text, ints, rationals or raw."""

    ifd: str
    tag_id: int
    kind: str
    values: Any


class Block:
    """A tag block of known byte order that refuses to read beyond its end."""

    def __init__(self, data: memoryview) -> None:
        self.data = data
        self.order = {b"II": "<", b"MM": ">"}.get(bytes(data[:2]), "")
        if not self.order or self.read("H", 2) != (42,):
            raise Damaged("no tag block")

    def read(self, codes: str, at: int) -> tuple[Any, ...]:
        try:
            return struct.unpack_from(self.order + codes, self.data, at)
        except struct.error:
            raise Damaged(f"the file ends before byte {at} and what stands there") from None

    def values(self, field_type: int, count: int, at: int) -> Any:
        """The values of the field whose value or offset stands ``at``."""
        code, kind = FIELD_TYPES[field_type]
        size = count * struct.calcsize("<" + code)
        if size > 4:
            (at,) = self.read("I", at)
        if at + size > len(self.data):
            raise Damaged("a value lies beyond the end of the file")
        if kind == "raw":
            return bytes(self.data[at : at + count])
        if kind == "text":
            return as_text(bytes(self.data[at : at + count]))
        numbers = self.read(f"{count * len(code)}{code[0]}", at)
        return list(numbers) if kind == "ints" else list(zip(numbers[::2], numbers[1::2]))

    def fields(self) -> Iterator[Field]:
        """Fields of the main directory, of those that it points to, and of those that follow it."""
        waiting = [("IFD0", self.read("I", 4)[0])]
        seen = set()
        followers = 0
        while waiting:
            ifd, at = waiting.pop()
            if at in seen:
                raise Damaged("a directory leads back to itself")
            seen.add(at)
            (entries,) = self.read("H", at)
            for entry in range(at + 2, at + 2 + 12 * entries, 12):
                tag_id, field_type, count = self.read("HHI", entry)
                if ifd == "IFD0" and tag_id in POINTERS:
                    waiting.append((POINTERS[tag_id], self.read("I", entry + 8)[0]))
                elif field_type in FIELD_TYPES:
                    yield Field(ifd, tag_id, FIELD_TYPES[field_type][1], self.values(field_type, count, entry + 8))
            (following,) = self.read("I", at + 2 + 12 * entries)
            if following and ifd.startswith("IFD"):
                followers += 1
                waiting.append((f"IFD{followers}", following))


def as_text(value: bytes) -> str:
    """Text without the NUL that ends it; bytes that aren't UTF-8 are read as Latin-1."""
    value = value.removesuffix(b"\0")
    try:
        return value.decode()
    except UnicodeDecodeError:
        return value.decode("latin-1")


def _chunk(data: memoryview, at: int, name: bytes, order: str) -> memoryview | None:
    """The chunk called ``name`` in a row of chunks: PNG writes length before name, RIFF after it and pads to even."""
    riff = order == "<"
    while at + 8 <= len(data):
        (size,) = struct.unpack_from(order + "I", data, at + 4 * riff)
        if data[at + 4 * (not riff) :][:4] == name:
            if at + 8 + size > len(data):
                raise Damaged("the tag chunk is cut off")
            return data[at + 8 : at + 8 + size]
        at += 8 + size + (size % 2 if riff else 4)
    return None


def _jpeg_segment(data: memoryview) -> memoryview | None:
    """The tag block of the first such segment before the pixels."""
    at = 2
    while at + 4 <= len(data) and data[at] == 0xFF and data[at + 1] != 0xDA:
        if data[at + 1] == 0xFF:  # a filling byte
            at += 1
            continue
        (size,) = struct.unpack_from(">H", data, at + 2)
        if data[at + 1] == 0xE1 and data[at + 4 : at + 10] == b"Exif\0\0":
            if at + 2 + size > len(data):
                raise Damaged("the tag segment is cut off")
            return data[at + 10 : at + 2 + size]
        at += 2 + size
    return None


def tag_block(content: bytes) -> memoryview | None:
    """The tag block of a TIFF, JPEG, PNG or WEBP file; None when the file has none, an error for other files."""
    data = memoryview(content)
    if content[:2] in (b"II", b"MM"):
        return data
    if content[:3] == b"\xff\xd8\xff":
        return _jpeg_segment(data)
    if content[:8] == b"\x89PNG\r\n\x1a\n":
        return _chunk(data, 8, b"eXIf", ">")
    if content[:4] == b"RIFF" and content[8:12] == b"WEBP":
        block = _chunk(data, 12, b"EXIF", "<")
        return block[6:] if block is not None and block[:6] == b"Exif\0\0" else block
    raise Damaged("no image that can hold tags")


def read_fields(content: bytes) -> list[Field]:
    """All fields of an image file, or ``Damaged``."""
    block = tag_block(content)
    return [] if block is None else list(Block(block).fields())
