"""Path and name expressions for '/'-separated paths (``dir/name``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_segment(path: Column) -> Column:
    """Text after the last '/' (the folder or file name)."""
    return F.substring_index(path, "/", -1)


def parent_of(path: Column) -> Column:
    """Path without its last segment."""
    return F.regexp_replace(path, "/[^/]*$", "")


def stem(name: Column) -> Column:
    """Name before its last dot; the whole name when it has no dot."""
    return F.when(F.instr(name, ".") > 0, F.regexp_replace(name, r"\.[^.]*$", "")).otherwise(name)


def dot_ext(name: Column) -> Column:
    """From the last dot on ('.jpg'); '' when the name has no dot."""
    return F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"(\.[^.]*)$", 1)).otherwise(F.lit(""))


def ancestors(path: Column) -> Column:
    """Every proper '/'-prefix of ``path``: the folders it lies below."""
    parts = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"),
    )


def is_below(path: Column, folder: str) -> Column:
    """True when ``path`` lies below ``folder`` at any depth."""
    return path.startswith(folder.rstrip("/") + "/")
