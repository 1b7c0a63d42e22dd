"""Finding copies: folders with the same content, and images that look alike."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.functions import paths as P
from sheaf.session import written


def duplicate_folders(files: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Folders below ``roots`` that hold the same files, at any depth, as another one.

    ``files`` has one row per file with ``path``, ``size`` and ``head``.  A folder's fingerprint is the
    exclusive or of its files' hashes, taken with their paths inside the folder.  It adds up before the
    shuffle and in any order, so no folder's files ever meet in one row.  Two hashes of 64 bits, the
    number of files and their bytes must agree.
    """
    folder = F.explode(F.filter(P.ancestors(F.col("path")), lambda p: reduce(Column.__or__, [P.is_below(p, r) for r in roots])))
    inner = F.substr("path", F.length("folder") + 1)
    content = [inner, F.isnull("size"), F.col("size"), F.isnull("head"), F.col("head")]
    mark = ["hash_1", "hash_2", "n_files", "total_bytes"]
    folders = written(
        files.select("path", "size", "head", folder.alias("folder"))
        .groupBy("folder")
        .agg(
            F.bit_xor(F.xxhash64(F.lit(1), *content)).alias("hash_1"),
            F.bit_xor(F.xxhash64(F.lit(2), *content)).alias("hash_2"),
            F.count(F.lit(1)).alias("n_files"),
            F.sum(F.coalesce("size", F.lit(0))).alias("total_bytes"),
        ),
        "folder-fingerprints",
    )
    groups = folders.groupBy(*mark).agg(F.min("folder").alias("first_copy"), F.count(F.lit(1)).alias("n_copies"))
    found = folders.join(groups.where("n_copies > 1"), mark).withColumn("above", P.parent_of(F.col("folder")))
    parents = found.select(F.col("folder").alias("above"), F.lit(True).alias("parent_is_copy"))
    return found.join(parents, "above", "left").select(
        "folder", "first_copy", "n_copies", "n_files", "total_bytes",
        F.coalesce("parent_is_copy", F.lit(False)).alias("parent_is_copy"),
    )


# Signs of the four sums that place an image in a grid, for each colour of each quarter of the image
# (left top, left bottom, right top, right bottom): brightness, red against blue, left against right,
# top against bottom.
PLACEMENTS = [
    [1] * 12,
    [1, 0, -1] * 4,
    [1] * 6 + [-1] * 6,
    [1, 1, 1, -1, -1, -1] * 2,
]
VALUES_PER_BLOCK = 65_536  # colours of images that are compared with another block at once
IMAGES_PER_BLOCK = 256
MEMBERS_PER_TASK = 1000  # equal images whose pairs with one other are listed together


def _pictures(samples: DataFrame) -> DataFrame:
    """``path``, ``shape`` (its set of positions), ``pixels`` and the colour sums of its ``quarters``."""
    seen = F.col("seen")
    listed = samples.groupBy("path").agg(F.sort_array(F.collect_set(F.struct("x", "y", "r", "g", "b"))).alias("seen"))

    def first_at_position(s: Column, i: Column) -> Column:
        before = F.get(seen, i - 1)
        return (i == 0) | (before["x"] != s["x"]) | (before["y"] != s["y"])

    xs, ys = (F.array_sort(F.array_distinct(axis)) for axis in (seen["x"], seen["y"]))
    placed = F.transform(
        F.filter(seen, first_at_position),
        lambda s: F.struct(
            F.array_position("xs", s["x"]).alias("col"), F.array_position("ys", s["y"]).alias("row"),
            *[s[c].cast("long").alias(c) for c in "rgb"],
        ),
    )
    grid = listed.withColumns({"xs": xs, "ys": ys}).withColumn("grid", placed)

    def quarter_sum(left: bool, top: bool, colour: str) -> Column:
        def inside(s: Column) -> Column:
            return ((s["col"] * 2 <= F.size("xs")) == F.lit(left)) & ((s["row"] * 2 <= F.size("ys")) == F.lit(top))

        return F.aggregate("grid", F.lit(0).cast("long"), lambda n, s: n + F.when(inside(s), s[colour]).otherwise(0))

    positions = F.transform("grid", lambda s: F.concat_ws(",", s["col"].cast("string"), s["row"].cast("string")))
    return grid.select(
        "path",
        F.sha2(F.array_join(positions, ";"), 256).alias("shape"),
        F.flatten(F.transform("grid", lambda s: F.array(s["r"], s["g"], s["b"]))).alias("pixels"),
        F.array(*[quarter_sum(l, t, c) for l, t, c in product([True, False], [True, False], "rgb")]).alias("quarters"),
    )


def _close(images_a: pa.StructScalar, images_b: pa.StructScalar, same: bool, max_difference: float) -> tuple[list[np.ndarray], np.ndarray]:
    """Kinds of both blocks that differ by ``max_difference`` or less, and by how much; of a block and itself each pair once."""
    kinds, quarters, pixels = zip(*(
        (b.field("kind"), *(b.field(f).flatten().to_numpy().astype(np.int64).reshape(len(b), -1) for f in ("quarters", "pixels")))
        for b in (images_a.values, images_b.values)
    ))
    size = pixels[0].shape[1]
    found = [np.zeros((0, 2), np.int64)]
    differences = [np.zeros(0)]
    for i in range(len(kinds[0])):
        near = np.flatnonzero(np.abs(quarters[1] - quarters[0][i]).sum(axis=1) <= max_difference * size)
        near = near[near > i] if same else near
        total = np.abs(pixels[1][near] - pixels[0][i]).sum(axis=1)
        close = total <= max_difference * size
        found.append(np.stack([np.full(close.sum(), i), near[close]], axis=1))
        differences.append(total[close] / size)
    at = np.concatenate(found)
    return [k.take(pa.array(at[:, side])) for side, k in enumerate(kinds)], np.concatenate(differences)


def _close_kinds(kinds: DataFrame, max_difference: float) -> DataFrame:
    """``kind_a, kind_b, difference`` of all kinds that differ by ``max_difference`` or less."""
    most = F.size("pixels") * F.lit(float(max_difference))
    sums = [sum(F.get("quarters", F.lit(i)) * s for i, s in enumerate(signs) if s) for signs in PLACEMENTS]
    # Images with little contrast between their halves lie around 0, so that is the middle of a cell.
    cell = F.array(*[F.floor(s / (F.floor("most") + 1) + 0.5) for s in sums])
    whole = kinds.where(~F.exists("pixels", F.isnull)).withColumn("most", most)
    placed = whole.select("shape", cell.alias("cell"), "kind", "quarters", F.col("pixels").cast("array<int>").alias("pixels"))
    values = F.greatest(F.size("pixels"), F.lit(VALUES_PER_BLOCK // IMAGES_PER_BLOCK))
    blocks = placed.groupBy("shape", "cell").agg(F.ceil(F.sum(values) / VALUES_PER_BLOCK).alias("blocks"))
    blocks = written(
        placed.join(blocks, ["shape", "cell"])
        .groupBy("shape", "cell", F.pmod(F.xxhash64("kind"), "blocks").alias("block"))
        .agg(F.min("kind").alias("first"), F.collect_list(F.struct("kind", "quarters", "pixels")).alias("images")),
        "blocks",
    )

    # One of two opposite steps is enough: the other image takes it.
    steps = [s for s in product([-1, 0, 1], repeat=len(PLACEMENTS)) if s >= (0,) * len(PLACEMENTS)]
    step = F.explode(F.array(*[F.array(*[F.lit(i) for i in s]) for s in steps]))
    a = blocks.select("shape", "cell", F.col("first").alias("first_a"), step.alias("step")).select(
        "shape", F.zip_with("cell", "step", lambda c, s: c + s).alias("cell"), "first_a", F.exists("step", lambda s: s != 0).alias("beside")
    )
    met = a.join(blocks.select("shape", "cell", F.col("first").alias("first_b")), ["shape", "cell"])
    met = met.where(F.col("beside") | (F.col("first_a") <= F.col("first_b"))).select("first_a", "first_b")
    for side in "ab":
        images = blocks.select(F.col("first").alias(f"first_{side}"), F.col("images").alias(f"images_{side}"))
        met = met.join(images.hint("merge"), f"first_{side}")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, images_a, images_b in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                (kind_a, kind_b), difference = _close(images_a, images_b, same, max_difference)
                yield pa.RecordBatch.from_arrays([kind_a, kind_b, pa.array(difference)], ["kind_a", "kind_b", "difference"])

    same = (F.col("first_a") == F.col("first_b")).alias("same")
    return met.select(same, "images_a", "images_b").mapInArrow(compare, "kind_a string, kind_b string, difference double")


def lookalike_images(samples: DataFrame, max_difference: float = 16) -> DataFrame:
    """``path_a, path_b, difference``: all pairs of images whose colours differ by ``max_difference`` or less.

    ``difference`` is the mean over all positions and colours.  Images are comparable if their samples
    lie at the same positions, counted in steps; repeated rows count once, and of several colours at one
    position the smallest.  An image's samples are held in one row.

    No sum of colours, whatever its signs, can differ by more than the colours do.  So close images lie
    in the same or neighbouring cells of a grid over four such sums, and only those are compared: first
    by the sums of their quarters, then pixel by pixel.  Equal images are compared once for all.
    """
    images = written(_pictures(samples), "pictures")
    kinds = written(
        images.groupBy("shape", "pixels", "quarters").agg(F.min("path").alias("kind"), F.count(F.lit(1)).alias("n")), "kinds"
    )
    members = images.join(kinds.select("shape", "pixels", "kind"), ["shape", "pixels"]).select("kind", "path")

    links = _close_kinds(kinds, max_difference).union(
        kinds.where("n > 1").select("kind", F.col("kind").alias("same"), F.lit(0.0))
    )

    # Pairs of large kinds are listed by many tasks, each with a share of the one side.
    parts = kinds.select(F.col("kind").alias("kind_b"), F.ceil(F.col("n") / MEMBERS_PER_TASK).alias("parts"))
    one = links.join(parts, "kind_b").join(members.select(F.col("kind").alias("kind_a"), F.col("path").alias("one")), "kind_a")
    one = one.withColumn("part", F.pmod(F.xxhash64("one"), F.col("parts")))
    other = members.withColumnRenamed("kind", "kind_b").join(parts, "kind_b").select(
        "kind_b", F.col("path").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    )
    pairs = one.join(other, ["kind_b", "part"]).where("kind_a <> kind_b or one < other")
    return pairs.select(F.least("one", "other").alias("path_a"), F.greatest("one", "other").alias("path_b"), "difference")


# --- reference SQL (DuckDB): every pair of images compared ---------------------------------

LOOKALIKE_IMAGES_SQL = """
WITH spots AS (
  SELECT path, x, y, min({'r': r, 'g': g, 'b': b}) AS c FROM color_samples GROUP BY path, x, y
), grid AS (
  SELECT path, dense_rank() OVER (PARTITION BY path ORDER BY x) AS i, dense_rank() OVER (PARTITION BY path ORDER BY y) AS j, c
  FROM spots
), images AS (
  SELECT path, list((i, j) ORDER BY i, j) AS positions FROM grid GROUP BY path
), pairs AS (
  SELECT a.path AS path_a, b.path AS path_b FROM images a JOIN images b ON a.positions = b.positions AND a.path < b.path
)
SELECT path_a, path_b, sum(abs(a.c.r - b.c.r) + abs(a.c.g - b.c.g) + abs(a.c.b - b.c.b)) / (3.0 * count(*)) AS difference
FROM pairs JOIN grid a ON a.path = path_a JOIN grid b ON b.path = path_b AND b.i = a.i AND b.j = a.j
GROUP BY path_a, path_b
HAVING sum(abs(a.c.r - b.c.r) + abs(a.c.g - b.c.g) + abs(a.c.b - b.c.b)) <= 16 * 3 * count(*)
"""
