"""Plans and reports over a file inventory (``file_id, root, path, dir, name, ext, is_dir, size, ...``).

Nothing here touches a disk: every operator returns rows, and plans are DataFrames of
``action, path, target, reason``.  "Below a folder" is an equi-join of the folder's path
with the exploded ancestor paths of each file, so containment never becomes a nested-loop
join.  Per-folder orderings use the range-partitioned ``rank_in_group``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.functions import numbers as N
from sheaf.functions import paths as P
from sheaf.functions import text as X
from sheaf.operators.ordering import rank_in_group
from sheaf.plans.naming import assign_free_names
from sheaf.session import written

# Extension presets (lower case, without the dot).
CATALOGUE_TYPES = [
    "3fr", "arw", "bmp", "cr2", "cr3", "crw", "dng", "eps", "gif", "jp2", "jpeg", "jpg", "mdc", "mrw", "nef",
    "nrw", "orf", "pct", "pef", "pgf", "png", "psd", "ptx", "r3d", "raf", "raw", "rw2", "rwl", "sr2", "srf",
    "srw", "tif", "tiff", "x3f", "xmp",
]
PHOTO_TYPES = ["jpg", "jpeg", "png"]
VIDEOS_TO_NAME = ["mp4", "mov", "mkv", "wmv"]
VIDEOS_TO_CONVERT = ["avi", "flv", "m2ts", "mkv", "mov", "mp4", "mpg", "mts", "ts", "wmv"]
PARTIAL_TYPES = ["!qb", "part"]
ARCHIVE_TYPES = ["zip", "rar", "7z"]
QUARANTINE_TYPES = ["gif", "mp4", "webm"]
CLASS_FOLDERS = ["lq", "cs"]
CONVERTED_SUFFIX = "_CRF24_HEVC"
SPOOLER_MARK = "/spooler/"


def normalize_extensions(extensions: Sequence[str]) -> list[str]:
    """Trimmed, lower-cased, without leading dots."""
    return [e.strip().lower().lstrip(".") for e in extensions if e.strip()]


def ext_in(types: Sequence[str]) -> Column:
    return F.lower("ext").isin(list(types))


def plain_files(files: DataFrame) -> DataFrame:
    return files.filter(~F.col("is_dir"))


def folders(files: DataFrame) -> DataFrame:
    return files.filter(F.col("is_dir"))


def below(files: DataFrame, root: str) -> DataFrame:
    return files.filter(P.is_below(F.col("path"), root))


def with_ancestors(files: DataFrame, out: str = "ancestor") -> DataFrame:
    """One row per (file, folder above it): the explode used for containment joins."""
    return files.withColumn(out, F.explode(P.ancestors(F.col("path"))))


def _as_col(v: str | Column) -> Column:
    return F.lit(v) if isinstance(v, str) else v


def plan(df: DataFrame, action: str | Column, target: Column, reason: str | Column, path: str = "path") -> DataFrame:
    """Project ``df`` to a plan: ``action, path, target, reason``."""
    return df.select(
        _as_col(action).alias("action"), F.col(path).alias("path"), target.alias("target"), _as_col(reason).alias("reason")
    )


def split_by_extension(files: DataFrame, extensions: Sequence[str] = CATALOGUE_TYPES) -> DataFrame:
    """``file_id, path, kept, n_kept, n_discarded`` for every non-folder row."""
    wanted = normalize_extensions(extensions)
    rows = plain_files(files).select("file_id", "path", ext_in(wanted).alias("kept"))
    counts = rows.agg(
        F.count_if("kept").cast("long").alias("n_kept"), F.count_if(~F.col("kept")).cast("long").alias("n_discarded")
    )
    return rows.crossJoin(F.broadcast(counts))


def sanitize_names(files: DataFrame) -> DataFrame:
    """Image, video and release-folder forms of every name (NULL where the profile does not apply)."""
    name = F.col("name")
    is_file = ~F.col("is_dir")
    return files.select(
        "file_id",
        "name",
        F.when(is_file, X.image_name(name)).alias("image_name"),
        F.when(is_file, X.video_name(name)).alias("video_name"),
        F.when(~is_file, X.release_name(name)).alias("release_name"),
    )


def complete_folders(files: DataFrame, root: str, mask: str = "") -> DataFrame:
    """Folders directly in ``root`` whose name contains ``mask`` and that hold no partial download."""
    cands = folders(files).filter((F.col("dir") == F.lit(root)) & F.lower("name").contains(mask.lower()))
    partial = with_ancestors(plain_files(files).filter(ext_in(PARTIAL_TYPES))).select(
        F.col("ancestor").alias("path")
    ).distinct()
    return cands.join(partial, "path", "left_anti").select("file_id", "path")


def album_folders(files: DataFrame, root: str, depth: int = 1) -> DataFrame:
    """Folders at ``depth`` (1 or 2) below ``root`` holding a real file, class folders excluded."""
    fold = folders(files)
    level1 = fold.filter(F.col("dir") == F.lit(root))
    if depth == 1:
        cands = level1
    elif depth == 2:
        cands = fold.join(level1.select(F.col("path").alias("dir")).distinct(), "dir", "left_semi")
    else:
        raise ValueError("depth must be 1 or 2")
    real = with_ancestors(
        plain_files(files).filter(~ext_in(PARTIAL_TYPES + ARCHIVE_TYPES) | F.col("ext").isNull())
    ).select(F.col("ancestor").alias("path")).distinct()
    return (
        cands.filter(~F.lower("name").isin(CLASS_FOLDERS))
        .join(real, "path", "left_semi")
        .select("file_id", "path", "name", "dir")
    )


def lift_leaf_folders(files: DataFrame, albums: DataFrame) -> DataFrame:
    """Move plan: leaf folders inside an album go beside it as '<parent name> - <leaf name>'."""
    fold = folders(files).dropDuplicates(["path"])
    holds_file = plain_files(files).select(F.col("dir").alias("path")).distinct()
    has_sub = fold.select(F.col("dir").alias("path")).distinct()
    leaves = fold.join(holds_file, "path", "left_semi").join(has_sub, "path", "left_anti")
    a = albums.select(F.col("path").alias("ancestor"), F.col("dir").alias("album_dir")).distinct()
    pairs = with_ancestors(leaves).join(a, "ancestor")
    target = F.concat(F.col("album_dir"), F.lit("/"), P.last_segment(F.col("dir")), F.lit(" - "), F.col("name"))
    return plan(pairs, "move", target, "leaf folder").dropDuplicates(["path", "target"])


def natural_positions(files: DataFrame) -> DataFrame:
    """``file_id, dir, name, position``: place in the folder with digit runs compared as numbers."""
    rows = plain_files(files).select("file_id", "dir", "name", X.natural_key(F.col("name")).alias("_key"))
    return rank_in_group(rows, ["dir"], ["_key", "name", "file_id"], "position").drop("_key")


def number_folders(files: DataFrame, albums: DataFrame, start: int = 1) -> DataFrame:
    """Rename plan: '<parent name> - Set <n>' per parent folder, padded to the digits of its folder count."""
    siblings = folders(files).dropDuplicates(["path"]).groupBy("dir").agg(F.count(F.lit(1)).alias("_siblings"))
    chosen = albums.dropDuplicates(["path"]).withColumn("_lpath", F.lower("path"))
    ranked = rank_in_group(chosen, ["dir"], ["_lpath", "path"], "_pos").join(siblings, "dir")
    number = F.col("_pos") + F.lit(start - 1)
    target = F.concat(
        F.col("dir"), F.lit("/"), P.last_segment(F.col("dir")), F.lit(" - Set "),
        X.pad_number(number, X.digit_count(F.col("_siblings"))),
    )
    return plan(ranked, "rename", target, "set")


def number_files(files: DataFrame, root: str) -> DataFrame:
    """Rename plan: photos become '<folder>.<n>.<ext>' in natural order, padded, image-sanitised."""
    folder = P.last_segment(F.col("dir"))
    photos = (
        below(plain_files(files), root)
        .filter(ext_in(PHOTO_TYPES) & (F.col("dir") != F.lit(root)) & ~F.lower(folder).isin(CLASS_FOLDERS))
        .dropDuplicates(["path"])
        .withColumn("_key", X.natural_key(F.col("name")))
    )
    counts = photos.groupBy("dir").agg(F.count(F.lit(1)).alias("_count"))
    ranked = rank_in_group(photos, ["dir"], ["_key", "name", "path"], "_n").join(counts, "dir")
    new_name = X.image_name(
        F.concat(folder, F.lit("."), X.pad_number(F.col("_n"), X.digit_count(F.col("_count"))), F.lit("."), F.col("ext"))
    )
    return plan(ranked, "rename", F.concat(F.col("dir"), F.lit("/"), new_name), "number")


def name_after_folder(files: DataFrame, root: str, out: str) -> DataFrame:
    """Move plan: one video -> '<out>/<folder>.<ext>'; several -> '<out>/<folder>/<folder>.<i>.<ext>'."""
    vids = below(plain_files(files), root).filter(ext_in(VIDEOS_TO_NAME)).dropDuplicates(["path"])
    counts = vids.groupBy("dir").agg(F.count(F.lit(1)).alias("_k"))
    ranked = rank_in_group(vids.withColumn("_lpath", F.lower("path")), ["dir"], ["_lpath", "path"], "_i").join(counts, "dir")
    folder = P.last_segment(F.col("dir"))
    target = F.when(F.col("_k") == 1, F.concat(F.lit(out + "/"), folder, F.lit("."), F.col("ext"))).otherwise(
        F.concat(F.lit(out + "/"), folder, F.lit("/"), folder, F.lit("."), F.col("_i").cast("string"), F.lit("."), F.col("ext"))
    )
    return plan(ranked, "move", target, "after folder")


def gather_files(files: DataFrame, root: str, dest: str, types: Sequence[str] | None = None) -> DataFrame:
    """``path, target``: files below ``root`` (optionally of ``types``) into flat ``dest`` with free names."""
    claim = below(plain_files(files), root)
    if types is not None:
        claim = claim.filter(ext_in(normalize_extensions(types)))
    claims = claim.select(F.lit(dest).alias("scope"), "path", "name")
    taken = plain_files(files).filter(F.col("dir") == F.lit(dest)).select(F.lit(dest).alias("scope"), "name")
    named = assign_free_names(claims, taken)
    return named.select("path", F.concat(F.lit(dest + "/"), F.col("final_name")).alias("target"))


def repair_extensions(files: DataFrame, formats: DataFrame) -> DataFrame:
    """Rename plan where '.' + lower(ext) differs from the detected type; suffixes resolve clashes per folder.

    The files to rename and the names in their folders are stored, because naming reads both more than once.
    """
    typed = (
        plain_files(files)
        .dropDuplicates(["path"])
        .join(formats.select("path", "format").filter(F.col("format").isNotNull()).dropDuplicates(["path"]), "path")
        .filter(F.concat(F.lit("."), F.lower("ext")) != F.col("format"))
    )
    claims = written(
        typed.select(F.col("dir").alias("scope"), "path", F.concat(P.stem(F.col("name")), F.col("format")).alias("name")),
        "misnamed",
    )
    taken = written(
        files.select(F.col("dir").alias("scope"), "name").join(claims.select("scope").distinct(), "scope", "left_semi"),
        "taken-names",
    )
    named = assign_free_names(claims, taken)
    return plan(named, "rename", F.concat(F.col("scope"), F.lit("/"), F.col("final_name")), "extension")


def junk_files(files: DataFrame, image_root: str, video_root: str) -> DataFrame:
    """``file_id, path, profile``: files each library does not keep."""
    photos = below(plain_files(files), image_root).filter(
        ~(ext_in(PHOTO_TYPES + PARTIAL_TYPES + ARCHIVE_TYPES + ["txt"]) | F.lower("name").contains("changelog"))
    )
    videos = below(plain_files(files), video_root).filter(~ext_in(VIDEOS_TO_NAME))
    return photos.select("file_id", "path", F.lit("images").alias("profile")).unionByName(
        videos.select("file_id", "path", F.lit("videos").alias("profile"))
    )


def empty_folders(files: DataFrame) -> DataFrame:
    """``file_id, path, empty, file_free, depth`` for folders with no children or no file below."""
    children = files.select(F.col("dir").alias("path")).distinct().withColumn("_has_child", F.lit(True))
    with_files = with_ancestors(plain_files(files)).select(F.col("ancestor").alias("path")).distinct().withColumn(
        "_has_file", F.lit(True)
    )
    f = folders(files).join(children, "path", "left").join(with_files, "path", "left")
    out = f.select(
        "file_id",
        "path",
        F.col("_has_child").isNull().alias("empty"),
        F.col("_has_file").isNull().alias("file_free"),
        F.size(F.split("path", "/")).cast("int").alias("depth"),
    )
    return out.filter(F.col("empty") | F.col("file_free"))


def recent_files(files: DataFrame, roots: Sequence[str], as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Files under ``roots`` modified strictly after ``as_of - days``, outside spooler folders."""
    edge = as_of - dt.timedelta(days=days)
    return plain_files(files).filter(
        F.col("root").isin(list(roots))
        & (F.col("modified") > F.lit(edge))
        & ~F.lower("path").contains(SPOOLER_MARK)
    )


def folder_sizes(files: DataFrame) -> DataFrame:
    """Per folder at or below a root: files and bytes at any depth below it, and directly in it.

    Files add up in their own folder first, so only folders are spread over their ancestors.
    A path listed twice counts once, with its greatest size and latest time.
    """

    def ancestors(path: Column) -> Column:
        parts = F.split(path, "/")
        return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))

    listed = files.where("not is_dir and path is not null").groupBy("path").agg(
        F.max(F.coalesce("size", F.lit(0))).alias("size"), F.max("modified").alias("modified")
    )
    parent = F.regexp_extract("path", "(?s)^(.*)/", 1)
    own = listed.where(F.col("path").contains("/")).groupBy(parent.alias("own")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"), F.max("modified").alias("modified")
    )
    empty = files.where("is_dir and path is not null").select(F.col("path").alias("folder")).distinct()
    direct = F.col("folder") == F.col("own")
    totals = (
        own.withColumn("folder", F.explode(ancestors(F.col("own"))))
        .unionByName(empty, allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_files"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"),
            F.coalesce(F.sum(F.when(direct, F.col("n"))), F.lit(0)).alias("own_files"),
            F.coalesce(F.sum(F.when(direct, F.col("bytes"))), F.lit(0)).alias("own_bytes"),
            F.max("modified").alias("last_modified"),
        )
    )
    roots = files.select(F.col("root").alias("above")).distinct()
    inside = totals.select("folder", F.explode(ancestors(F.col("folder"))).alias("above")).join(roots, "above", "left_semi")
    return totals.join(inside.select("folder"), "folder", "left_semi")


def log_snapshot(recent: DataFrame) -> DataFrame:
    """One row per root and path of ``recent``: the listing changed last, with its path below the root."""
    rest = ["size", "head"]
    last = recent.groupBy("root", "path").agg(F.max(F.struct("modified", "file_id", *rest)).alias("f"))
    prefix = F.concat("root", F.lit("/"))
    below = F.when(F.startswith("path", prefix), F.substr("path", F.length(prefix) + 1)).otherwise(F.col("path"))
    return last.select("root", "path", below.alias("relative_path"), "f.size", "f.modified", "f.head")


def volume_by_source(recent: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Per listed root (also those without files): file count and total size in GiB to 2 places."""
    spark = recent.sparkSession
    listed = spark.createDataFrame([(r,) for r in roots], "root string")
    totals = recent.groupBy("root").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum(F.coalesce("size", F.lit(0))).alias("_bytes")
    )
    gb = N.quotient(F.coalesce("_bytes", F.lit(0)), 1 << 30, 2)
    return listed.join(totals, "root", "left").select(
        "root",
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        gb.cast("double").alias("gb"),
        F.concat(F.format_number(gb, 2), F.lit(" GB")).alias("label"),
    )


def plan_conversions(files: DataFrame, root: str, dest: str) -> DataFrame:
    """Encoder work list: each video to '<dest><rel dir>/<stem>_CRF24_HEVC.mp4', clashes suffixed."""
    srcs = below(plain_files(files), root).filter(ext_in(VIDEOS_TO_CONVERT)).dropDuplicates(["path"])
    rel = F.substring(F.col("dir"), len(root) + 1, 1 << 30)
    claims = srcs.select(
        F.lower(F.concat(F.lit(dest), rel)).alias("scope"),  # folders that differ only in case are one
        "path",
        F.concat(P.stem(F.col("name")), F.lit(CONVERTED_SUFFIX + ".mp4")).alias("name"),
    )
    named = assign_free_names(claims)
    folder = F.substring(F.regexp_replace("path", "/[^/]*$", ""), len(root) + 1, 1 << 30)
    return plan(named, "convert", F.concat(F.lit(dest), folder, F.lit("/"), F.col("final_name")), "hevc")


def plan_webp_conversions(files: DataFrame, root: str) -> DataFrame:
    """WEBP images to '<stem>.jpg' alongside, clashes with existing names suffixed per folder."""
    srcs = below(plain_files(files), root).filter(ext_in(["webp"])).dropDuplicates(["path"])
    claims = srcs.select(F.col("dir").alias("scope"), "path", F.concat(P.stem(F.col("name")), F.lit(".jpg")).alias("name"))
    taken = plain_files(files).join(srcs.select("dir").distinct(), "dir", "left_semi").select(
        F.col("dir").alias("scope"), "name"
    )
    named = assign_free_names(claims, taken)
    return plan(named, "convert", F.concat(F.col("scope"), F.lit("/"), F.col("final_name")), "webp")


def reconcile_conversions(log: DataFrame, files: DataFrame) -> DataFrame:
    """Which file to delete after encoding, from the latest attempt per source."""
    order = F.struct(
        (-F.unix_micros("finished_at")).alias("t"),
        F.col("exit_code").alias("exit_code"),
        F.col("output_size").isNotNull().alias("has_out"),
        F.col("output_size").alias("output_size"),
        F.col("target").alias("target"),
    )
    latest = log.groupBy("path").agg(F.min(order).alias("_a"))
    sizes = plain_files(files).groupBy("path").agg(F.max("size").alias("source_size"))
    joined = latest.join(sizes, "path")
    code, out = F.col("_a.exit_code"), F.col("_a.output_size")
    ok = (code == 0) & out.isNotNull()
    action = (
        F.when(ok & (out < F.col("source_size")), F.lit("drop_source"))
        .when(ok, F.lit("drop_output"))
        .when(out.isNotNull(), F.lit("drop_output"))
        .otherwise(F.lit("none"))
    )
    delete = (
        F.when(action == F.lit("drop_source"), F.col("path"))
        .when(action == F.lit("drop_output"), F.col("_a.target"))
    )
    return joined.select(
        "path",
        F.col("_a.target").alias("target"),
        code.alias("exit_code"),
        out.alias("output_size"),
        F.col("source_size").cast("long"),
        action.alias("action"),
        delete.alias("delete"),
    )


def restore_original_names(files: DataFrame, root: str) -> DataFrame:
    """Cloud files whose name differs from their first revision's name."""
    drive = plain_files(files).filter((F.col("root") == F.lit(root)) & (F.size("revision_names") > 0))
    original = F.col("revision_names")[0]
    size_mb = N.quotient(F.col("size"), 1 << 20, 3).cast("string")
    return drive.filter(F.col("name") != original).select(
        "name",
        original.alias("original_name"),
        "file_id",
        "created",
        size_mb.alias("size_mb"),
        "url",
        "description",
        "mime_type",
    )


def volume_by_type(files: DataFrame) -> DataFrame:
    """Per root and lower-cased extension: files, bytes and modification range."""
    return plain_files(files).groupBy("root", F.lower("ext").alias("ext_key")).agg(
        F.count(F.lit(1)).cast("long").alias("n_files"),
        F.sum(F.coalesce("size", F.lit(0))).cast("long").alias("total_bytes"),
        F.min("modified").alias("first_modified"),
        F.max("modified").alias("last_modified"),
    )


def duplicate_listings(files: DataFrame) -> DataFrame:
    """Paths listed more than once, with their sorted ids and distinct roots."""
    return (
        files.groupBy("path")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_listings"),
            F.sort_array(F.collect_list("file_id")).alias("file_ids"),
            F.sort_array(F.collect_set("root")).alias("roots"),
        )
        .filter(F.col("n_listings") > 1)
    )


def run_summary(files: DataFrame, triage: DataFrame, root: str) -> DataFrame:
    """One row: folders, photos, archives and LQ / CS photos below ``root``."""
    inside = below(files, root)
    f = inside.filter(~F.col("is_dir"))
    counts = inside.agg(
        F.count_if(F.col("is_dir")).cast("long").alias("n_folders"),
    )
    kinds = f.agg(
        F.count_distinct(F.when(ext_in(PHOTO_TYPES), F.col("path"))).cast("long").alias("n_images"),
        F.count_distinct(F.when(ext_in(ARCHIVE_TYPES), F.col("path"))).cast("long").alias("n_archives"),
    )
    t = below(triage, root).agg(
        F.count_distinct(F.when(F.col("class") == F.lit("LQ"), F.col("path"))).cast("long").alias("n_lq"),
        F.count_distinct(F.when(F.col("class") == F.lit("CS"), F.col("path"))).cast("long").alias("n_cs"),
    )
    return counts.crossJoin(kinds).crossJoin(t)


# --- reference SQL (DuckDB) for the inventory summaries -----------------------------------

INVENTORY_VOLUME_BY_TYPE_SQL = """
SELECT root, lower(ext) AS ext_key, count(*) AS n_files, CAST(sum(coalesce(size, 0)) AS BIGINT) AS total_bytes,
       min(modified) AS first_modified, max(modified) AS last_modified
FROM file_entries WHERE NOT is_dir
GROUP BY root, lower(ext)
"""

DUPLICATE_LISTED_PATHS_SQL = """
SELECT path, count(*) AS n_listings, list_sort(list(file_id)) AS file_ids, list_sort(list(DISTINCT root)) AS roots
FROM file_entries
GROUP BY path HAVING count(*) > 1
"""
