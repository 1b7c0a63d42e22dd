"""File inventory queries over ``file_entries`` (and ``encode_log``, ``color_samples``)."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators import images as I
from sheaf.operators import inventory as V
from sheaf.plans import workflows as W
from sheaf.sources.sinks import append_table, output_root, replace_report, write_snapshot
from sheaf.tables import read_table

PHOTO_ROOT = "//nas-a1/photos"
VIDEO_ROOT = "//nas-a1/video"
PHONE_ROOT = "D:/phone_import"
DRIVE_ROOT = "drive://shared"
LOG_ROOTS = ("E:/gateway/logs", "E:/gateway/reports")
VIDEO_OUT = "//nas-b2/out"
CONVERTED_OUT = "//nas-b2/converted"
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_RUN_ID = "000000"
#: Two days; the second run of the first day replaces what the first one stored.
SNAPSHOT_RUNS = tuple(
    dt.datetime(*day, tzinfo=dt.timezone.utc) for day in ((2025, 12, 25), (2026, 1, 1), (2025, 12, 25, 12))
)


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "file_entries")


def extension_split(spark: SparkSession, base_dir: str, extensions: Sequence[str] = V.CATALOGUE_TYPES) -> DataFrame:
    """Files of the catalogue types versus the rest, with both counts."""
    return V.split_by_extension(_files(spark, base_dir), extensions)


def sanitized_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image, video and release forms of every name."""
    return V.sanitize_names(_files(spark, base_dir))


def complete_download_folders(spark: SparkSession, base_dir: str, root: str = VIDEO_ROOT, mask: str = "") -> DataFrame:
    """Top-level download folders without a partial download."""
    return V.complete_folders(_files(spark, base_dir), root, mask)


def active_album_folders(spark: SparkSession, base_dir: str, root: str = PHOTO_ROOT, depth: int = 1) -> DataFrame:
    """Album folders at a depth holding a real file, class folders excluded."""
    return V.album_folders(_files(spark, base_dir), root, depth).select("file_id", "path", "name")


def lift_leaf_folders(spark: SparkSession, base_dir: str, root: str = PHOTO_ROOT) -> DataFrame:
    """Move plan lifting leaf folders beside their album."""
    files = _files(spark, base_dir)
    return V.lift_leaf_folders(files, V.album_folders(files, root, 1))


def natural_sort_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Natural-order position of each file within its folder."""
    return V.natural_positions(_files(spark, base_dir))


def numbered_set_folders(
    spark: SparkSession, base_dir: str, root: str = PHOTO_ROOT, depth: int = 1, start: int = 1
) -> DataFrame:
    """Rename plan numbering album folders as sets of their parent."""
    files = _files(spark, base_dir)
    return V.number_folders(files, V.album_folders(files, root, depth), start)


def numbered_images(spark: SparkSession, base_dir: str, root: str = PHOTO_ROOT) -> DataFrame:
    """Rename plan numbering photos after their folder in natural order."""
    return V.number_files(_files(spark, base_dir), root)


def videos_named_after_folder(spark: SparkSession, base_dir: str, root: str = VIDEO_ROOT, out: str = VIDEO_OUT) -> DataFrame:
    """Move plan naming videos after their folder."""
    return V.name_after_folder(_files(spark, base_dir), root, out)


def collision_free_targets(spark: SparkSession, base_dir: str, root: str = PHONE_ROOT, dest: str | None = None) -> DataFrame:
    """Flat gathering of the phone imports with collision-free names."""
    return V.gather_files(_files(spark, base_dir), root, dest or root + "/_all")


def phone_quarantine_plan(
    spark: SparkSession,
    base_dir: str,
    root: str = PHONE_ROOT,
    dest: str | None = None,
    types: Sequence[str] = V.QUARANTINE_TYPES,
) -> DataFrame:
    """Move plan quarantining animations and videos with collision-free names."""
    moved = V.gather_files(_files(spark, base_dir), root, dest or root + "/_quarantine", types)
    return V.plan(moved, "move", F.col("target"), "quarantine")


def extension_repair_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rename plan for extensions that disagree with the detected image type."""
    files = _files(spark, base_dir)
    return V.repair_extensions(files, I.detect_formats(files))


def junk_file_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files the photo library and the video folders do not keep."""
    return V.junk_files(_files(spark, base_dir), PHOTO_ROOT, VIDEO_ROOT)


def empty_folder_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Empty and file-free folders with their depth."""
    return V.empty_folders(_files(spark, base_dir))


def recent_log_files(
    spark: SparkSession,
    base_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = 7,
    roots: Sequence[str] = LOG_ROOTS,
) -> DataFrame:
    """Gateway logs changed within ``days`` before ``as_of``, outside spooler folders."""
    recent = V.recent_files(_files(spark, base_dir), roots, as_of, days)
    return recent.select("file_id", "root", "path", "size", "modified")


def volume_by_source(
    spark: SparkSession,
    base_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = 7,
    roots: Sequence[str] = LOG_ROOTS,
) -> DataFrame:
    """Total size in GB of the recent gateway logs per source root."""
    return V.volume_by_source(recent_log_files(spark, base_dir, as_of, days, roots), roots)


def video_conversion_worklist(
    spark: SparkSession, base_dir: str, root: str = VIDEO_ROOT, dest: str = CONVERTED_OUT
) -> DataFrame:
    """Encoder work list into a mirrored tree with collision-free targets."""
    return V.plan_conversions(_files(spark, base_dir), root, dest)


def conversion_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which file to delete per encoded source."""
    return V.reconcile_conversions(read_table(spark, base_dir, "encode_log"), _files(spark, base_dir))


def original_name_report(spark: SparkSession, base_dir: str, root: str = DRIVE_ROOT, path: str | None = None) -> DataFrame:
    """Cloud files renamed since their first revision; replaces the standing report."""
    report = V.restore_original_names(_files(spark, base_dir), root)
    return replace_report(report, path or f"{output_root(spark)}/original_name_report")


def inventory_volume_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """File counts, bytes and time range per root and extension."""
    return V.volume_by_type(_files(spark, base_dir))


def duplicate_listed_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths listed more than once because scanned roots overlap."""
    return V.duplicate_listings(_files(spark, base_dir))


def photo_library_run_summary(spark: SparkSession, base_dir: str, root: str = PHOTO_ROOT) -> DataFrame:
    """Counts of folders, photos, archives and LQ / CS photos."""
    files = _files(spark, base_dir)
    return V.run_summary(files, I.triage_images(I.image_dimensions(files), files), root)


def photo_library_cleanup(
    spark: SparkSession,
    base_dir: str,
    root: str = PHOTO_ROOT,
    run_ts: dt.datetime = DEFAULT_AS_OF,
    log_path: str | None = None,
) -> DataFrame:
    """Whole photo-library plan, stamped with the run time and appended to the library's change log."""
    changes = W.photo_library_cleanup(_files(spark, base_dir), root, run_ts)
    append_table(changes, log_path or f"{output_root(spark)}/photo_library_changes")
    return changes


def video_release_rename_plan(
    spark: SparkSession, base_dir: str, root: str = VIDEO_ROOT, out: str = VIDEO_OUT, mask: str = ""
) -> DataFrame:
    """Whole release-folder plan."""
    return W.video_release_plan(_files(spark, base_dir), root, out, mask)


def phone_import_plan(
    spark: SparkSession, base_dir: str, root: str = PHONE_ROOT, run_id: str = DEFAULT_RUN_ID
) -> DataFrame:
    """Whole phone-import plan."""
    return W.phone_import_plan(_files(spark, base_dir), read_table(spark, base_dir, "color_samples"), root, run_id)


def rename_change_log(
    spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_AS_OF, log_path: str | None = None
) -> DataFrame:
    """Stamped folder moves, folder renames and photo renames of a run, appended to the change log."""
    files = _files(spark, base_dir)
    albums = V.album_folders(files, PHOTO_ROOT, 1)
    rows = (
        V.lift_leaf_folders(files, albums)
        .unionByName(V.number_folders(files, albums))
        .unionByName(V.number_files(files, PHOTO_ROOT))
    )
    stamped = W.stamp_plan(rows, run_ts)
    append_table(stamped, log_path or f"{output_root(spark)}/rename_change_log")
    return stamped


def folder_size_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and bytes in and below every folder."""
    return V.folder_sizes(_files(spark, base_dir))


def gateway_log_snapshot(
    spark: SparkSession,
    base_dir: str,
    runs: Sequence[dt.datetime] = SNAPSHOT_RUNS,
    days: int = 7,
    roots: Sequence[str] = LOG_ROOTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Store the recent gateway logs of each run under its UTC day, then return the whole snapshot.

    A run replaces its own day and leaves the others.  Without ``out_dir`` the snapshot starts empty.
    """
    path = out_dir or f"{output_root(spark)}/gateway_log_snapshot-{uuid.uuid4().hex}"
    for as_of in runs:
        write_snapshot(V.log_snapshot(V.recent_files(_files(spark, base_dir), roots, as_of, days)), path, as_of.date(), "root")
    schema = "day date, root string, path string, relative_path string, size long, modified timestamp, head binary"
    return spark.read.schema(schema).parquet(path).select("day", "root", "path", "relative_path", "size", "modified", "head")
