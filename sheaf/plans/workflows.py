"""Whole library jobs composed from the inventory operators; each returns one plan.

The steps of a job build on each other: every step plans from the inventory as the steps before
it leave it.  Carried out in the order of ``step_no``, the rows of a plan always find their file
at ``path`` and its ``target`` free.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.functions import paths as P
from sheaf.functions import text as X
from sheaf.operators import images as I
from sheaf.operators import inventory as V
from sheaf.plans.applying import apply_plan, listed_once, with_free_targets
from sheaf.session import written


class _Job:
    """A plan in the making, and the inventory that its steps so far lead to."""

    def __init__(self, files: DataFrame, root: str) -> None:
        self.root = root
        self._files = written(listed_once(files), "inventory")
        self._unapplied: DataFrame | None = None
        self._steps: list[DataFrame] = []

    @property
    def files(self) -> DataFrame:
        """The inventory after all steps so far."""
        if self._unapplied is not None:
            self._files = written(apply_plan(self._files, self._unapplied, self.root), "inventory")
            self._unapplied = None
        return self._files

    def _add(self, name: str, rows: DataFrame) -> None:
        self._unapplied = rows
        number = F.lit(len(self._steps) + 1).alias("step_no")
        self._steps.append(rows.select(number, F.lit(name).alias("step"), "action", "path", "target", "reason"))

    def step(self, name: str, plan: DataFrame) -> None:
        """Carry out ``plan``, with suffixes where its targets aren't free."""
        files = self.files
        self._add(name, written(with_free_targets(written(plan, f"wanted-{name}"), files), name))

    def delete(self, name: str, found: DataFrame, reason: str) -> None:
        """Delete the paths of ``found``."""
        self._add(name, written(V.plan(found, "delete", F.lit(None).cast("string"), reason), name))

    def remove_empty_folders(self) -> None:
        """Delete the folders that hold no file at any depth."""
        empty = V.empty_folders(V.below(self.files, self.root)).where("file_free")
        self.delete("remove_empty_folders", empty, "empty folder")

    def plan(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self._steps)


def stamp_plan(plan: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Prefix a plan with ``stamp`` = ``run_ts`` formatted yyyyMMdd_HHmmss (UTC)."""
    ts = run_ts.astimezone(dt.timezone.utc) if run_ts.tzinfo else run_ts
    return plan.select(F.lit(ts.strftime("%Y%m%d_%H%M%S")).alias("stamp"), *plan.columns)


def archive_targets(files: DataFrame, root: str) -> DataFrame:
    """Extract plan: each ZIP below ``root`` into a folder named after the cleaned archive name."""
    zips = V.below(V.plain_files(files), root).filter(V.ext_in(["zip"])).dropDuplicates(["path"])
    folder = F.regexp_replace(X.image_name(F.col("name")), r"(?i)\.zip$", "")
    return V.plan(zips, "extract", F.concat(F.col("dir"), F.lit("/"), folder), "archive")


def _top_folder(root: str) -> F.Column:
    """The folder directly in ``root`` that a path is or lies in."""
    return F.substring_index("path", "/", root.count("/") + 2)


def photo_library_cleanup(files: DataFrame, root: str, run_ts: dt.datetime) -> DataFrame:
    """Extract archives, delete junk, lift leaf folders, triage photos, drop empty folders, number folders and photos.

    Only photos in albums are triaged, and none that lies in a class folder.  What an archive holds
    isn't known before it is extracted, so its members take part once the library is listed again.
    """
    job = _Job(V.below(files, root), root)
    job.step("extract_archives", archive_targets(job.files, root))
    junk = V.junk_files(job.files, root, root).where("profile = 'images'")
    job.delete("delete_junk", junk, "junk")
    job.step("lift_leaf_folders", V.lift_leaf_folders(job.files, V.album_folders(job.files, root)))
    albums = V.album_folders(job.files, root).select(F.col("path").alias("album"))
    sorted_already = F.lower(P.last_segment(F.col("dir"))).isin(V.CLASS_FOLDERS)
    photos = job.files.where(~sorted_already).withColumn("album", _top_folder(root)).join(albums, "album", "left_semi")
    triage = I.triage_images(I.image_dimensions(photos), photos)
    job.step("triage", V.plan(triage, "move", F.col("target"), F.col("class")))
    job.remove_empty_folders()
    job.step("number_folders", V.number_folders(job.files, V.album_folders(job.files, root)))
    job.step("number_photos", V.number_files(job.files, root))
    return stamp_plan(job.plan(), run_ts)


def video_release_plan(files: DataFrame, root: str, out_dir: str, mask: str = "") -> DataFrame:
    """Complete downloads: clean release names, move videos out under their folder's name, delete junk and folders."""
    complete = V.complete_folders(files, root, mask).select(F.col("path").alias("release")).distinct()
    inside = V.below(files, root).withColumn("release", _top_folder(root)).join(complete, "release", "left_semi")
    job = _Job(inside.drop("release").unionByName(V.below(files, out_dir)), root)
    releases = V.folders(job.files).where(F.col("dir") == root)
    clean = F.concat("dir", F.lit("/"), X.release_name(F.col("name")))
    job.step("clean_release_names", V.plan(releases, "rename", clean, "release name"))
    job.step("name_after_folder", V.name_after_folder(job.files, root, out_dir))
    junk = V.below(V.plain_files(job.files), root)
    job.delete("delete_junk", junk, "junk")
    job.remove_empty_folders()
    return job.plan()


def phone_import_plan(files: DataFrame, samples: DataFrame, root: str, run_id: str) -> DataFrame:
    """Quarantine animations and videos, gather the rest flat, repair extensions, convert WEBP, sort by colour."""
    quarantine, gathered = f"{root}/_quarantine", f"{root}/_all"
    job = _Job(V.below(files, root), root)

    placed = F.col("dir").isin(quarantine, gathered)
    loose = V.plain_files(job.files).where(~placed & V.ext_in(V.QUARANTINE_TYPES))
    job.step("quarantine", V.plan(loose, "move", F.concat(F.lit(f"{quarantine}/"), "name"), "quarantine"))
    loose = V.plain_files(job.files).where(~placed)
    job.step("gather", V.plan(loose, "move", F.concat(F.lit(f"{gathered}/"), "name"), "gather"))
    photos = job.files.where(F.col("dir") == gathered)
    job.step("repair_extensions", V.repair_extensions(photos, I.detect_formats(photos)))
    photos = job.files.where(F.col("dir") == gathered)
    job.step("convert_webp", V.plan_webp_conversions(photos, root))
    photos = job.files.where(F.col("dir") == gathered)
    now_at = photos.select("path", F.col("listed_path").alias("sampled"))
    followed = samples.withColumnRenamed("path", "sampled").join(now_at, "sampled")
    ranked = I.rank_by_color(photos, I.color_profile(followed), run_id)
    job.step("sort_by_colour", V.plan(ranked, "rename", F.col("target"), "colour"))
    return job.plan()
