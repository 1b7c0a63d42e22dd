"""Whole-job plans: carried out step by step, every action finds its file and a free target."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from sheaf.jobs import inventory
from sheaf.plans import workflows as W
from sheaf.plans.applying import apply_plan, listed_once, with_free_targets
from table_checks import assert_same_rows, spark_rows

ENTRY = "file_id long, path string, dir string, name string, ext string, is_dir boolean, size long, head binary"
PLAN = "action string, path string, target string, reason string"


def entries(spark, *paths):
    """An inventory of made-up paths; those ending in '/' are folders."""
    rows = []
    for i, p in enumerate(paths):
        is_dir, p = p.endswith("/"), p.rstrip("/")
        folder, _, name = p.rpartition("/")
        ext = "" if is_dir or "." not in name else name.rpartition(".")[2]
        rows.append((i, p, folder, name, ext, is_dir, None if is_dir else i, None if is_dir else b""))
    return spark.createDataFrame(rows, ENTRY)


def carry_out(paths: set[str], plan) -> set[str]:
    """The paths after ``plan``; fails where an action misses its file or two files meet."""
    steps = defaultdict(list)
    for r in plan.collect():
        steps[r.step_no].append(r)
    for _, rows in sorted(steps.items()):
        assert max(Counter(r.path for r in rows).values()) == 1
        acts = {r.path: r.target for r in rows if r.action != "extract"}
        assert set(acts) <= paths, rows[0].step
        after = []
        for p in paths:
            parts = p.split("/")
            hit = next((h for i in range(len(parts), 0, -1) if (h := "/".join(parts[:i])) in acts), None)
            if hit is None:
                after.append(p)
            elif acts[hit] is not None:
                after.append(acts[hit] + p[len(hit):])
        for target in filter(None, acts.values()):
            parts = target.split("/")
            after += {"/".join(parts[:i]) for i in range(4, len(parts))} - set(after)
        assert len({p.lower() for p in after}) == len(after), rows[0].step
        paths = set(after)
    return paths


def test_moved_folder_takes_its_content_and_deeper_rows_decide(spark):
    files = listed_once(entries(spark, "r/a/", "r/a/x/", "r/a/x/1.JPG", "r/a/2.txt", "r/b/", "r/b/3.txt", "r/ab/4"))
    plan = spark.createDataFrame(
        [("move", "r/a", "r/b", ""), ("move", "r/b", "r/a", ""), ("move", "r/a/x", "r/new/y", ""), ("delete", "r/a/2.txt", None, "")], PLAN
    )
    got = apply_plan(files, plan, "r").select("path", "dir", "name", "ext", "is_dir", "listed_path")
    assert_same_rows(spark_rows(got), [
        ("r/b", "r", "b", "", True, "r/a"), ("r/a", "r", "a", "", True, "r/b"), ("r/a/3.txt", "r/a", "3.txt", "txt", False, "r/b/3.txt"),
        ("r/new/y", "r/new", "y", "", True, "r/a/x"), ("r/new/y/1.JPG", "r/new/y", "1.JPG", "JPG", False, "r/a/x/1.JPG"),
        ("r/new", "r", "new", "", True, None), ("r/ab/4", "r/ab", "4", "", False, "r/ab/4"),
    ])


def test_targets_avoid_each_other_and_staying_files(spark):
    files = listed_once(entries(spark, "r/a/1.jpg", "r/b/1.jpg", "r/c/1.JPG", "r/c/2.jpg", "r/c/3.jpg"))
    plan = spark.createDataFrame(
        [("move", "r/a/1.jpg", "r/c/1.jpg", ""), ("move", "r/b/1.jpg", "r/c/1.jpg", ""), ("rename", "r/c/2.jpg", "r/c/3.jpg", ""),
         ("rename", "r/c/3.jpg", "r/c/2.jpg", "")], PLAN
    )
    got = {r.path: r.target for r in with_free_targets(plan, files).collect()}
    assert got == {"r/a/1.jpg": "r/c/1_1.jpg", "r/b/1.jpg": "r/c/1_2.jpg", "r/c/2.jpg": "r/c/3.jpg", "r/c/3.jpg": "r/c/2.jpg"}


def test_videos_are_named_after_the_cleaned_release(spark):
    files = entries(spark, "v/", "v/My Show 720p x/", "v/My Show 720p x/a.mkv", "v/My Show 720p x/a.nfo", "v/half/", "v/half/b.part",
                    "v/half/b.mkv", "out/My.Show.720p.mkv")
    got = {(r.step, r.path): r.target for r in W.video_release_plan(files, "v", "out").collect()}
    assert got == {
        ("clean_release_names", "v/My Show 720p x"): "v/My.Show.720p",
        ("name_after_folder", "v/My.Show.720p/a.mkv"): "out/My.Show.720p_1.mkv",
        ("delete_junk", "v/My.Show.720p/a.nfo"): None,
        ("remove_empty_folders", "v/My.Show.720p"): None,
    }


@pytest.mark.parametrize("job", ["photo_library_cleanup", "phone_import_plan", "video_release_rename_plan"])
def test_plans_can_be_carried_out(spark, data_root, job):
    base = f"{data_root}/sf0.01"
    roots = {"photo_library_cleanup": [inventory.PHOTO_ROOT], "phone_import_plan": [inventory.PHONE_ROOT]}.get(
        job, [inventory.VIDEO_ROOT, inventory.VIDEO_OUT]
    )
    listed = {r.path for r in spark.read.parquet(f"{base}/file_entries.parquet").select("path").collect()}
    inside = {p for p in listed if any(p.startswith(r + "/") for r in roots)}
    plan = getattr(inventory, job)(spark, base)
    assert plan.count() > 0
    after = carry_out(inside, plan)
    assert after and after != inside
