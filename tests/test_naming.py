"""Collision-free names against a sequential brute force, on built inputs with awkward names."""

from __future__ import annotations

import random

from sheaf.operators.inventory import repair_extensions
from sheaf.plans.naming import assign_free_names


def _split(name: str) -> tuple[str, str]:
    i = name.rfind(".")
    return (name, "") if i < 0 else (name[:i], name[i:])


def brute_force(claims: list[tuple[str, str, str]], taken: list[tuple[str, str]]) -> dict[str, str]:
    """The one-claimant-at-a-time rule: winners first, then each loser takes the smallest free suffix."""
    out: dict[str, str] = {}
    by_scope: dict[str, list[tuple[str, str]]] = {}
    for scope, path, name in claims:
        by_scope.setdefault(scope, []).append((path, name))
    for scope, items in by_scope.items():
        items = sorted(set(items), key=lambda pn: (pn[0].lower(), pn[0]))
        taken_l = {n.lower() for s, n in taken if s == scope}
        claimed_l = {n.lower() for _, n in items}
        given: set[str] = set()
        losers = []
        first_seen: set[str] = set()
        for path, name in items:
            ln = name.lower()
            if ln not in taken_l and ln not in first_seen:
                out[path] = name
                given.add(ln)
            else:
                losers.append((path, name))
            first_seen.add(ln)
        for path, name in losers:
            stem, ext = _split(name)
            m = 1
            while True:
                cand = f"{stem}_{m}{ext}"
                lc = cand.lower()
                if lc not in taken_l and lc not in claimed_l and lc not in given:
                    break
                m += 1
            out[path] = cand
            given.add(lc)
    return out


def _run(spark, claims, taken):
    c = spark.createDataFrame(claims, "scope string, path string, name string")
    t = spark.createDataFrame(taken, "scope string, name string")
    return {r["path"]: r["final_name"] for r in assign_free_names(c, t).collect()}


def test_documented_example(spark):
    claims = [("d", "/x/a", "a"), ("d", "/y/a", "a"), ("d", "/z/a", "a_1")]
    assert sorted(_run(spark, claims, []).values()) == ["a", "a_1", "a_2"]


def test_case_clashes_taken_names_and_dotless_names(spark):
    claims = [
        ("d", "/p/IMG.JPG", "IMG.JPG"),
        ("d", "/q/img.jpg", "img.jpg"),
        ("d", "/r/img_1.jpg", "img_1.jpg"),
        ("d", "/s/README", "README"),
        ("d", "/t/readme", "readme"),
        ("d", "/u/.hidden", ".hidden"),
        ("d", "/v/.hidden", ".hidden"),
        ("e", "/w/img.jpg", "img.jpg"),
    ]
    taken = [("d", "Img.jpg"), ("d", "img_2.JPG"), ("e", "other.png")]
    got = _run(spark, claims, taken)
    assert got == brute_force(claims, taken)
    for scope in ("d", "e"):
        names = [got[p].lower() for s, p, _ in claims if s == scope]
        assert len(names) == len(set(names))


def test_random_inputs_match_brute_force(spark):
    rng = random.Random(7)
    stems = ["a", "A", "b", "a_1", "a_2", "b_1", "photo", "Photo_3"]
    exts = ["", ".jpg", ".JPG", ".png"]
    for _ in range(3):
        claims = []
        for i in range(60):
            scope = rng.choice(["s1", "s2"])
            name = rng.choice(stems) + rng.choice(exts)
            claims.append((scope, f"/src{rng.randint(0, 9)}/{i:03d}/{name}", name))
        taken = [(rng.choice(["s1", "s2"]), rng.choice(stems) + rng.choice(exts)) for _ in range(8)]
        assert _run(spark, claims, taken) == brute_force(claims, taken)


def test_repairs_read_the_inventory_once_and_keep_odd_rows(spark, tmp_path):
    # Made up for the test: each name's real type, with a clash, a repeated row and missing values.
    listed = [("d", "a.png", "png", ".jpg"), ("d", "a.png", "png", ".jpg"), ("d", "A.jpg", "jpg", ".jpg"), ("d", "a_1.JPG", "JPG", ".jpg"),
              ("e", "b.jpeg", "jpeg", ".jpg"), ("e", "c", None, ".png"), ("e", "d", "", ".png"), ("e", "f.txt", "txt", None), (None, "g.png", "png", ".gif")]
    rows = [(d, n, f"{d}/{n}", x, False, f) for d, n, x, f in listed] + [("d", "h.png", None, "png", False, ".gif"), ("e", "b.jpg", "e/b.jpg", "", True, None)]
    spark.createDataFrame(rows, "dir string, name string, path string, ext string, is_dir boolean, format string").write.parquet(f"{tmp_path}/files")
    files = spark.read.parquet(f"{tmp_path}/files")
    plan = repair_extensions(files.drop("format"), files.select("path", "format"))
    assert sorted((r.path, r.target) for r in plan.collect()) == [("d/a.png", "d/a_2.jpg"), ("e/b.jpeg", "e/b_1.jpg"), ("e/d", "e/d.png")]
    assert not [f for f in plan.inputFiles() if str(tmp_path) in f]
