"""Folders with the same content and images that look alike, against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

from sheaf.operators import copies as C
from sheaf.tables import read_table
from table_checks import assert_same_rows, duck_rows, spark_rows


def test_folders_with_the_same_files(spark):
    rng = random.Random(5)
    files = {}
    for _ in range(400):
        folder = "/".join(rng.choice("ab") for _ in range(rng.randint(1, 4)))
        files[f"{rng.choice(['r', 's:/t'])}/{folder}/{rng.choice(['1', '2', 'A'])}"] = (
            rng.choice([None, 0, 7]) if rng.random() < 0.1 else 7, None if rng.random() < 0.05 else b"x")
    files |= {"r/top": (1, b""), "rest/a/1": (7, b"x")}
    content = defaultdict(dict)
    for path, what in files.items():
        for root in ("r/", "s:/t/"):
            if path.startswith(root):
                parts = path[len(root):].split("/")
                for i in range(1, len(parts)):
                    content[root + "/".join(parts[:i])]["/".join(parts[i:])] = what
    groups = defaultdict(list)
    for folder, inner in content.items():
        groups[tuple(sorted(inner.items(), key=repr))].append(folder)
    found = {f: g for g in groups.values() if len(g) > 1 for f in g}
    want = [
        (f, min(g), len(g), len(content[f]), sum(size or 0 for size, _ in content[f].values()), f.rpartition("/")[0] in found)
        for f, g in found.items()
    ]
    assert want
    df = spark.createDataFrame([(p, *w) for p, w in files.items()], "path string, size long, head binary")
    assert_same_rows(spark_rows(C.duplicate_folders(df, ["r", "s:/t"])), want)


def test_lookalikes_of_the_tables(spark, data_root):
    base = f"{data_root}/sf0.01"
    want = duck_rows(C.LOOKALIKE_IMAGES_SQL, base, ["color_samples"])
    assert want
    assert_same_rows(spark_rows(C.lookalike_images(read_table(spark, base, "color_samples"))), want)


def test_lookalikes_ignore_pixel_size_and_list_equal_images(spark, monkeypatch):
    monkeypatch.setattr(C, "MEMBERS_PER_TASK", 2)
    rows = [("a", 0, 0, 10, 20, 30), ("a", 0, 0, 10, 20, 30), ("b", 5, 9, 13, 20, 27), ("b", 5, 9, 14, 0, 0), ("c", 0, 0, 90, 90, 90)]
    rows += [(f"same{i}", x * (i + 1), 0, 50 * x, 1, 2) for i in range(5) for x in (0, 1)]
    rows += [("near", 0, 0, 0, 1, 98), ("near", 1, 0, 50, 1, 2), ("far", 0, 0, 0, 1, 99), ("far", 1, 0, 50, 1, 2), ("tall", 0, 0, 0, 1, 2), ("tall", 0, 1, 50, 1, 2)]
    df = spark.createDataFrame(rows, "path string, x int, y int, r int, g int, b int")
    same = [f"same{i}" for i in range(5)]
    want = [("a", "b", 2.0), ("far", "near", 1 / 6)] + [("near", s, 16.0) for s in same]
    want += [(p, q, 0.0) for p in same for q in same if p < q]
    assert_same_rows(spark_rows(C.lookalike_images(df)), want)
    assert C.lookalike_images(df.limit(0)).count() == 0


def test_lookalikes_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(C, "VALUES_PER_BLOCK", 160)
    monkeypatch.setattr(C, "IMAGES_PER_BLOCK", 10)
    rows, save = {}, C.written

    def counted(df, name):
        table = save(df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(C, "written", counted)
    rng = random.Random(8)
    images = {f"i{n}": [[100 + 20 * (n % 3) + rng.randint(-30, 30) for _ in "rgb"] for _ in range(4)] for n in range(120)}
    df = spark.createDataFrame(
        [(p, i % 2, i // 2, *colours) for p, spots in images.items() for i, colours in enumerate(spots)],
        "path string, x int, y int, r int, g int, b int",
    )
    want = []
    for p, one in images.items():
        for q, other in images.items():
            total = sum(abs(u - v) for s, t in zip(one, other) for u, v in zip(s, t))
            if p < q and total <= 16 * 12:
                want.append((p, q, total / 12))
    assert want
    assert_same_rows(spark_rows(C.lookalike_images(df)), want)
    assert 1 < rows["blocks"] < len(images) / 2
