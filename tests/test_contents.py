"""Hashes of small files that the test writes."""

import hashlib

from sheaf.sources.contents import file_hash, hash_files


def test_hashes_carry_over_from_block_to_block(tmp_path):
    for size in (0, 1, 7, 8, 1000):
        content = bytes(i % 251 for i in range(size))
        (tmp_path / "f").write_bytes(content)
        assert file_hash(str(tmp_path / "f"), block_bytes=7) == (hashlib.sha256(content).hexdigest().upper(), size)


def test_unreadable_files_have_an_error(spark, tmp_path):
    (tmp_path / "a é").write_bytes(b"abc")
    paths = [str(tmp_path / "a é")] * 2 + [str(tmp_path / "missing"), str(tmp_path), "nul\0", None]
    rows = {r.path: r for r in hash_files(spark.createDataFrame([(p,) for p in paths], "path string")).collect()}
    assert len(rows) == 4
    good = rows.pop(str(tmp_path / "a é"))
    assert (good.sha256, good.n_bytes, good.error) == (hashlib.sha256(b"abc").hexdigest().upper(), 3, None)
    assert all(r.sha256 is None and r.error for r in rows.values())
    assert hash_files(spark.createDataFrame([], "path string")).collect() == []
