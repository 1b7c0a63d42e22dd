"""Archive expansion: member rows, cleaned folder names and one error row per damaged archive."""

import os
import tempfile
import zipfile

from sheaf.sources.archives import archive_members, list_archives


def test_members_folders_and_damaged_archive(spark):
    root = tempfile.mkdtemp(prefix="archives-test-")
    with zipfile.ZipFile(f"{root}/my report (v2).zip", "w") as zf:
        zf.writestr("a.txt", "héllo".encode("utf-8"))
        zf.writestr("sub/", b"")
        zf.writestr("sub/b.txt", b"")
    with zipfile.ZipFile(f"{root}/..x..zip", "w") as zf:
        zf.writestr("c.txt", b"abc")
    # made up for the test: bytes that are not a ZIP archive
    with open(f"{root}/broken.zip", "wb") as fh:
        fh.write(b"not a zip at all")
    os.makedirs(f"{root}/nested")
    with zipfile.ZipFile(f"{root}/nested/deep.zip", "w") as zf:
        zf.writestr("d.txt", b"1234")

    rows = {
        (r.archive[len(root):], r.folder[len(root):], r.member_path and r.member_path[len(root):], r.size, r.error is None)
        for r in archive_members(list_archives(spark, root)).collect()
    }
    assert rows == {
        ("/my report (v2).zip", "/my.report.v2", "/my.report.v2/a.txt", 6, True),
        ("/my report (v2).zip", "/my.report.v2", "/my.report.v2/sub/b.txt", 0, True),
        ("/..x..zip", "/x", "/x/c.txt", 3, True),
        ("/broken.zip", "/broken", None, None, False),
        ("/nested/deep.zip", "/nested/deep", "/nested/deep/d.txt", 4, True),
    }
