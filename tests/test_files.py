"""Folder listing, download status and archive unpacking."""

import os
import tempfile
import zipfile

import pytest
from conftest import ODD, SMALL, assert_same_rows
from tessera.operators import files
from tessera.plans.setup import loadable_members
from tessera.sources.storage import located

CASES = [
    (files.reference_doc_listing, files.REFERENCE_DOC_LISTING_SQL),
    (files.manifest_file_status, files.MANIFEST_FILE_STATUS_SQL),
    (files.pending_downloads_full, files.PENDING_DOWNLOADS_SQL),
    (files.archive_member_extract, files.ARCHIVE_MEMBER_EXTRACT_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)


def test_extract_archives_writes_safe_members_only(spark):
    work = tempfile.mkdtemp(prefix="tessera-zip-")
    arc = os.path.join(work, "feed_a.zip")
    with zipfile.ZipFile(arc, "w") as z:
        z.writestr("stops.txt", "stop_id,stop_name\n1,Gare\n")
        z.writestr("sub/", "")
        z.writestr("sub/notes.txt", "hello")
        z.writestr("../escape.txt", "no")
    dest = os.path.join(work, "out")
    os.makedirs(dest)
    paths = spark.createDataFrame([(arc,)], "archive_path string")
    res = {r["member"]: r for r in files.extract_archives(spark, paths, dest).collect()}
    assert res["stops.txt"]["outcome"] == "extracted" and res["stops.txt"]["loadable"]
    assert res["sub/"]["outcome"] == "directory"
    assert res["../escape.txt"]["outcome"] == "refused"
    assert res["sub/notes.txt"]["outcome"] == "extracted" and not res["sub/notes.txt"]["loadable"]
    with open(os.path.join(dest, "feed_a", "stops.txt")) as fh:
        assert fh.read().startswith("stop_id")
    assert not os.path.exists(os.path.join(work, "escape.txt"))


def test_file_inventory_reads_metadata(spark):
    work = tempfile.mkdtemp(prefix="tessera-inv-")
    os.makedirs(os.path.join(work, "deep", "er é"))
    for name, body in [("a.pdf", b"x" * 2048), ("b.csv", b""), ("_SUCCESS", b""), (".part", b"12"), ("deep/er é/c d#.txt", b"123")]:
        with open(os.path.join(work, name), "wb") as fh:
            fh.write(body)
    inv = files.file_inventory(spark, work)
    sizes = {os.path.basename(r["path"]): r["length"] for r in inv.collect()}
    assert sizes == {"a.pdf": 2048, "b.csv": 0, "_SUCCESS": 0, ".part": 2, "c d#.txt": 3}
    listing = files.folder_listing(inv, work)
    assert [(r["file_name"], r["size_kb"]) for r in listing.collect()] == [(".part", 0), ("_SUCCESS", 0), ("a.pdf", 2), ("b.csv", 0)]
    top = files.file_inventory(spark, f"file:{work}", recursive=False)
    assert {r["path"] for r in top.collect()} == {f"file:{work}/{n}" for n in ("a.pdf", "b.csv", "_SUCCESS", ".part")}
    assert files.file_inventory(spark, os.path.join(work, "missing")).count() == 0


def test_archives_under_a_uri(spark):
    work = tempfile.mkdtemp(prefix="tessera-uri-")
    with zipfile.ZipFile(os.path.join(work, "feed b.zip"), "w") as z:
        z.writestr("stops.txt", "stop_id\n1\n")
    paths = spark.createDataFrame([(f"file://{work}/feed b.zip",), (f"{work}/none.zip",)], "archive_path string")
    assert files.extract_archives(spark, paths, f"file:{work}/out").where("loadable").count() == 1
    assert spark.read.text(f"{work}/out/feed b/stops.txt").count() == 2
    with pytest.raises(ValueError, match="cannot open files under nowhere://host/a"):
        located("nowhere://host/a")


def test_refused_members_are_logged(spark, caplog):
    members = spark.createDataFrame([("stops.txt", "extracted", True), ("../x.txt", "refused", False), ("a/", "directory", False)],
                                    "member string, outcome string, loadable boolean")
    assert loadable_members("feed.zip", members) == {"stops.txt"}
    assert "feed.zip: member ../x.txt" in caplog.text and "a/" not in caplog.text
