"""File listings, download status and archive unpacking.

A setup run works from two shared folders: raw inputs and reference
documents.  Their listings are DataFrames of ``(path, length,
modification_time)``; ``file_inventory`` builds one from storage, and the jobs
below work on any DataFrame of that shape.
"""

from __future__ import annotations

import os
import posixpath
import uuid
import zipfile
from functools import reduce

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import default_storage, located
from ..tables import checkpoint_dir, read_table, saved
from ..workers import ship_package

RAW_DIR = "/vol/opendata/raw_data"
DOC_DIR = "/vol/opendata/reference_docs"

# GTFS members a feed load reads, by their exact top-level name.
LOADABLE_MEMBERS = ("stops.txt", "routes.txt", "trips.txt", "stop_times.txt")


def file_inventory(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Listing of all files under ``folder`` as ``(path, length, modification_time)``.

    Empty files and names that start with ``_`` or ``.`` are listed too.  Tasks
    list the folders of one depth at a time, so the driver holds no file names.
    Paths begin as ``folder`` is written.  A missing folder gives no rows.
    """
    ship_package(spark)
    storage = default_storage(spark)

    def children(batches):
        for pdf in batches:
            for parent in pdf["path"]:
                files, at = located(parent, storage)
                found = files.get_file_info(fs.FileSelector(at, allow_not_found=True))
                if found:
                    yield pd.DataFrame({
                        "path": [f"{parent.rstrip('/')}/{f.base_name}" for f in found],
                        "length": pd.array([f.size if f.is_file else None for f in found], "Int64"),
                        "modification_time": pd.to_datetime([f.mtime for f in found], utc=True)})

    folders, levels = spark.createDataFrame([(folder,)], "path string"), []
    while not levels or (recursive and not folders.isEmpty()):
        level = saved(spark, folders.repartition("path").mapInPandas(
            children, "path string, length bigint, modification_time timestamp"), "listing")
        levels.append(level.where("length IS NOT NULL"))
        folders = level.where("length IS NULL").select("path")
    return reduce(DataFrame.unionByName, levels)


def children_of(listing: DataFrame, folder: str) -> DataFrame:
    """Listing rows directly inside ``folder`` (not deeper), with their file name."""
    prefix = folder.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return (listing.where(F.col("path").startswith(prefix) & ~rest.contains("/") & (rest != ""))
            .withColumn("file_name", rest))


def folder_listing(listing: DataFrame, folder: str) -> DataFrame:
    """Files directly in ``folder`` by name, with bytes and kilobytes (half to even)."""
    return (children_of(listing, folder)
            .select("file_name", F.col("length").cast("long").alias("size_bytes"),
                    F.bround(F.col("length") / F.lit(1024), 0).cast("long").alias("size_kb"))
            .orderBy("file_name"))


def manifest_status(manifest: DataFrame, listing: DataFrame, raw_dir: str = RAW_DIR,
                    doc_dir: str = DOC_DIR) -> DataFrame:
    """Each manifest entry marked 'ready' (present, non-empty) or 'pending'.

    Input tiers are looked up in the raw folder and documents in the document
    folder, by exact path.  One left join of the (small) manifest against the
    listing; paths are unique in a listing, so no row multiplies.
    """
    expected = manifest.withColumn("path", F.when(
        F.col("tier") == "doc", F.concat(F.lit(doc_dir.rstrip("/") + "/"), "file_name"))
        .otherwise(F.concat(F.lit(raw_dir.rstrip("/") + "/"), "file_name")))
    files = listing.select("path", F.col("length").cast("long").alias("size_bytes"))
    return (expected.join(files, "path", "left")
            .select("file_name", "kind", "tier",
                    F.when(F.coalesce(F.col("size_bytes") > 0, F.lit(False)), "ready")
                    .otherwise("pending").alias("status"),
                    "size_bytes"))


MODE_TIERS = {"quick": ("light", "doc"), "full": ("light", "heavy", "doc")}


def pending_downloads(manifest: DataFrame, listing: DataFrame, mode: str = "full",
                      raw_dir: str = RAW_DIR, doc_dir: str = DOC_DIR) -> DataFrame:
    """Manifest files of the mode's tiers that a setup would still have to fetch."""
    if mode not in MODE_TIERS:
        raise ValueError(f"mode must be one of {sorted(MODE_TIERS)}, not {mode!r}")
    status = manifest_status(manifest.where(F.col("tier").isin(*MODE_TIERS[mode])),
                             listing, raw_dir, doc_dir)
    return (status.where(F.col("status") == "pending").select("file_name", "tier")
            .orderBy("file_name"))


def member_outcome(member: Column | str) -> Column:
    """'directory', 'refused' (absolute or with a '..' segment) or 'extracted'."""
    m = F.col(member) if isinstance(member, str) else member
    escapes = m.startswith("/") | F.array_contains(F.split(m, r"[/\\]"), "..")
    return (F.when(m.endswith("/"), "directory").when(escapes, "refused")
            .otherwise("extracted"))


def member_loadable(member: Column | str, outcome: Column) -> Column:
    """True for an extracted top-level member a feed load reads."""
    m = F.col(member) if isinstance(member, str) else member
    return (outcome == "extracted") & m.isin(*LOADABLE_MEMBERS)


def archive_member_plan(members: DataFrame) -> DataFrame:
    """Per archive member: what unpacking does with it and whether a load uses it."""
    outcome = member_outcome("member")
    return members.select("archive", "member", F.col("size_bytes").cast("long"),
                          outcome.alias("outcome"),
                          member_loadable("member", outcome).alias("loadable"))


def _list_members(storage: str):
    def run(batches):
        for pdf in batches:
            rows = []
            for path in pdf["archive_path"]:
                files, at = located(path, storage)
                if not files.get_file_info(at).size:  # missing or empty
                    continue
                with files.open_input_file(at) as packed, zipfile.ZipFile(packed) as zf:
                    rows += [(path, info.filename, int(info.file_size)) for info in zf.infolist()]
            yield pd.DataFrame(rows, columns=["archive_path", "member", "size_bytes"])
    return run


def _write_members(dest: str, storage: str):
    def run(batches):
        for pdf in batches:
            for path, member, outcome in zip(pdf["archive_path"], pdf["member"], pdf["outcome"]):
                if outcome == "extracted":
                    stem = os.path.splitext(posixpath.basename(path))[0]
                    files, at = located(path, storage)
                    out, target = located(f"{dest.rstrip('/')}/{stem}/{posixpath.normpath(member)}", storage)
                    out.create_dir(posixpath.dirname(target), recursive=True)
                    tmp = f"{target}.part-{uuid.uuid4().hex}"
                    with files.open_input_file(at) as packed, zipfile.ZipFile(packed) as zf, \
                            zf.open(member) as src, out.open_output_stream(tmp) as dst:
                        while chunk := src.read(1 << 22):
                            dst.write(chunk)
                    out.move(tmp, target)
            yield pdf[["archive_path", "member", "outcome"]]
    return run


def extract_archives(spark: SparkSession, archive_paths: DataFrame, dest: str,
                     partitions: int | None = None) -> DataFrame:
    """Unpack every member of many ZIP archives in parallel under ``dest``.

    ``archive_paths`` has one column ``archive_path`` of paths every executor
    can open, local or URIs; ``dest`` must be a fresh shared folder.  Member lists are read
    first (central directories only), then members are spread over tasks, so
    a large archive is unpacked by many tasks at once.  Each member streams to
    a temporary name and is renamed into place, so a retried task rewrites the
    same file.  Members with an absolute path or a ``..`` segment are refused.
    Returns ``(archive, member, size_bytes, outcome, loadable)``.
    """
    checkpoint_dir(spark)
    ship_package(spark)
    storage = default_storage(spark)
    listed = archive_paths.select("archive_path").mapInPandas(
        _list_members(storage), "archive_path string, member string, size_bytes bigint")
    planned = listed.withColumn("outcome", member_outcome("member")).checkpoint()
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    done = (planned.repartition(n, "archive_path", "member")
            .select("archive_path", "member", "outcome")
            .mapInPandas(_write_members(dest, storage), "archive_path string, member string, outcome string")
            .checkpoint())
    res = planned.drop("outcome").join(done, ["archive_path", "member"])
    return res.select(F.element_at(F.split("archive_path", "/"), -1).alias("archive"), "member",
                      "size_bytes", "outcome",
                      member_loadable("member", F.col("outcome")).alias("loadable"))


def reference_doc_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The reference-document folder by file name, from the volume listing."""
    return folder_listing(read_table(spark, folder, "volume_files"), DOC_DIR)


def manifest_file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Ready or pending state of every manifest entry, from the volume listing."""
    return manifest_status(read_table(spark, folder, "load_manifest"),
                           read_table(spark, folder, "volume_files"))


def pending_downloads_full(spark: SparkSession, folder: str) -> DataFrame:
    """Files a full setup would still fetch."""
    return pending_downloads(read_table(spark, folder, "load_manifest"),
                             read_table(spark, folder, "volume_files"), "full")


def archive_member_extract(spark: SparkSession, folder: str) -> DataFrame:
    """What unpacking does with every member of every listed feed archive."""
    return archive_member_plan(read_table(spark, folder, "feed_members"))


REFERENCE_DOC_LISTING_SQL = """
SELECT substr(path, length('/vol/opendata/reference_docs/') + 1) AS file_name,
       length AS size_bytes, CAST(round_even(length / 1024, 0) AS BIGINT) AS size_kb
FROM volume_files
WHERE starts_with(path, '/vol/opendata/reference_docs/')
  AND strpos(substr(path, length('/vol/opendata/reference_docs/') + 1), '/') = 0
ORDER BY file_name
"""

MANIFEST_FILE_STATUS_SQL = """
SELECT m.file_name, m.kind, m.tier,
       CASE WHEN v.length > 0 THEN 'ready' ELSE 'pending' END AS status, v.length AS size_bytes
FROM load_manifest m LEFT JOIN volume_files v
  ON v.path = CASE WHEN m.tier = 'doc' THEN '/vol/opendata/reference_docs/'
                   ELSE '/vol/opendata/raw_data/' END || m.file_name
"""

PENDING_DOWNLOADS_SQL = """
SELECT m.file_name, m.tier FROM load_manifest m LEFT JOIN volume_files v
  ON v.path = CASE WHEN m.tier = 'doc' THEN '/vol/opendata/reference_docs/'
                   ELSE '/vol/opendata/raw_data/' END || m.file_name
WHERE coalesce(v.length, 0) = 0 ORDER BY m.file_name
"""

ARCHIVE_MEMBER_EXTRACT_SQL = """
SELECT archive, member, size_bytes,
  CASE WHEN ends_with(member, '/') THEN 'directory'
       WHEN starts_with(member, '/') OR list_contains(string_split_regex(member, '[/\\\\]'), '..')
       THEN 'refused' ELSE 'extracted' END AS outcome,
  NOT ends_with(member, '/') AND NOT starts_with(member, '/')
    AND NOT list_contains(string_split_regex(member, '[/\\\\]'), '..')
    AND member IN ('stops.txt', 'routes.txt', 'trips.txt', 'stop_times.txt') AS loadable
FROM feed_members
"""
