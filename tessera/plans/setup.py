"""The setup run: load every dataset of the manifest and report each target table.

A setup reads a manifest of expected files (``file_name, kind, tier,
table_name, region_col, agency``).  ``mode='quick'`` loads the light tier
(facility CSV files and transit feeds); ``mode='full'`` adds the heavy tier
(single-layer GeoPackages and the multi-layer transit GeoPackage).  The mode
is an argument of the call, never state left over from an earlier run.

Inputs come from an ``Inputs`` object.  ``FileInputs`` reads the real files
from a raw-data folder: CSV with Spark's CSV reader, feed archives unpacked in
parallel into a fresh folder, GeoPackage layers with the parallel ``gpkg``
source.  ``TableInputs`` reads the same inputs already staged as Parquet
tables (one row per record line, feature or member line), the form in which
large deliveries are usually landed.

Every table write replaces the table as a whole, so a setup that stopped
midway is resumed by running it again: each target ends with exactly the rows
of one run.
"""

from __future__ import annotations

import logging
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.files import (LOADABLE_MEMBERS, RAW_DIR, extract_archives, file_inventory,
                               member_loadable, member_outcome)
from ..sources.csv import read_csv
from ..sources.gtfs import MEMBERS, read_member
from ..tables import checkpoint_dir, ensure_schema, read_table
from ..workers import ship_package
from .loads import LoadResult, ingest_features, ingest_feed, ingest_rows, report, route_layers

log = logging.getLogger("tessera.setup")

MODE_TIERS = {"quick": ("light",), "full": ("light", "heavy")}


class Inputs:
    """Where a setup finds its manifest, file sizes and the rows of each file."""

    def manifest(self) -> DataFrame:
        raise NotImplementedError

    def file_sizes(self) -> DataFrame:
        """``(file_name, length)`` of the files present in the raw-data folder."""
        raise NotImplementedError

    def csv_rows(self, file_name: str) -> DataFrame:
        raise NotImplementedError

    def feed_members(self, file_name: str, prefix: str) -> dict[str, DataFrame | None]:
        raise NotImplementedError

    def layers(self, file_name: str) -> DataFrame:
        """``(gpkg_file, layer_index, layer, data_type, srid)`` of a GeoPackage file."""
        raise NotImplementedError

    def features(self, file_name: str, layer: str) -> DataFrame:
        """Attribute columns and the geometry blob ``geom`` of one layer."""
        raise NotImplementedError


def _direct_children(listing: DataFrame, folder: str) -> DataFrame:
    prefix = folder.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return (listing.where(F.col("path").startswith(prefix) & ~rest.contains("/") & (rest != ""))
            .select(rest.alias("file_name"), F.col("length").cast("long")))


def loadable_members(archive: str, members: DataFrame) -> set[str]:
    """Members that a load uses.  Each refused one is logged with its archive."""
    rows = members.where(F.col("loadable") | (F.col("outcome") == "refused")).select("member", "loadable").collect()
    for r in rows:
        if not r["loadable"]:
            log.warning("%s: member %s would leave the folder and was refused", archive, r["member"])
    return {r["member"] for r in rows if r["loadable"]}


class TableInputs(Inputs):
    """Inputs staged as Parquet tables in ``folder``.

    ``facility_rows`` holds the record lines of the facility CSV files (column
    ``source_file``), ``gtfs_<member>`` the member lines of every feed
    (column ``feed``), ``feed_members`` the archive listings,
    ``geo_features`` and ``gpkg_layers`` the GeoPackage features and layers,
    ``volume_files`` the listing of the raw-data folder ``raw_dir``.
    """

    def __init__(self, spark: SparkSession, folder: str, raw_dir: str = RAW_DIR) -> None:
        self.spark, self.folder, self.raw_dir = spark, folder, raw_dir

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def manifest(self) -> DataFrame:
        return self._t("load_manifest")

    def file_sizes(self) -> DataFrame:
        return _direct_children(self._t("volume_files"), self.raw_dir)

    def csv_rows(self, file_name: str) -> DataFrame:
        return self._t("facility_rows").where(F.col("source_file") == file_name)

    def feed_members(self, file_name: str, prefix: str) -> dict[str, DataFrame | None]:
        listed = self._t("feed_members").where(F.col("archive") == file_name)
        outcome = member_outcome("member")
        top = loadable_members(file_name, listed.select(
            "member", outcome.alias("outcome"), member_loadable("member", outcome).alias("loadable")))
        out: dict[str, DataFrame | None] = {}
        for m in MEMBERS:
            out[m] = (self._t(f"gtfs_{m}").where(F.col("feed") == prefix)
                      if f"{m}.txt" in top else None)
        return out

    def layers(self, file_name: str) -> DataFrame:
        return self._t("gpkg_layers").where(F.col("gpkg_file") == file_name).select(
            "gpkg_file", "layer_index", "layer", "data_type",
            F.col("srs_id").cast("int").alias("srid"))

    def features(self, file_name: str, layer: str) -> DataFrame:
        return (self._t("geo_features")
                .where((F.col("gpkg_file") == file_name) & (F.col("layer") == layer))
                .drop("fid", "gpkg_file", "layer"))


class FileInputs(Inputs):
    """Real files in ``raw_dir``, readable by every executor (shared storage).

    Feed archives are unpacked under ``work_dir`` into a folder made fresh for
    each load, so members removed from a newer feed are never read from an
    older copy.
    """

    def __init__(self, spark: SparkSession, manifest: DataFrame, raw_dir: str,
                 work_dir: str | None = None) -> None:
        self.spark, self._manifest, self.raw_dir = spark, manifest, raw_dir.rstrip("/")
        self.work_dir = (work_dir or checkpoint_dir(spark)).rstrip("/")

    def manifest(self) -> DataFrame:
        return self._manifest

    def file_sizes(self) -> DataFrame:
        return _direct_children(file_inventory(self.spark, self.raw_dir, recursive=False), self.raw_dir)

    def csv_rows(self, file_name: str) -> DataFrame:
        return read_csv(self.spark, f"{self.raw_dir}/{file_name}")

    def feed_members(self, file_name: str, prefix: str) -> dict[str, DataFrame | None]:
        dest = f"{self.work_dir}/unpacked-{uuid.uuid4().hex}"
        paths = self.spark.createDataFrame([(f"{self.raw_dir}/{file_name}",)],
                                           "archive_path string")
        done = extract_archives(self.spark, paths, dest)
        top = loadable_members(file_name, done)
        stem = os.path.splitext(file_name)[0]
        return {m: (read_member(self.spark, f"{dest}/{stem}", m)
                    .select(F.lit(prefix).alias("feed"), "*")
                    if f"{m}.txt" in top and f"{m}.txt" in LOADABLE_MEMBERS else None)
                for m in MEMBERS}

    def layers(self, file_name: str) -> DataFrame:
        from ..sources.gpkg import gpkg_layers
        rows = [(file_name, r["layer_index"], r["layer"], r["data_type"], r["srs_id"])
                for r in gpkg_layers(f"{self.raw_dir}/{file_name}")]
        return self.spark.createDataFrame(
            rows, "gpkg_file string, layer_index int, layer string, data_type string, srid int")

    def features(self, file_name: str, layer: str) -> DataFrame:
        from ..sources.gpkg import GpkgDataSource, _gpkg_layer_meta
        path = f"{self.raw_dir}/{file_name}"
        self.spark.dataSource.register(GpkgDataSource)
        _, geom, _, _ = _gpkg_layer_meta(path, layer)
        df = self.spark.read.format("gpkg").option("layer", layer).load(path)
        return df.withColumnRenamed(geom, "geom") if geom and geom != "geom" else df


def _present(sizes: dict[str, int], file_name: str) -> bool:
    return sizes.get(file_name, 0) > 0


def load_csv_entry(spark, inputs: Inputs, entry, schema: str, sizes, fmt) -> LoadResult:
    if not _present(sizes, entry["file_name"]):
        raise FileNotFoundError(f"input {entry['file_name']} is missing or empty")
    return ingest_rows(spark, inputs.csv_rows(entry["file_name"]),
                       f"{schema}.{entry['table_name']}", entry["region_col"], fmt=fmt)


def feed_name(entry) -> str:
    """Short feed name of a gtfs manifest entry: ``transit_<feed>`` gives ``<feed>``."""
    prefix = entry["table_name"]
    return prefix.split("_", 1)[1] if "_" in prefix else prefix


def load_gtfs_entry(spark, inputs: Inputs, entry, schema: str, sizes, fmt,
                    only: tuple[str, ...] = MEMBERS) -> list[LoadResult]:
    prefix = entry["table_name"]
    if not _present(sizes, entry["file_name"]):
        log.warning("feed %s is missing or empty: its tables are left as they were",
                    entry["file_name"])
        return [LoadResult(f"{prefix}_{m}", "skipped") for m in only]
    members = inputs.feed_members(entry["file_name"], feed_name(entry))
    return ingest_feed(spark, members, prefix, entry["agency"], schema, fmt, only)


def load_geo_entry(spark, inputs: Inputs, entry, schema: str, sizes, fmt,
                   wkt_crs: str = "source") -> LoadResult:
    if not _present(sizes, entry["file_name"]):
        raise FileNotFoundError(f"input {entry['file_name']} is missing or empty")
    layers = inputs.layers(entry["file_name"]).orderBy("layer_index").collect()
    if not layers:
        raise ValueError(f"{entry['file_name']} has no layers")
    first = layers[0]
    return ingest_features(spark, inputs.features(entry["file_name"], first["layer"]),
                           first["srid"], f"{schema}.{entry['table_name']}",
                           entry["region_col"], wkt_crs=wkt_crs, fmt=fmt)


def load_layers_entry(spark, inputs: Inputs, entry, schema: str, sizes, fmt,
                      wkt_crs: str = "source") -> list[LoadResult]:
    targets = ("transit_stops", "transit_routes")
    if not _present(sizes, entry["file_name"]):
        log.warning("%s is missing or empty: skipped", entry["file_name"])
        return [LoadResult(t, "skipped") for t in targets]
    layers = inputs.layers(entry["file_name"])
    routing = route_layers(layers).join(layers.select("layer_index", "srid"), "layer_index")
    plan = routing.orderBy("layer_index").collect()
    superseded = [r["layer"] for r in plan if r["outcome"] == "superseded"]
    if superseded:
        log.warning("layers %s are superseded by a later layer of the same target", superseded)
    out = []
    for target in targets:
        chosen = [r for r in plan if r["target"] == target and r["outcome"] == "loaded"]
        if not chosen:
            out.append(LoadResult(target, "skipped"))
            continue
        r = chosen[0]
        out.append(ingest_features(spark, inputs.features(entry["file_name"], r["layer"]),
                                   r["srid"], f"{schema}.{target}", None, detect_region=True,
                                   wkt_crs=wkt_crs, fmt=fmt))
    return out


def run_setup(spark: SparkSession, inputs: Inputs, schema: str, mode: str = "quick",
              location: str | None = None, fmt: str = "parquet",
              concurrent_loads: int = 4) -> DataFrame:
    """Load every manifest entry of the mode's tiers and return the report.

    A missing facility CSV or single-layer GeoPackage stops the run with an
    error naming it; a missing feed or multi-layer file is skipped and its
    tables are left as they were.  Loads of different files are independent
    Spark jobs; up to ``concurrent_loads`` of them are submitted at once so
    that small tables do not leave the cluster idle while a large one runs.
    """
    if mode not in MODE_TIERS:
        raise ValueError(f"mode must be one of {sorted(MODE_TIERS)}, not {mode!r}")
    ensure_schema(spark, schema, location)
    ship_package(spark)
    entries = (inputs.manifest().where(F.col("tier").isin(*MODE_TIERS[mode]))
               .orderBy("tier", "kind", "file_name").collect())
    expected = inputs.file_sizes().join(inputs.manifest().select("file_name").distinct(), "file_name", "left_semi")
    sizes = {r["file_name"]: int(r["length"]) for r in expected.collect()}
    light = [e for e in entries if e["tier"] == "light"]
    heavy = [e for e in entries if e["tier"] == "heavy"]
    missing = [e["file_name"] for e in light + heavy
               if e["kind"] in ("csv", "geo") and not _present(sizes, e["file_name"])]
    if missing:
        raise FileNotFoundError(f"inputs missing or empty: {missing}")

    def run(e) -> list[LoadResult]:
        if e["kind"] == "csv":
            return [load_csv_entry(spark, inputs, e, schema, sizes, fmt)]
        if e["kind"] == "gtfs":
            return load_gtfs_entry(spark, inputs, e, schema, sizes, fmt)
        if e["kind"] == "geo":
            return [load_geo_entry(spark, inputs, e, schema, sizes, fmt)]
        if e["kind"] == "geo_layers":
            return load_layers_entry(spark, inputs, e, schema, sizes, fmt)
        return []

    with ThreadPoolExecutor(max_workers=max(1, concurrent_loads)) as pool:
        done = list(pool.map(run, light + heavy))
    return report(spark, [r for rs in done for r in rs])
