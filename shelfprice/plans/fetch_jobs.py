"""Image fetch jobs: manifest, resumable pending list, fetch with failure log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfprice.operators import fetch as FT
from shelfprice.plans.profiling import ID_NAMED_FOLDER
from shelfprice.session import run_dir
from shelfprice.sources.sinks import read_csv, write_csv, write_parquet
from shelfprice.sources.tables import catalog_test, catalog_train, read_table

RESPONSES = "web_responses"
STORE = "image_store"
FAILURE_SCHEMA = StructType([StructField("sample_id", LongType()), StructField("url", StringType()),
                             StructField("error", StringType())])


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return FT.asset_manifest(catalog_train(spark, root), catalog_test(spark, root))


def asset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Target file name of every listing image: id plus the link's extension."""
    return _manifest(spark, root)


def pending_assets(spark: SparkSession, root: str, folder: str = ID_NAMED_FOLDER) -> DataFrame:
    """Manifest entries whose target image is not stored yet."""
    pend = FT.pending_assets(_manifest(spark, root), read_table(spark, root, STORE), folder)
    return pend.select("sample_id", "image_link", "target_name")


def _fetch_once(spark: SparkSession, pending: DataFrame, root: str, out: str) -> DataFrame:
    """Fetch the pending targets, record the answers once, store the bodies; return the record."""
    log = write_parquet(FT.fetch(pending, read_table(spark, root, RESPONSES)), f"{out}/fetched")
    fetched = spark.read.parquet(log)
    write_parquet(FT.fetched_files(fetched, ID_NAMED_FOLDER), f"{out}/store")
    return fetched


def fetch_assets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fetch each pending image once; bodies are stored under their target names."""
    out = out_dir or run_dir(spark, "fetch_assets")
    pend = FT.pending_assets(_manifest(spark, root), read_table(spark, root, STORE), ID_NAMED_FOLDER)
    return _fetch_once(spark, pend, root, out)


def fetch_failures(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Failed fetches (id, url, error), written as a quoted CSV log and read back."""
    out = out_dir or run_dir(spark, "fetch_failures")
    fetched = fetch_assets(spark, root, f"{out}/fetch")
    path = write_csv(FT.fetch_failures(fetched), f"{out}/failures")
    return read_csv(spark, path, FAILURE_SCHEMA)


def image_fetch_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fetch the images of all train listings into the store, resuming after a stop.

    The store is the recorded image store plus the files earlier runs of this job
    wrote under ``out_dir``; targets already there are skipped, the rest are fetched
    once, the bodies written to a new store part and failures to a CSV log.
    Returns ``sample_id, target_name, outcome, error``.
    """
    out = out_dir or run_dir(spark, "image_fetch_job")
    store = read_table(spark, root, STORE).select("path")
    parts = _store_parts(spark, out)
    for p in parts:
        store = store.unionByName(spark.read.parquet(p).select("path"))
    run = f"{out}/run-{uuid.uuid4().hex[:12]}"  # a stopped run may have left its folder
    targets = FT.with_stored_flag(FT.asset_manifest(catalog_train(spark, root)), store, ID_NAMED_FOLDER)
    pending = targets.where(~F.col("stored")).drop("stored")
    fetched = _fetch_once(spark, pending, root, run)
    write_csv(FT.fetch_failures(fetched), f"{run}/failures")
    done = (targets.where("stored")
            .select("sample_id", "target_name", F.lit("stored").alias("outcome"),
                    F.lit(None).cast("string").alias("error")))
    got = fetched.select("sample_id", "target_name",
                         F.when(F.col("content").isNotNull(), "fetched").otherwise("failed").alias("outcome"),
                         "error")
    return done.unionByName(got)


def _store_parts(spark: SparkSession, out: str) -> list[str]:
    """Store parts of earlier runs under ``out``.

    A run that stopped after its record of answers was complete gets its store part
    from that record, so nothing is fetched again; unfinished folders are ignored.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path
    fs = hpath(out).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(folder: str) -> list[str]:
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath(folder))) if fs.exists(hpath(folder)) else []

    parts = []
    for run in [f"{out}/{n}" for n in names(out) if n.startswith("run-")]:
        complete = [n for n in names(run) if fs.exists(hpath(f"{run}/{n}/_SUCCESS"))]
        stores = [f"{run}/{n}" for n in complete if n.startswith("store")]
        if not stores and "fetched" in complete:
            record = spark.read.parquet(f"{run}/fetched")
            stores = [write_parquet(FT.fetched_files(record, ID_NAMED_FOLDER), f"{run}/store-{uuid.uuid4().hex[:12]}")]
        parts += stores[:1]
    return parts
