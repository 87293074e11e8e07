"""Streaming versions of the ingest, feature, scan, fetch-status and resume jobs.

Each job runs its stream until the input available now is processed and returns
the resulting table.  Giving the same ``out_dir`` again resumes from the
checkpoint: files and rows already processed are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions.text import numeric_feature_columns
from shelfprice.functions.urls import target_name
from shelfprice.operators import csv_ingest as CI
from shelfprice.operators import fetch as FT
from shelfprice.operators import images as IO
from shelfprice.plans.profiling import ID_NAMED_FOLDER
from shelfprice.session import run_dir
from shelfprice.sources.streams import run_append, run_complete, stream_table


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or run_dir(spark, job)


def numeric_features_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Numeric text features of every arriving train row, appended to a table."""
    out = _out(spark, "numeric_features_stream", out_dir)
    rows = stream_table(spark, root, "catalog_train").select("sample_id", *numeric_feature_columns())
    return spark.read.parquet(run_append(rows, f"{out}/table", f"{out}/checkpoint"))


def catalog_ingest_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed listing rows of every arriving CSV upload, each file ingested once."""
    out = _out(spark, "catalog_ingest_stream", out_dir)
    parsed = CI.parse_files(stream_table(spark, root, "catalog_files"))
    return spark.read.parquet(run_append(CI.typed_records(parsed), f"{out}/table", f"{out}/checkpoint"))


def image_store_stream_scan(spark: SparkSession, root: str, out_dir: str | None = None,
                            folder: str = ID_NAMED_FOLDER) -> DataFrame:
    """Id-named image files picked up as they land in the store."""
    out = _out(spark, "image_store_stream_scan", out_dir)
    files = IO.scan_images(stream_table(spark, root, "image_store"), folder)
    return spark.read.parquet(run_append(files, f"{out}/table", f"{out}/checkpoint"))


def outcome_class(status: str = "status", body: str = "body") -> F.Column:
    """Class of a fetch answer: ok, empty, client_error, server_error or error."""
    s = F.col(status)
    return (F.when(s.isNull(), "error")
            .when((s == 200) & (F.coalesce(F.length(body), F.lit(0)) > 0), "ok")
            .when(s == 200, "empty")
            .when(s.between(400, 499), "client_error")
            .when(s.between(500, 599), "server_error")
            .otherwise("other"))


def fetch_status_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Hourly counts and slowest answer per outcome class over streamed fetch answers.

    The state is one row per (hour, outcome); late answers update their hour, so
    none is dropped, and the checkpoint keeps counts exact across restarts.
    """
    out = _out(spark, "fetch_status_stream", out_dir)
    resp = stream_table(spark, root, "web_responses")
    agg = (resp.select(F.date_trunc("hour", "captured_at").alias("hour"),
                       outcome_class().alias("outcome"), "elapsed_ms")
           .groupBy("hour", "outcome")
           .agg(F.count("*").alias("responses"), F.max("elapsed_ms").cast("int").alias("max_ms")))
    return spark.read.parquet(run_complete(agg, f"{out}/table", f"{out}/checkpoint"))


def pending_assets_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                          folder: str = ID_NAMED_FOLDER) -> DataFrame:
    """Images still to fetch, kept current as listings and stored files stream in.

    Listings and stored files are merged into one stream keyed by the target's store
    path: a wanted entry per (id, link), a flag per stored file.  The state per path
    is whether it is stored and the entries wanting it, so arrivals in any order
    settle to the same list.
    """
    out = _out(spark, "pending_assets_stream", out_dir)
    want = None
    for name in ("catalog_train", "catalog_test"):
        s = stream_table(spark, root, name).select("sample_id", "image_link")
        want = s if want is None else want.unionByName(s)
    man = (want.where(F.col("image_link").isNotNull())
           .select("sample_id", "image_link", target_name("sample_id", "image_link").alias("target_name")))
    events = man.select(FT.store_path(folder, "target_name").alias("_path"), F.lit(False).alias("_stored"),
                        F.struct("sample_id", "image_link", "target_name").alias("_want"))
    stored = stream_table(spark, root, "image_store").select(
        F.col("path").alias("_path"), F.lit(True).alias("_stored"),
        F.lit(None).cast(events.schema["_want"].dataType).alias("_want"))
    state = (events.unionByName(stored).groupBy("_path")
             .agg(F.max("_stored").alias("_stored"), F.collect_set("_want").alias("_wants")))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.where(~F.col("_stored")).select(F.inline("_wants"))

    return spark.read.parquet(run_complete(state, f"{out}/table", f"{out}/checkpoint", finish))
