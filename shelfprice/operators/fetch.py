"""Image fetch planning and bookkeeping: manifest, resume, responses and failure log.

The network is modelled as a responses table keyed by URL (what each link
answers), so fetching is a keyed join of the pending targets with it: one lookup
per target, shuffled by URL, with no driver-side loop.  The joined answers are
written once to a table and everything downstream (stored files, failure log,
outcomes) is read from that table, so a retried or re-planned stage never asks
for a link a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.urls import link_extension, target_name

# Error text of a link that got neither a status nor an error message.
NO_ANSWER = "no response"


def asset_manifest(*listings: DataFrame) -> DataFrame:
    """``sample_id, image_link, ext, target_name``: one row per distinct (id, link) pair
    with a non-NULL link over the given listing tables."""
    pairs = None
    for df in listings:
        p = df.select("sample_id", "image_link").where(F.col("image_link").isNotNull())
        pairs = p if pairs is None else pairs.unionByName(p)
    pairs = pairs.distinct()
    return pairs.select("sample_id", "image_link", link_extension("image_link").alias("ext"),
                        target_name("sample_id", "image_link").alias("target_name"))


def store_path(folder: str, name: F.Column | str) -> F.Column:
    """Full store path of ``name`` inside ``folder``."""
    c = F.col(name) if isinstance(name, str) else name
    return F.concat(F.lit(folder.rstrip("/") + "/"), c)


def _in_folder(store: DataFrame, folder: str) -> DataFrame:
    """Store rows under ``folder``: a prefix filter the Parquet scan can push down."""
    return store.where(F.col("path").startswith(folder.rstrip("/") + "/"))


def with_stored_flag(manifest: DataFrame, store: DataFrame, folder: str) -> DataFrame:
    """Add ``stored``: the target's exact path is listed in the store (empty files count)."""
    paths = (_in_folder(store, folder).select(F.col("path").alias("_path")).distinct()
             .withColumn("_hit", F.lit(True)))
    m = manifest.withColumn("_path", store_path(folder, "target_name"))
    return (m.join(paths, "_path", "left")
            .withColumn("stored", F.coalesce("_hit", F.lit(False))).drop("_path", "_hit"))


def pending_assets(manifest: DataFrame, store: DataFrame, folder: str) -> DataFrame:
    """Manifest rows whose target file is not in the store yet."""
    paths = _in_folder(store, folder).select(F.col("path").alias("_path"))
    m = manifest.withColumn("_path", store_path(folder, "target_name"))
    return m.join(paths, "_path", "left_anti").drop("_path")


def fetch(pending: DataFrame, responses: DataFrame) -> DataFrame:
    """``sample_id, image_link, target_name, status, content, error``: each pending
    target's answer from the responses table (exact URL match, one lookup each).

    Success is status 200 with a non-empty body (content set, error NULL); otherwise
    content is NULL and error is the status as text, or the error text when the
    request raised (``NO_ANSWER`` when the link has no answer at all).
    """
    ans = responses.select(F.col("url").alias("image_link"), "status", "body",
                           F.col("error").alias("_err"))
    j = pending.select("sample_id", "image_link", "target_name").join(ans, "image_link", "left")
    ok = (F.col("status") == 200) & F.col("body").isNotNull() & (F.length("body") > 0)
    return j.select(
        "sample_id", "image_link", "target_name", F.col("status").cast("int").alias("status"),
        F.when(ok, F.col("body")).alias("content"),
        F.when(ok, F.lit(None).cast("string"))
         .when(F.col("status").isNotNull(), F.col("status").cast("string"))
         .otherwise(F.coalesce(F.col("_err"), F.lit(NO_ANSWER))).alias("error"))


def fetch_failures(fetched: DataFrame) -> DataFrame:
    """``sample_id, url, error`` of every fetch that did not store a body."""
    return fetched.where(F.col("content").isNull()).select(
        "sample_id", F.col("image_link").alias("url"), "error")


def fetched_files(fetched: DataFrame, folder: str) -> DataFrame:
    """Successful bodies in the file-store layout, named by their target."""
    ok = fetched.where(F.col("content").isNotNull())
    return ok.select(store_path(folder, "target_name").alias("path"),
                     F.current_timestamp().alias("modification_time"),
                     F.length("content").cast("long").alias("length"), "content")
