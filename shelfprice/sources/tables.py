"""Readers for the catalog tables and the file-store layout.

Tables are Parquet folders named after the table (``<root>/<name>.parquet``).
Only the columns a job selects are read: Spark prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAIN = "catalog_train"
TEST = "catalog_test"
CATALOG_COLUMNS = ["sample_id", "catalog_content", "image_link", "price", "brand"]
TEST_COLUMNS = ["sample_id", "catalog_content", "image_link", "brand"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def catalog_train(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TRAIN)


def catalog_test(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TEST)


def read_file_store(spark: SparkSession, path: str) -> DataFrame:
    """List a folder of files recursively in the store layout used by all image jobs:
    ``path, modification_time, length, content``.

    Spark's ``binaryFile`` source skips empty files and names starting with ``_``
    or ``.``; the recorded store tables keep them, so they are preferred when present.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", F.col("modificationTime").alias("modification_time"),
                    "length", "content"))
