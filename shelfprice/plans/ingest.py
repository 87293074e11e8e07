"""Ingest of raw CSV listing uploads into the typed listing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfprice.operators import csv_ingest as CI
from shelfprice.session import run_dir
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from shelfprice.sources.sinks import read_csv, write_csv, write_parquet
from shelfprice.sources.tables import catalog_train, read_table

UPLOADS = "catalog_files"
CATALOG_SCHEMA = StructType([
    StructField("sample_id", LongType()), StructField("catalog_content", StringType()),
    StructField("image_link", StringType()), StructField("price", DoubleType()),
    StructField("brand", StringType()),
])


def catalog_csv_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed listing rows of every uploaded CSV file, written to a Parquet table and
    read back from it."""
    parsed = CI.parse_files(read_table(spark, root, UPLOADS))
    path = write_parquet(CI.typed_records(parsed),
                         f"{out_dir or run_dir(spark, 'catalog_csv_ingest')}/listings")
    return spark.read.parquet(path)


def csv_file_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded file: encoding used and counts of records, dropped and padded ones."""
    return CI.file_encodings(CI.parse_files(read_table(spark, root, UPLOADS)))


def write_table_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The train table written as a header CSV folder and read back with its declared
    types; empty strings and NaN prices come back as NULL."""
    train = catalog_train(spark, root)
    path = write_csv(train, f"{out_dir or run_dir(spark, 'write_table_round_trip')}/catalog_train")
    return read_csv(spark, path, CATALOG_SCHEMA)
