"""Catalog profiling jobs: missing values, price distribution, duplicates and image coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, MapType,
                               StringType, StructField, StructType)

from shelfprice.operators import profile as P
from shelfprice.operators.listings import key_conflicts, tag_split
from shelfprice.session import run_dir
from shelfprice.sources.sinks import write_csv, write_json_report
from shelfprice.sources.tables import catalog_test, catalog_train, read_table

# Folders of the image store: files named after the link's base name, and files
# named by listing id, as the fetch job writes them.
IMAGE_ROOT = "file:/mnt/catalog/images"
LINK_NAMED_FOLDER = f"{IMAGE_ROOT}/train"
ID_NAMED_FOLDER = f"{IMAGE_ROOT}/train_mapped"


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"catalog_train": catalog_train(spark, root), "catalog_test": catalog_test(spark, root)}


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of both listing tables (NaN prices count as missing)."""
    return P.null_profile(_tables(spark, root))


def price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of listed train prices: count, min, median, max, mean, std, skew."""
    return P.numeric_summary(catalog_train(spark, root), "price")


def text_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Shortest and median listing text length per listing table."""
    return P.text_length_profile(_tables(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Train rows that belong to a group of identical rows, and the number of groups."""
    return P.duplicate_rows(catalog_train(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated listing ids in the train table."""
    return P.duplicate_keys(catalog_train(spark, root))


def url_basename(spark: SparkSession, root: str) -> DataFrame:
    """Image file name given by each distinct link of both listing tables."""
    links = (catalog_train(spark, root).select("image_link")
             .unionByName(catalog_test(spark, root).select("image_link"))
             .where(F.col("image_link").isNotNull()).distinct())
    return P.with_image_file(links)


def asset_coverage(spark: SparkSession, root: str, folder: str = LINK_NAMED_FOLDER) -> DataFrame:
    """How many train rows have a stored image file with their link's base name."""
    return P.asset_coverage(catalog_train(spark, root), read_table(spark, root, "image_store"), folder)


def missing_assets(spark: SparkSession, root: str, folder: str = LINK_NAMED_FOLDER) -> DataFrame:
    """Train rows without a stored image file matching their link's base name."""
    return P.missing_assets(catalog_train(spark, root), read_table(spark, root, "image_store"), folder)


def shared_assets(spark: SparkSession, root: str) -> DataFrame:
    """Image file names used by more than one train row."""
    return P.shared_assets(catalog_train(spark, root))


def list_assets(spark: SparkSession, root: str, folder: str = LINK_NAMED_FOLDER) -> DataFrame:
    """Stored image files under the link-named folder, by base name, with repeat counts."""
    return P.list_assets(read_table(spark, root, "image_store"), folder)


def distinct_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct image links of the train listings (the fetch input) with their use counts."""
    return P.distinct_links(catalog_train(spark, root))


def approx_distinct_links(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct image links over both listing tables."""
    links = (catalog_train(spark, root).select("image_link")
             .unionByName(catalog_test(spark, root).select("image_link")))
    return P.approx_distinct_count(links, "image_link")


def catalog_key_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ids that do not identify exactly one listing across train and test.

    The ids are written as a quarantine table; every keyed job leaves them out
    through the listing view.
    """
    conflicts = key_conflicts(tag_split(catalog_train(spark, root), catalog_test(spark, root)))
    out = out_dir or run_dir(spark, "catalog_key_validation")
    conflicts.write.parquet(f"{out}/quarantined_ids")
    return spark.read.parquet(f"{out}/quarantined_ids")


REPORT_SCHEMA = StructType([
    StructField("rows", LongType()), StructField("columns", ArrayType(StringType())),
    StructField("price_count", LongType()), StructField("price_min", DoubleType()),
    StructField("price_median", DoubleType()), StructField("price_max", DoubleType()),
    StructField("price_mean", DoubleType()), StructField("price_std", DoubleType()),
    StructField("price_skew", DoubleType()),
    StructField("missing_counts", MapType(StringType(), LongType())),
    StructField("catalog_content_missing", LongType()), StructField("catalog_len_min", IntegerType()),
    StructField("catalog_len_median", IntegerType()), StructField("image_link_missing", LongType()),
    StructField("duplicate_rows", LongType()), StructField("duplicate_sample_id", LongType()),
    StructField("local_image_count_walk", LongType()),
    StructField("csv_image_unique_filenames", LongType()),
    StructField("csv_rows_with_local_file", LongType()),
    StructField("csv_rows_missing_local_file", LongType()),
])


def quality_report(df: DataFrame, store: DataFrame, folder: str) -> dict:
    """Gather the profile of a catalog table and its stored images into one record.

    Sections for absent optional columns (price, text, link) are left NULL.
    Only one-row aggregates reach the driver.
    """
    cols = df.columns
    base = df.agg(F.count("*").alias("rows"), P.missing_counts(df).alias("missing_counts"),
                  *([F.count_if(F.col("catalog_content").isNull()).alias("cm"),
                     F.min(F.length("catalog_content")).alias("lmin")]
                    if "catalog_content" in cols else []),
                  *([F.count_if(F.col("image_link").isNull()).alias("im")]
                    if "image_link" in cols else [])).first().asDict()
    rec = {"rows": base["rows"], "columns": cols, "missing_counts": base["missing_counts"]}
    if "price" in cols:
        s = P.numeric_summary(df, "price").first().asDict()
        rec.update({f"price_{k}": v for k, v in s.items()})
    if "catalog_content" in cols:
        lp = P.text_length_profile({"t": df}).first()
        rec.update(catalog_content_missing=base["cm"], catalog_len_min=lp["len_min"],
                   catalog_len_median=lp["len_median"])
    if "image_link" in cols:
        rec["image_link_missing"] = base["im"]
        cov = P.asset_coverage(df, store, folder).first()
        rec.update(csv_image_unique_filenames=cov["unique_filenames"],
                   csv_rows_with_local_file=cov["rows_with_file"],
                   csv_rows_missing_local_file=cov["rows_without_file"])
    rec["duplicate_rows"] = P.duplicate_rows(df).first()["duplicate_rows"]
    rec["duplicate_sample_id"] = (P.duplicate_keys(df).first()["duplicate_sample_id"]
                                  if "sample_id" in cols else 0)
    rec["local_image_count_walk"] = P.stored_files(store, folder).count()
    return rec


def catalog_quality_report(spark: SparkSession, root: str, folder: str = LINK_NAMED_FOLDER,
                           out_dir: str | None = None) -> DataFrame:
    """Quality report of the train listings and their stored images.

    Writes the report as one JSON document, the rows without a stored image and
    the image files used by more than one row; returns the report row.
    """
    train = catalog_train(spark, root)
    store = read_table(spark, root, "image_store")
    out = out_dir or run_dir(spark, "catalog_quality_report")
    rec = quality_report(train, store, folder)
    report = spark.createDataFrame([tuple(rec.get(f.name) for f in REPORT_SCHEMA.fields)],
                                   REPORT_SCHEMA)
    write_json_report(report, f"{out}/report")
    write_csv(P.missing_assets(train, store, folder), f"{out}/missing_images")
    write_csv(P.shared_assets(train), f"{out}/shared_images")
    return report
