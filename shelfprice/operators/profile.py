"""Data-quality profiling of catalog tables and of the stored image files.

Everything is a global or grouped aggregate with map-side partial aggregation;
medians use the two-pass exact quantile, so no step gathers a column in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from shelfprice.functions.urls import url_basename
from shelfprice.operators.quantiles import exact_quantiles


def _missing(df: DataFrame, c: str) -> F.Column:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``table, column, missing, rows``: NULL (and NaN) counts per column of each table."""
    out = None
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count("*").alias("_rows"),
                     *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
        long = agg.select(
            F.lit(name).alias("table"),
            F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing"))
                               for i, c in enumerate(cols)])),
            F.col("_rows").alias("rows"))
        out = long if out is None else out.unionByName(long)
    return out


def missing_counts(df: DataFrame) -> F.Column:
    """Aggregate: map of column name to its number of missing values, in table order."""
    return F.map_from_arrays(F.array(*[F.lit(c) for c in df.columns]),
                             F.array(*[F.count_if(_missing(df, c)) for c in df.columns]))


def _median(df: DataFrame, col: F.Column) -> float | None:
    q = exact_quantiles(df.select(col.alias("_x")), "_x", (0.5,))
    return None if q is None else q[0]


def numeric_summary(df: DataFrame, col: str) -> DataFrame:
    """``count, min, median, max, mean, std, skew`` over non-NULL, non-NaN values.

    ``std`` uses the n-1 divisor; ``skew`` is the adjusted Fisher-Pearson coefficient
    (Spark's population skewness times sqrt(n(n-1))/(n-2)), NULL below three values.
    """
    x = F.when(~F.isnan(F.col(col)), F.col(col))
    vals = df.select(x.alias("_x")).where(F.col("_x").isNotNull())
    med = _median(vals, F.col("_x"))
    n = F.count("_x")
    size = n.cast("double")
    adj = F.sqrt(size * (size - 1)) / (size - 2)
    return vals.agg(
        n.alias("count"), F.min("_x").alias("min"),
        F.lit(med).cast("double").alias("median"), F.max("_x").alias("max"),
        F.avg("_x").alias("mean"), F.stddev_samp("_x").alias("std"),
        F.when(n >= 3, F.skewness("_x") * adj).alias("skew"))


def text_length_profile(tables: dict[str, DataFrame], col: str = "catalog_content") -> DataFrame:
    """``table, len_min, len_median``: code-point length over non-NULL texts, median floored."""
    out = None
    for name, df in tables.items():
        lens = df.select(F.length(col).alias("_len")).where(F.col("_len").isNotNull())
        med = _median(lens, F.col("_len"))
        row = lens.agg(F.lit(name).alias("table"), F.min("_len").cast("int").alias("len_min"),
                       F.lit(None if med is None else int(math.floor(med))).cast("int")
                       .alias("len_median"))
        out = row if out is None else out.unionByName(row)
    return out


def duplicate_rows(df: DataFrame) -> DataFrame:
    """``duplicate_rows, groups``: rows in groups of identical rows (every member), and groups."""
    g = df.groupBy(*df.columns).count().where(F.col("count") > 1)
    return g.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("duplicate_rows"),
                 F.count("*").alias("groups"))


def duplicate_keys(df: DataFrame, key: str = "sample_id") -> DataFrame:
    """``duplicate_sample_id, repeated_ids``: repeats after the first, and ids repeated."""
    g = df.groupBy(key).count()
    return g.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long")
                 .alias("duplicate_sample_id"),
                 F.count_if(F.col("count") > 1).alias("repeated_ids"))


def with_image_file(df: DataFrame, link: str = "image_link", out: str = "image_file") -> DataFrame:
    return df.withColumn(out, url_basename(link))


def stored_files(store: DataFrame, folder: str) -> DataFrame:
    """Files of a store under ``folder`` at any depth, with their base ``name``."""
    prefix = folder.rstrip("/") + "/"
    return (store.where(F.col("path").startswith(prefix))
            .withColumn("name", F.substring_index("path", "/", -1)))


def list_assets(store: DataFrame, folder: str) -> DataFrame:
    """``name, files``: stored files under ``folder`` by base name, with repeat counts."""
    return stored_files(store, folder).groupBy("name").agg(F.count("*").alias("files"))


def asset_coverage(df: DataFrame, store: DataFrame, folder: str) -> DataFrame:
    """``unique_filenames, rows_with_file, rows_without_file`` for the link base names.

    Rows are first counted per base name (partial aggregation absorbs shared
    placeholder links), so the match against stored names joins unique keys.
    """
    per_file = with_image_file(df).groupBy("image_file").agg(F.count("*").alias("_n"))
    names = stored_files(store, folder).select(F.col("name").alias("image_file")).distinct()
    matched = per_file.join(names.withColumn("_hit", F.lit(True)), "image_file", "left")
    return matched.agg(
        F.count("image_file").alias("unique_filenames"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0)).cast("long")
        .alias("rows_with_file"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("long")
        .alias("rows_without_file"))


def missing_assets(df: DataFrame, store: DataFrame, folder: str) -> DataFrame:
    """``sample_id, image_link, image_file`` for rows with no stored file of that name."""
    names = stored_files(store, folder).select(F.col("name").alias("image_file")).distinct()
    return (with_image_file(df).select("sample_id", "image_link", "image_file")
            .join(names, "image_file", "left_anti")
            .select("sample_id", "image_link", "image_file"))


def shared_assets(df: DataFrame) -> DataFrame:
    """``image_file, count`` for base names held by two or more rows."""
    return (with_image_file(df).where(F.col("image_file").isNotNull())
            .groupBy("image_file").agg(F.count("*").alias("count"))
            .where(F.col("count") > 1))


def distinct_links(df: DataFrame, link: str = "image_link") -> DataFrame:
    """``image_link, rows``: distinct non-NULL links with the rows holding each."""
    return (df.where(F.col(link).isNotNull()).groupBy(link)
            .agg(F.count("*").alias("rows")))


def approx_distinct_count(df: DataFrame, col: str, rsd: float = 0.004,
                          out: str = "distinct_links") -> DataFrame:
    """HyperLogLog++ count of distinct non-NULL values (relative std. error ``rsd``)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("long").alias(out))
