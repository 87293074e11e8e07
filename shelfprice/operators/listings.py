"""Listings: the keyed view of the catalog every keyed job works on.

A *listing* is a distinct catalog row.  Identical rows (all columns equal, NULL equal
to NULL, NaN equal to NaN) collapse to one, and a ``sample_id`` that still holds
more than one distinct row -- within a table or across train and test -- is
quarantined, because no keyed join could tell its rows apart.

Both facts come out of one aggregation keyed by ``sample_id``: the rows of an id
are all identical exactly when the smallest and the largest struct of the row are
equal.  ``min``/``max`` combine map-side, so a hot id costs one row per partition
and the result is hash-partitioned by ``sample_id``, which later per-listing
aggregations and windows reuse without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_split(train: DataFrame | None, test: DataFrame | None) -> DataFrame:
    """Stack train and test rows with a ``split`` column; test rows get a NULL price."""
    parts = []
    if train is not None:
        parts.append(train.withColumn("split", F.lit("train")))
    if test is not None:
        t = test.withColumn("split", F.lit("test"))
        if "price" not in test.columns and train is not None and "price" in train.columns:
            t = t.withColumn("price", F.lit(None).cast("double"))
        parts.append(t)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _row_struct(df: DataFrame, key: str) -> F.Column:
    return F.struct(*[F.col(c) for c in df.columns if c != key])


def listings(df: DataFrame, key: str = "sample_id") -> DataFrame:
    """Collapse identical rows and drop keys that still hold several distinct rows.

    ``df`` is any table keyed by ``key`` (use :func:`tag_split` first to combine
    splits; ``split`` then takes part in row identity).  Columns keep their order.
    """
    cols = [c for c in df.columns if c != key]
    row = _row_struct(df, key)
    agg = (df.groupBy(key)
           .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
           .where(F.col("_lo").eqNullSafe(F.col("_hi"))))
    return agg.select(key, *[F.col("_lo")[c].alias(c) for c in cols]).select(*df.columns)


def catalog_listings(train: DataFrame | None, test: DataFrame | None = None,
                     key: str = "sample_id") -> DataFrame:
    """Listings of train and/or test with a ``split`` column."""
    return listings(tag_split(train, test), key)


def key_conflicts(df: DataFrame, key: str = "sample_id") -> DataFrame:
    """Ids that do not identify exactly one listing.

    Returns ``key, train_rows, test_rows, listings`` for every id with more than one
    distinct row (split included in the row).  The per-id pass is partially
    aggregated; only the rows of conflicting ids are de-duplicated exactly.
    """
    row = _row_struct(df, key)
    per_id = (df.groupBy(key)
              .agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                   F.count_if(F.col("split") == "test").alias("test_rows"),
                   F.min(row).alias("_lo"), F.max(row).alias("_hi"))
              .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
              .drop("_lo", "_hi"))
    distinct_rows = (df.join(per_id.select(key), key, "left_semi").distinct()
                     .groupBy(key).agg(F.count("*").alias("listings")))
    return per_id.join(distinct_rows, key).select(key, "train_rows", "test_rows", "listings")
