"""Feature assembly: numeric text features, keyed vector lookups, scaling and cleaning.

Listings come out of a ``groupBy(sample_id)`` and vector tables are reduced by
``sample_id`` too, so the keyed joins here line up partitions that are already
hash-partitioned on the key.  Statistics for scaling are one-row aggregates
computed in one pass and read as a single row, never collected row by row.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.text import NUMERIC_FEATURES, numeric_feature_columns

IMAGE_DIM = 192


def numeric_features(df: DataFrame, text: str = "catalog_content",
                     keep: tuple[str, ...] = ("sample_id", "split")) -> DataFrame:
    """``keep`` columns plus the six numeric text features of each row."""
    return df.select(*[c for c in keep if c in df.columns], *numeric_feature_columns(text))


def numeric_array(cols: list[str] = NUMERIC_FEATURES, null_as: float | None = 0.0) -> Column:
    """The feature columns as one ``array<double>``; NULL values become ``null_as``."""
    vals = [F.col(c).cast("double") for c in cols]
    if null_as is not None:
        vals = [F.coalesce(v, F.lit(float(null_as))) for v in vals]
    return F.array(*vals)


def align_numeric(listings: DataFrame, features: DataFrame, cols: list[str] = NUMERIC_FEATURES,
                  key: str = "sample_id", out: str = "num") -> DataFrame:
    """Give every listing its numeric features as an array; gaps and NULLs become 0.

    ``features`` must hold at most one row per key.
    """
    joined = listings.select(key, "split").join(features.select(key, *cols), key, "left")
    return joined.select(key, "split", numeric_array(cols).alias(out))


def usable_vectors(vectors: DataFrame, dim: int = IMAGE_DIM, key: str = "sample_id",
                   col: str = "embedding") -> DataFrame:
    """One vector per id: the id's single distinct non-NULL vector of length ``dim``.

    Ids with two different vectors are left out.  ``min``/``max`` of the arrays
    combine map-side; equal extremes mean one distinct vector (NaN equals NaN).
    """
    ok = vectors.where(F.col(col).isNotNull() & (F.size(col) == dim))
    g = ok.groupBy(key).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return g.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(key, F.col("_lo").alias(col))


def zeros(dim: int, dtype: str = "float") -> Column:
    return F.array_repeat(F.lit(0.0).cast(dtype), dim)


def attach_embedding(listings: DataFrame, vectors: DataFrame, dim: int = IMAGE_DIM,
                     key: str = "sample_id", col: str = "embedding",
                     out: str = "image_vec") -> DataFrame:
    """Every listing with its usable vector, or ``dim`` zeros when it has none."""
    vec = usable_vectors(vectors, dim, key, col)
    return (listings.select(key, "split").join(vec, key, "left")
            .select(key, "split", F.coalesce(F.col(col), zeros(dim)).alias(out)))


def missing_embeddings(listings: DataFrame, vectors: DataFrame, dim: int = IMAGE_DIM,
                       key: str = "sample_id", col: str = "embedding") -> DataFrame:
    """``split, sample_id`` of listings without a usable vector."""
    vec = usable_vectors(vectors, dim, key, col).select(key)
    return listings.select("split", key).join(vec, key, "left_anti").select("split", key)


def feature_coverage(listings: DataFrame, features: DataFrame, key: str = "sample_id") -> DataFrame:
    """One row: ``listings, feature_rows, missing, extra, repeated, ok``.

    A full outer join of per-key counts on both sides; ``ok`` holds when every
    listing has exactly one feature row and no feature row lacks a listing.
    """
    lc = listings.groupBy(key).agg(F.count("*").alias("_l"))
    fc = features.groupBy(key).agg(F.count("*").alias("_f"))
    j = lc.join(fc, key, "full_outer")
    return (j.agg(F.coalesce(F.sum("_l"), F.lit(0)).cast("long").alias("listings"),
                  F.coalesce(F.sum("_f"), F.lit(0)).cast("long").alias("feature_rows"),
                  F.count_if(F.col("_l").isNotNull() & F.col("_f").isNull()).alias("missing"),
                  F.coalesce(F.sum(F.when(F.col("_l").isNull(), F.col("_f"))), F.lit(0))
                  .cast("long").alias("extra"),
                  F.count_if(F.col("_f") > 1).alias("repeated"))
            .withColumn("ok", (F.col("missing") == 0) & (F.col("extra") == 0)
                        & (F.col("repeated") == 0)))


class FeatureCoverageError(RuntimeError):
    """Raised when a feature table does not cover the listings one to one."""


def require_coverage(coverage: DataFrame) -> DataFrame:
    """Fail the run unless the coverage row says ``ok``; returns the row otherwise."""
    row = coverage.first()
    if not row["ok"]:
        raise FeatureCoverageError(
            f"feature table does not match listings: missing={row['missing']}, "
            f"extra={row['extra']}, repeated={row['repeated']}")
    return coverage


def sanitize(col: Column | str, bound: float = 1e6, dtype: str = "float") -> Column:
    """NaN and +-infinity become 0, then values are clipped to +-bound.  NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col

    def fix(x):
        bad = F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))
        clipped = F.when(x > bound, F.lit(bound)).when(x < -bound, F.lit(-bound)).otherwise(x)
        return F.when(x.isNull(), x).when(bad, F.lit(0.0)).otherwise(clipped)
    return F.transform(c, lambda x: fix(x).cast(dtype))


def l2_normalize(col: Column | str) -> Column:
    """Divide a vector by its Euclidean norm (as doubles); an all-zero vector stays zero."""
    c = F.transform(F.col(col) if isinstance(col, str) else col, lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm == 0, c).otherwise(F.transform(c, lambda x: x / norm))


def standardize(df: DataFrame, cols: list[str], fit: DataFrame | None = None,
                null_as: float | None = None, zero_std: str = "zero") -> tuple[DataFrame, DataFrame]:
    """Z-score ``cols`` with means and population deviations over ``fit`` (default: ``df``).

    NULL values are left out of the fit.  With ``null_as`` they are replaced first
    (in both the fit and the output).  A zero deviation gives 0 (``zero_std='zero'``)
    or is treated as 1 (``zero_std='one'``).  Returns the scaled frame and the
    one-row statistics table (``<col>_mean``, ``<col>_std``).
    """
    def value(c):
        v = F.col(c).cast("double")
        return F.coalesce(v, F.lit(float(null_as))) if null_as is not None else v
    src = df if fit is None else fit
    stats = src.agg(*[F.avg(value(c)).alias(f"{c}_mean") for c in cols],
                    *[F.stddev_pop(value(c)).alias(f"{c}_std") for c in cols])
    # One pass computes every statistic; the single row is read once.
    row = stats.first()
    out = df
    for c in cols:
        mean = F.lit(row[f"{c}_mean"]).cast("double")
        std = F.lit(row[f"{c}_std"]).cast("double")
        centred = value(c) - mean
        if zero_std == "zero":
            scaled = F.when(std == 0, F.when(value(c).isNotNull(), F.lit(0.0))).otherwise(centred / std)
        else:
            scaled = centred / F.when(std == 0, F.lit(1.0)).otherwise(std)
        out = out.withColumn(c, scaled)
    return out, stats


def scale_vector(col: str, fit: DataFrame) -> Column:
    """Z-scores of an ``array<double>`` column, by the means and population deviations of ``fit``.

    Elements without spread are only centred."""
    n, mean, var = fit.select(array_to_vector(col).alias("_v")).agg(
        F.count("*"), Summarizer.mean(F.col("_v")), Summarizer.variance(F.col("_v"))).first()
    spread = [math.sqrt(v * (n - 1) / n) or 1.0 for v in var]
    centred = F.zip_with(col, F.lit([float(m) for m in mean]), lambda x, m: x - m)
    return F.zip_with(centred, F.lit(spread), lambda x, s: x / s)


def fit_pca(df: DataFrame, col: str, k: int) -> PipelineModel:
    """Centred PCA: a mean-only scaler followed by MLlib PCA on the centred vectors."""
    vec = df.select(array_to_vector(col).alias("_v"))
    pipe = Pipeline(stages=[StandardScaler(inputCol="_v", outputCol="_c", withMean=True, withStd=False),
                            PCA(k=k, inputCol="_c", outputCol="_p")])
    return pipe.fit(vec)


def apply_pca(model: PipelineModel, df: DataFrame, col: str, out: str) -> DataFrame:
    """Project ``col`` with a model from :func:`fit_pca`; other columns are kept."""
    others = [c for c in df.columns if c != col]
    vec = df.withColumn("_v", array_to_vector(col))
    return model.transform(vec).select(*others, vector_to_array("_p").alias(out))
