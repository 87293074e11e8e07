"""Feature jobs: numeric text features, keyed vector lookups, scaling, PCA and stores."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions import text as T
from shelfprice.functions.metrics import filled_price
from shelfprice.functions.text import NUMERIC_FEATURES
from shelfprice.operators import features as FE
from shelfprice.plans.common import all_listings, train_listings
from shelfprice.session import run_dir
from shelfprice.sources.sinks import write_parquet
from shelfprice.sources.tables import read_table


def _listings(spark, root):
    return all_listings(spark, root)


def text_stats(spark: SparkSession, root: str) -> DataFrame:
    """Character, word and digit counts of each listing text."""
    return _listings(spark, root).select(
        "sample_id", "split", T.text_len("catalog_content").alias("text_len"),
        T.num_words("catalog_content").alias("num_words"),
        T.num_digits("catalog_content").alias("num_digits"))


def pack_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Item pack quantity: the number before the first pack word."""
    return _listings(spark, root).select("sample_id", T.pack_quantity("catalog_content").alias("ipq"))


def pack_quantity_strict(spark: SparkSession, root: str) -> DataFrame:
    """Strict pack count (default 1) and the multipack flag."""
    q = T.pack_quantity_strict("catalog_content")
    return _listings(spark, root).select("sample_id", q.alias("ipq_strict"),
                                         T.multipack_flag(q).alias("multipack"))


def first_token(spark: SparkSession, root: str) -> DataFrame:
    """First word of each listing text, a brand candidate."""
    return _listings(spark, root).select("sample_id", T.first_token("catalog_content").alias("first_token"))


def weight_grams(spark: SparkSession, root: str) -> DataFrame:
    """Weight in grams from the first number followed by a weight unit."""
    return _listings(spark, root).select("sample_id", T.weight_grams("catalog_content").alias("weight_g"))


def volume_ml(spark: SparkSession, root: str) -> DataFrame:
    """Volume in millilitres from the first number followed by a volume unit."""
    return _listings(spark, root).select("sample_id", T.volume_ml("catalog_content").alias("volume_ml"))


def numeric_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The six numeric text features of every listing, stored keyed by ``sample_id``."""
    feats = FE.numeric_features(_listings(spark, root))
    path = f"{out_dir or run_dir(spark, 'numeric_features')}/numeric_features"
    write_parquet(feats, path)
    return spark.read.parquet(path)


def align_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features lined up with every listing by id, gaps as zero."""
    listings = _listings(spark, root)
    return FE.align_numeric(listings, FE.numeric_features(listings))


def log_scale(spark: SparkSession, root: str) -> DataFrame:
    """ln(1 + weight) and ln(1 + volume), a missing value counting as 0."""
    return _listings(spark, root).select(
        "sample_id",
        F.log1p(F.coalesce(T.weight_grams("catalog_content"), F.lit(0.0))).alias("log_weight"),
        F.log1p(F.coalesce(T.volume_ml("catalog_content"), F.lit(0.0))).alias("log_volume"))


def log_target(spark: SparkSession, root: str) -> DataFrame:
    """Training target ln(1 + price) of train listings; missing price as 0, negatives dropped."""
    df = train_listings(spark, root).withColumn("price_filled", filled_price("price"))
    return (df.where(F.col("price_filled") >= 0)
            .select("sample_id", "price_filled", F.log1p("price_filled").alias("y_log")))


def stack_splits(spark: SparkSession, root: str) -> DataFrame:
    """Train and test listings in one table with a split column."""
    return _listings(spark, root).select("sample_id", "split", "catalog_content", "image_link",
                                         "brand", "price")


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of the numeric features over all listings, NULLs left out of the fit."""
    feats = FE.numeric_features(_listings(spark, root))
    scaled, _ = FE.standardize(feats, NUMERIC_FEATURES, zero_std="zero")
    return scaled


def standardize_on_train(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Numeric features scaled by train-only means and deviations, applied to both splits.

    The statistics are written next to the result for reuse on new listings.
    """
    feats = FE.numeric_features(_listings(spark, root))
    scaled, stats = FE.standardize(feats, NUMERIC_FEATURES, fit=feats.where(F.col("split") == "train"),
                                   null_as=0.0, zero_std="one")
    write_parquet(stats, f"{out_dir or run_dir(spark, 'standardize_on_train')}/train_statistics")
    return scaled


def attach_embedding(spark: SparkSession, root: str) -> DataFrame:
    """Every listing's image vector, or zeros when it has none."""
    return FE.attach_embedding(_listings(spark, root), read_table(spark, root, "image_vectors"))


def missing_embeddings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Listings without a usable image vector; the list is written as a table."""
    miss = FE.missing_embeddings(_listings(spark, root), read_table(spark, root, "image_vectors"))
    path = f"{out_dir or run_dir(spark, 'missing_embeddings')}/missing_embeddings"
    write_parquet(miss, path)
    return spark.read.parquet(path)


def check_feature_coverage(spark: SparkSession, root: str, enforce: bool = False) -> DataFrame:
    """Coverage of the image-vector table against the listings of both splits.

    With ``enforce`` the run fails unless every listing has exactly one row.
    """
    cov = FE.feature_coverage(_listings(spark, root), read_table(spark, root, "image_vectors"))
    return FE.require_coverage(cov) if enforce else cov


def sanitize_features(spark: SparkSession, root: str) -> DataFrame:
    """Image vectors with non-finite values zeroed and the rest clipped to +-1e6."""
    v = read_table(spark, root, "image_vectors")
    return v.select("sample_id", FE.sanitize("embedding").alias("embedding"))


def l2_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Image vectors scaled to unit Euclidean length."""
    v = read_table(spark, root, "image_vectors")
    return v.select("sample_id", FE.l2_normalize("embedding").alias("embedding"))


def image_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's image vector (zeros when none) as doubles, NaN as 0."""
    att = FE.attach_embedding(_listings(spark, root), read_table(spark, root, "image_vectors"))
    return att.select("sample_id", "split",
                      F.transform("image_vec", lambda x: F.when(F.isnan(x), F.lit(0.0))
                                  .otherwise(x.cast("double"))).alias("image_vec"))


def reduce_pca(spark: SparkSession, root: str, k: int = 128, out_dir: str | None = None) -> DataFrame:
    """Image vectors of all listings reduced to ``k`` centred principal components.

    The fitted mean and components are saved as a pipeline model for reuse.
    """
    mat = image_matrix(spark, root).persist()
    model = FE.fit_pca(mat, "image_vec", k)
    model.write().save(f"{out_dir or run_dir(spark, 'reduce_pca')}/pca_model")
    return FE.apply_pca(model, mat, "image_vec", "clip")


def load_pca(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def feature_store_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Persist the image-vector table as keyed Parquet and load it back bit for bit."""
    path = f"{out_dir or run_dir(spark, 'feature_store')}/image_vectors"
    write_parquet(read_table(spark, root, "image_vectors").select("sample_id", "embedding"), path)
    return spark.read.parquet(path)
