"""Shared inputs of the jobs: the listing views of a catalog folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions.metrics import filled_price
from shelfprice.operators.folds import stratified_folds
from shelfprice.operators.listings import catalog_listings
from shelfprice.operators.quantiles import quantile_bins
from shelfprice.sources.tables import catalog_test, catalog_train


def train_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings of the train table alone (with ``split`` = 'train')."""
    return catalog_listings(catalog_train(spark, root))


def all_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings of both tables; an id held by rows of both splits is left out."""
    return catalog_listings(catalog_train(spark, root), catalog_test(spark, root))


def priced_train_listings(spark: SparkSession, root: str, drop_negative: bool = True) -> DataFrame:
    """Train listings with ``y`` = price (NULL/NaN as 0) and ``y_log`` = ln(1 + y)."""
    df = train_listings(spark, root).withColumn("y", filled_price("price"))
    if drop_negative:
        df = df.where(F.col("y") >= 0)
    return df.withColumn("y_log", F.log1p("y"))


def with_price_folds(df: DataFrame, price: str = "y", k: int = 5, seed: int = 42) -> DataFrame:
    """Add the right-closed price quintile ``bin`` and the stratified ``fold``."""
    binned, _ = quantile_bins(df, price, n_bins=5)
    return stratified_folds(binned, stratum="bin", k=k, seed=seed)
