"""Prices of product variants: listings that show the same photo."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators.listings import catalog_listings
from shelfprice.plans.oracle_sql import ALL_LISTINGS_CTE
from shelfprice.sources.tables import catalog_test, catalog_train

# The picture that products without a photo share; it says nothing about them.
NO_PHOTO_LINK = "https://m.example-cdn.com/images/I/no-image-available.jpg"

KNOWN_VARIANT_PRICES_SQL = "WITH " + ALL_LISTINGS_CTE + f"""
SELECT t.sample_id, count(*) AS variants, min(v.price) AS price_min, median(v.price) AS price_median,
       max(v.price) AS price_max
FROM listings t JOIN listings v USING (image_link)
WHERE t.split = 'test' AND v.split = 'train' AND v.price IS NOT NULL AND NOT isnan(v.price)
  AND image_link <> '{NO_PHOTO_LINK}'
GROUP BY t.sample_id
"""


def known_variant_prices(spark: SparkSession, root: str) -> DataFrame:
    """Test listings whose photo link also belongs to priced train listings, with those prices.

    Prices are summed up per link before the join, equal ones counted first, so a link that
    many listings share is not joined row by row.
    """
    rows = catalog_listings(catalog_train(spark, root), catalog_test(spark, root))
    rows = rows.where(F.col("image_link") != NO_PHOTO_LINK)
    priced = rows.where((F.col("split") == "train") & F.col("price").isNotNull() & ~F.isnan("price"))
    per_link = (priced.groupBy("image_link", "price").agg(F.count("*").alias("n"))
                .groupBy("image_link")
                .agg(F.sum("n").alias("variants"), F.min("price").alias("price_min"),
                     F.percentile("price", F.lit(0.5), F.col("n")).alias("price_median"),
                     F.max("price").alias("price_max")))
    return (rows.where("split = 'test'").select("sample_id", "image_link").join(per_link, "image_link")
            .drop("image_link"))
