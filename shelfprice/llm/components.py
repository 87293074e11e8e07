"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Map every node of ``edges`` (columns ``a``, ``b``) to one node of its component.

    Each pass gives every node the neighbour (or itself) that comes first in an order
    drawn anew from a hash, then replaces nodes by what they were given.  That shrinks
    any graph by a constant factor, long chains included.  Passes are written to
    ``folder``, so a lost executor costs one pass at most.  Returns ``node, root``.
    """
    spark = edges.sparkSession
    edges.where("a <> b").write.parquet(f"{folder}/edges-0")
    maps = []
    while True:
        n = len(maps)
        left = spark.read.parquet(f"{folder}/edges-{n}")
        if left.isEmpty():
            break
        order = F.struct(F.xxhash64("near", F.lit(n)), "near")
        both = left.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
                                             F.struct(F.col("b").alias("node"), F.col("a").alias("near")),
                                             F.struct(F.col("a").alias("node"), F.col("a").alias("near")),
                                             F.struct(F.col("b").alias("node"), F.col("b").alias("near")))).alias("e"))
        (both.select("e.*").groupBy("node").agg(F.min(order)["near"].alias("root"))
         .write.parquet(f"{folder}/map-{n}"))
        step = spark.read.parquet(f"{folder}/map-{n}")
        (left.join(step.withColumnsRenamed({"node": "a", "root": "ra"}), "a")
         .join(step.withColumnsRenamed({"node": "b", "root": "rb"}), "b")
         .where("ra <> rb").select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct()
         .write.parquet(f"{folder}/edges-{n + 1}"))
        maps.append(step)
    if not maps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    reduce(_compose, reversed(maps)).write.parquet(f"{folder}/roots")
    return spark.read.parquet(f"{folder}/roots")


def _compose(later: DataFrame, earlier: DataFrame) -> DataFrame:
    onward = later.select(F.col("node").alias("root"), F.col("root").alias("last"))
    return earlier.join(onward, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
