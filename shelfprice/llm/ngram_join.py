"""Exact similarity join of documents on their word shingles, through a token-group matrix.

Documents with equal shingle sets count as one class.  Classes are partitioned into
groups of similar ones (same smallest shingle), and the matrix holds, for each group,
the union of its members' signature shingles.  Shingles that two groups share bound the
overlap that any of their members can have; only group pairs whose bound reaches the
threshold are opened and compared set by set.

A signature is the part of a set that two linked sets cannot both miss: with shingles in
one global order, the first ``n - ceil(t * n) + 1``.  Frequent shingles come last in that
order, so a passage that many documents share rarely makes a signature.  The order
comes from a sketch of fixed size over all shingles; it affects speed, never the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.llm.components import connected_components
from shelfprice.llm.words import shingles_of
from shelfprice.session import run_dir

SKETCH_SLOTS = 1 << 20
FILTER_BITS = 1 << 24
GROUP_SETS = 256
GROUP_SHINGLES = 1 << 20


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Class of near-identical documents for each row of ``docs`` (``doc_id``, ``text``).

    Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets of
    distinct ``width``-word shingles; a shorter text is one shingle.  Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` that
    links reach).  A null, empty or blank text has no shingles and stays alone; repeated
    rows fall into one class; other columns are ignored; an empty table gives no rows.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "ngram-join")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    frequent = spark.sparkContext.broadcast(_frequent_slots(docs, width))

    docs.mapInArrow(_signatures(frequent, width, percent),
                    "doc_id long, n_shingles long, set_key binary, lowest long, signature array<long>"
                    ).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    # one row per distinct set, with a compact id that stays fixed once written
    (signed.where("n_shingles > 0").groupBy("set_key")
     .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("lowest").alias("lowest"),
          F.first("signature").alias("signature"))
     .withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{folder}/classes"))
    classes = _grouped(spark.read.parquet(f"{folder}/classes"))
    classes.drop("signature").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    _open_pairs(classes, members, percent).write.parquet(f"{folder}/opened")
    opened = spark.read.parquet(f"{folder}/opened")
    _links(docs, members, opened, width, percent).write.parquet(f"{folder}/links")
    roots = connected_components(spark.read.parquet(f"{folder}/links"), f"{folder}/components")

    linked = members.select("node", "doc_id", "set_key").join(roots, "node", "left")
    linked = linked.withColumn("root", F.coalesce("root", "node"))
    first = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_set = linked.join(first, "root").select("set_key", "component_id")
    return (signed.select("doc_id", "n_shingles", "set_key").join(by_set, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _frequent_slots(docs: DataFrame, width: int) -> np.ndarray:
    """Which slots of a fixed-size count sketch hold more shingles than chance explains."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(SKETCH_SLOTS, dtype=np.float32)
        for batch in batches:
            for found in shingles_of(_texts(batch), width):
                np.add.at(slots, found & np.uint64(SKETCH_SLOTS - 1), np.float32(1))
        yield pa.RecordBatch.from_arrays([pa.array([slots.tobytes()], pa.binary())], ["slots"])

    total = (docs.select("text").mapInArrow(count, "slots binary").rdd
             .map(lambda row: np.frombuffer(row.slots, dtype=np.float32))
             .treeAggregate(np.zeros(1, dtype=np.float32), np.add, np.add, depth=3))
    total = np.broadcast_to(total, SKETCH_SLOTS)
    mean = total.mean()
    return total > mean + 8 * np.sqrt(mean) + 16


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.large_binary()).to_pylist()


def _signatures(frequent, width: int, percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, lowest, signatures = [], [], [], []
            for found in shingles_of(_texts(batch), width):
                n = len(found)
                late = frequent.value[found & np.uint64(SKETCH_SLOTS - 1)]
                kept = n - -(-percent * n // 100) + 1 if n else 0
                sizes.append(n)
                keys.append(_set_key(found))
                lowest.append(int(found[:1].astype(np.int64).sum()))
                signatures.append(np.concatenate([found[~late], found[late]])[:kept].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(lowest, pa.int64()), _lists(signatures)],
                ["doc_id", "n_shingles", "set_key", "lowest", "signature"])
    return sign


def _set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *arrays])))


def _grouped(classes: DataFrame) -> DataFrame:
    """Put classes with the same smallest shingle and a like size into groups of bounded size."""
    classes = classes.withColumn("scale", F.floor(F.log("n") / 0.1))
    large = (classes.groupBy("lowest", "scale").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles"))
             .select("lowest", "scale", F.ceil(F.greatest(F.col("sets") / GROUP_SETS, F.col("shingles") / GROUP_SHINGLES))
                     .alias("parts")).where("parts > 1"))
    part = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))
    # few rows, as each stands for GROUP_SETS sets or GROUP_SHINGLES shingles at least; so signatures stay where they are
    return classes.join(F.broadcast(large), ["lowest", "scale"], "left").withColumn("g", F.xxhash64("lowest", "scale", part)).drop(
        "parts", "scale", "lowest")


def _open_pairs(classes: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups (``g``, ``h``) whose members may link, each group with itself included.
    ``g`` has no fewer shingles than ``h``; ``added`` are those of ``h``, unless it is ``g``.

    For members A and B, shingles common to both signatures plus what lies behind the
    signatures bound the overlap; linked sets overlap by ``percent / (100 + percent)`` of
    their summed sizes.  For groups, the largest bound meets the smallest demand.
    """
    rest = F.ceil(F.lit(percent) * F.col("n") / 100) - 1
    sizes = members.groupBy("g").agg(F.count("*").alias("sets"), F.min("n").alias("least"), F.max("n").alias("most"),
                                     F.max(rest).alias("rest"), F.sum("n").alias("total"))
    cells = classes.select("g", F.explode("signature").alias("token"))
    token = Window.partitionBy("token")
    shared = F.min("g").over(token) < F.max("g").over(token)
    matrix = cells.withColumn("shared", shared).where("shared").select("token", "g").distinct()
    both = (matrix.join(matrix.withColumnRenamed("g", "h"), "token").where("g < h")
            .groupBy("g", "h").agg(F.count("*").alias("common")))
    other = sizes.select(*[F.col(c).alias("h" if c == "g" else f"{c}_h") for c in sizes.columns])
    bound = F.col("common") + F.greatest("rest", "rest_h")
    cross = (both.join(sizes, "g").join(other, "h")
             .where(F.col("most") * 100 >= F.col("least_h") * percent)
             .where(F.col("most_h") * 100 >= F.col("least") * percent)
             .where(bound * (100 + percent) >= (F.col("least") + F.col("least_h")) * percent))
    larger = F.col("total") >= F.col("total_h")
    return (cross.select(F.when(larger, F.col("g")).otherwise(F.col("h")).alias("g"),
                         F.when(larger, F.col("h")).otherwise(F.col("g")).alias("h"), F.least("total", "total_h").alias("added"))
            .union(sizes.where("sets > 1").select("g", F.col("g").alias("h"), F.lit(0))))


def _sides(opened: DataFrame) -> DataFrame:
    """Which groups to bring together: those of ``side`` 1 meet the one of ``side`` 0 in their ``block``.

    A group meets all its partners in one block, so its sets are sent once and not for every
    partner.  Blocks are split where the partners exceed GROUP_SHINGLES.
    """
    so_far = F.sum("added").over(Window.partitionBy("g").orderBy("h"))
    blocks = opened.select(F.xxhash64("g", F.floor(so_far / GROUP_SHINGLES)).alias("block"), "g", "h")
    return (blocks.select("block", "g", F.lit(0).alias("side")).distinct()
            .union(blocks.where("g <> h").select("block", "h", F.lit(1))))


def _links(docs: DataFrame, members: DataFrame, opened: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the members of opened group pairs; links (``a``, ``b``) that connect the same members as all of them."""
    sides = _sides(opened)
    wanted = members.join(sides.select("g").distinct(), "g", "left_semi").select("node", "doc_id", "set_key", "g")
    near = docs.sparkSession.sparkContext.broadcast(_id_filter(wanted))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # nulls would turn the column into doubles, which cannot tell large ids apart
            ids = pc.fill_null(batch.column("doc_id"), 0).to_numpy()
            hit = near.value[ids % FILTER_BITS]
            some = batch.filter(pa.array(hit))
            found = list(shingles_of(_texts(some), width))
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id"), pa.array(map(_set_key, found), pa.binary()),
                 _lists([x.astype(np.int64) for x in found])], ["doc_id", "set_key", "shingles"])

    found = docs.mapInArrow(sets, "doc_id long, set_key binary, shingles array<long>")
    found = found.join(wanted, (found.doc_id.eqNullSafe(wanted.doc_id)) & (found.set_key == wanted.set_key))
    return (found.select("node", "g", "shingles").join(sides, "g")
            .groupBy("block").applyInArrow(_compare(percent), "a long, b long"))


def _id_filter(wanted: DataFrame) -> np.ndarray:
    """Bit map of fixed size over the ids of ``wanted``, to skip most other texts early."""
    slot = F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(FILTER_BITS)) + 1
    rows = (wanted.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    out = np.zeros(FILTER_BITS, dtype=bool)
    for row in rows:
        bits = np.unpackbits(np.frombuffer(row.bits, dtype=np.uint8), bitorder="little")
        start = (row.part - 1) * len(bits)
        out[start:start + len(bits)] = bits
    return out


def _compare(percent: int):
    def links(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        side = table.column("side").to_numpy()
        sets = [np.asarray(s.values) for s in table.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        union = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(union, kind="stable")
        union, owner = union[order], owner[order]
        group = np.arange(len(nodes))
        out: list[tuple[int, int]] = []
        for i in np.flatnonzero(side == 0):
            query = sets[i]
            low, high = np.searchsorted(union, query, "left"), np.searchsorted(union, query, "right")
            each = high - low  # one of them is the set itself
            if np.count_nonzero(each > 1) * 100 < percent * len(query):
                continue
            at = np.repeat(low - np.cumsum(each) + each, each) + np.arange(each.sum())
            overlap = np.bincount(owner[at], minlength=len(sets))
            for j in np.flatnonzero(overlap * 100 >= percent * (len(query) + sizes - overlap)):
                if group[i] != group[j]:
                    group[group == group[j]] = group[i]
                    out.append((int(nodes[i]), int(nodes[j])))
        return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})
    return links
