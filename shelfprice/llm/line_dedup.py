"""Removal of lines that repeat, exactly or nearly, within and across documents.

Lines are compared in normal form: lower case, single blanks.  Every distinct line is cut into
short overlapping windows, and the smallest window hashes are its join keys: an edit only
changes the windows around it, so lines that differ in a few words still share a key.
Candidates are verified by edit distance, and of each group of linked lines only the first
occurrence (by ``doc_id``, then position) stays.

Everything runs in DataFrame expressions.  Lines first meet the smallest line of their key
alone; only lines that this leaves in different groups are then compared with each other,
so a line with thousands of variants does not produce all their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.llm.components import connected_components
from shelfprice.session import run_dir

KEYS = 12           # window hashes kept of each line, and as many of the narrow windows of a short one
SHORT_CHARS = 60    # in shorter lines one changed word can touch every wide window
LONG_CHARS = 80     # longer lines have many windows, so one common key may be chance
AT_WORDS = r"(?<!\S)(?=(\S.{15}))"
ANYWHERE = r"(?=(.{16}))"
NARROW = r"(?=(.{8}))"


def _lines(docs: DataFrame, min_chars: int, *keep: str | Column) -> DataFrame:
    """Lines of at least ``min_chars`` characters in normal form, with where they stand."""
    def normal(line: Column) -> Column:
        odd = F.contains(line, F.lit("  "))
        for blank in "\t\r\f\v":
            odd |= F.contains(line, F.lit(blank))
        # most lines have single blanks already, and the pattern is the dear part
        return F.trim(F.lower(F.when(odd, F.regexp_replace(line, r"\s+", " ")).otherwise(line)))

    # an outer explode, as Spark would work out the array twice to filter empty ones for an inner one
    return (docs.select("doc", "doc_id", F.posexplode_outer(F.transform(F.split("text", "\n"), normal)).alias("pos", "line"))
            .where(F.length("line") >= min_chars)
            .select(F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("h2"), "doc", "doc_id", "pos", *keep))


def _keys(line: Column) -> Column:
    """Smallest hashes of the windows of a line; windows start at words if it has enough of them."""
    def least(pattern: str) -> Column:
        windows = F.regexp_extract_all(line, F.lit(pattern), F.lit(1))
        return F.slice(F.sort_array(F.array_distinct(F.transform(windows, lambda w: F.xxhash64(w)))), 1, KEYS)

    blanks = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    wide = F.when(blanks * 16 < F.length(line), least(ANYWHERE)).otherwise(least(AT_WORDS))
    return F.when(F.length(line) < SHORT_CHARS, F.concat(wide, least(NARROW))).otherwise(wide)


def dedup_lines(docs: DataFrame, min_chars: int = 10, max_edits: float = 0.2) -> DataFrame:
    """Drop repeated lines from ``text`` and add ``lines_dropped``.

    Lines shorter than ``min_chars`` always stay.  Two others link when they share a key,
    or two if both are long, and their edit distance is at most ``max_edits`` of the longer one.
    All columns and rows of ``docs`` are returned; a null text stays null.  Rows that repeat
    both ``doc_id`` and ``text`` count as one document and keep the same lines.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "line-dedup")
    docs = docs.drop("lines_dropped")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.col("doc_id").cast("long"), F.col("text").cast("string"))

    place = F.struct("doc_id", "doc", "pos")
    (_lines(texts, min_chars, F.length("line").alias("size"), _keys(F.col("line")).alias("keys"))
     .groupBy("h", "h2").agg(F.first("size").alias("size"), F.first("keys").alias("keys"))
     .withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{folder}/lines"))
    lines = spark.read.parquet(f"{folder}/lines")

    roots = _near_lines(texts, lines, min_chars, max_edits, folder)
    _lines(texts, min_chars).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    grouped = lines.join(roots, "node").select("h", "h2", "root")
    repeated = places.groupBy("h", "h2").agg(F.count("*").alias("n"), F.min(place).alias("first"))
    repeated.join(grouped, ["h", "h2"], "left").where("n > 1 or root is not null").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    first = repeated.where("root is not null").groupBy("root").agg(F.min("first").alias("stays"))
    decided = repeated.join(first, "root", "left").select("h", "h2", F.coalesce("stays", "first").alias("stays"))
    (places.join(decided, ["h", "h2"]).where(~place.eqNullSafe(F.col("stays")))
     .groupBy(F.col("doc").alias("__doc"), F.col("doc_id").alias("__id")).agg(F.collect_set("pos").alias("__drop"))
     .write.parquet(f"{folder}/drops"))
    drops = spark.read.parquet(f"{folder}/drops")

    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("__drop", i))
    text = F.when(F.col("__drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    same = (F.xxhash64("doc_id", "text") == F.col("__doc")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    return (docs.join(drops, same, "left")
            .select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
                    F.coalesce(F.size("__drop"), F.lit(0)).alias("lines_dropped")))


def _near_lines(texts: DataFrame, lines: DataFrame, min_chars: int, max_edits: float, folder: str) -> DataFrame:
    """Groups of linked lines: ``node`` and the ``root`` of its group."""
    spark = texts.sparkSession
    keyed = lines.select("node", "size", F.explode("keys").alias("key"))
    key = Window.partitionBy("key").orderBy("node")
    shared = (keyed.withColumn("least_node", F.first("node").over(key)).withColumn("least_size", F.first("size").over(key))
              .withColumn("next", F.lead("node").over(key)).where("node <> least_node or next is not null").drop("next"))
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    def alike(a: str, b: str) -> Column:
        return F.abs(F.col(a) - F.col(b)) <= F.greatest(a, b) * max_edits

    stars = (shared.where((F.col("node") != F.col("least_node")) & alike("size", "least_size"))
             .select(F.col("least_node").alias("a"), F.col("node").alias("b"), F.least("size", "least_size").alias("size")))
    forms = (_lines(texts, min_chars, "line").join(lines.join(shared.select("node").distinct(), "node", "left_semi"), ["h", "h2"])
             .groupBy("node").agg(F.first("line").alias("line")))
    forms.write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    _verified(stars, forms, max_edits).write.parquet(f"{folder}/stars")
    roots = connected_components(spark.read.parquet(f"{folder}/stars"), f"{folder}/first")

    group = Window.partitionBy("key")
    left = (shared.select("key", "node", "size").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
            .withColumn("mixed", F.min("root").over(group) < F.max("root").over(group)).where("mixed").drop("mixed"))
    other = left.select("key", *[F.col(c).alias(f"{c}2") for c in ("node", "size", "root")])
    rest = left.join(other, "key").where(
        (F.col("node") < F.col("node2")) & (F.col("root") != F.col("root2")) & alike("size", "size2"))
    _verified(rest.select(F.col("node").alias("a"), F.col("node2").alias("b"), F.least("size", "size2").alias("size")), forms, max_edits).write.parquet(f"{folder}/rest")
    both = spark.read.parquet(f"{folder}/stars").union(spark.read.parquet(f"{folder}/rest"))
    return connected_components(both, f"{folder}/second")


def _verified(pairs: DataFrame, forms: DataFrame, max_edits: float) -> DataFrame:
    a = forms.select(F.col("node").alias("a"), F.col("line").alias("line_a"))
    b = forms.select(F.col("node").alias("b"), F.col("line").alias("line_b"))
    most = F.floor(F.greatest(F.length("line_a"), F.length("line_b")) * max_edits).cast("int")
    pairs = (pairs.groupBy("a", "b").agg(F.count("*").alias("common"), F.first("size").alias("size"))
             .where((F.col("common") > 1) | (F.col("size") < LONG_CHARS)).select("a", "b"))
    return (pairs.join(a, "a").join(b, "b").withColumn("most", most)
            .where(F.abs(F.length("line_a") - F.length("line_b")) <= F.col("most"))
            .where("levenshtein(line_a, line_b, most) >= 0").select("a", "b"))
