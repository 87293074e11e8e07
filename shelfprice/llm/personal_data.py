"""Finds personal data in texts: fixed formats first, then identifiers in like contexts.

E-mail addresses, IP addresses, card and phone numbers are found by pattern and check.
They seed a bootstrap: the words before known data become extraction patterns, a pattern is
trusted as far as what it extracts is known, and trusted patterns make their other
extractions known in turn.  What trusted patterns extract beyond the fixed formats is
reported as kind ``id``.  All work is done by DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.session import run_dir

# Possessive repeats match the same text as plain ones here, and need no stack for long runs.
# A run that does not match from its start, or from the end of a match, has no match further on
# either, so trying no other places keeps long runs without blanks linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# a word with a digit or an at sign
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"


def _pieces(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` in order, each with the length and the last word of the text before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    before = F.transform(F.split(text, pattern, -1), lambda gap: F.struct(
        F.length(gap).alias("gap"), F.regexp_extract(F.substring(gap, -60, 60), r"(\S+)\s*$", 1).alias("word")))
    none = F.array().cast("array<struct<gap:int,word:string,match:string>>")
    return F.when(F.size(found) == 0, none).otherwise(F.zip_with(
        found, F.slice(before, 1, F.size(found)), lambda m, b: F.struct(b["gap"].alias("gap"), b["word"].alias("word"), m.alias("match"))))


def _luhn(digits: Column) -> Column:
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.try_cast("int")).otherwise((d.try_cast("int") * 2) % 10 + F.floor(d.try_cast("int") / 5)))
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, v: a + F.coalesce(v, F.lit(0))) % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    size = F.length(digits)
    small = F.forall(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(
        r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(kind == "email", True).when(kind == "ip", small)
            .when(kind == "card", size.between(14, 19) & _luhn(F.substring(digits, 1, 19)))
            .when(kind == "phone", size.between(10, 15)).otherwise(True))


def find_personal_data(docs: DataFrame, trust: float = 0.8, least_seeds: int = 5, rounds: int = 3) -> DataFrame:
    """Personal data in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the counts ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``n_id``,
    and ``found``: kind, start and end (code points, end exclusive) of every span in order.
    A pattern is used when it extracts at least ``least_seeds`` known values and they are a
    share of ``trust`` of all its values.  A null text is an empty one; repeated rows are
    reported each; other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "personal-data")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kinds = [*PATTERNS, "token"]
    (docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
     .select("doc_id", "row", *[_pieces(F.col("text"), p).alias(k) for k, p in [*PATTERNS.items(), ("token", TOKEN)]])
     .write.parquet(f"{folder}/pieces"))
    pieces = spark.read.parquet(f"{folder}/pieces")

    every = F.flatten(F.array(*[F.transform(k, lambda p, i: F.struct(
        F.lit(n).alias("n"), F.lit(k).alias("kind"), i.alias("i"), p["gap"].alias("gap"), p["word"].alias("word"), p["match"].alias("match")))
        for n, k in enumerate(kinds)]))
    so_far = Window.partitionBy("row", "n").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.length("match")
    end = F.sum(F.col("gap") + size).over(so_far)
    spans = (pieces.select("row", F.explode(every).alias("p")).select("row", "p.*")
             .withColumn("end", end).withColumn("start", F.col("end") - size).where(_valid(F.col("kind"), F.col("match"))))
    spans.select("row", "n", "kind", "start", "end", "word", "match").write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")

    more = _bootstrap(spans.where("kind = 'token'"), trust, least_seeds, rounds, folder)
    named = spans.where("kind <> 'token'").select("row", "n", "kind", "start", "end").unionByName(more)
    found = named.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "n", "kind", "end"))).alias("s"))
    found = found.select("row", F.transform("s", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("found"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    out = pieces.select("doc_id", "row").join(found, "row", "left").select("doc_id", F.coalesce("found", none).alias("found"))
    return out.select("doc_id", *[F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
                                  for k in [*PATTERNS, "id"]], "found")


def _bootstrap(tokens: DataFrame, trust: float, least_seeds: int, rounds: int, folder: str) -> DataFrame:
    """Spans of tokens that trusted patterns extract and no fixed format explains."""
    spark = tokens.sparkSession
    core = F.regexp_replace(F.regexp_replace("match", r"^[^\p{L}\p{N}@+#]+", ""), r"[^\p{L}\p{N}]+$", "")
    known = (F.col("match").rlike(PATTERNS["email"]) | (F.col("match").rlike(PATTERNS["ip"])) | F.col("match").rlike(r"^\+[0-9]")
             | (core.rlike("^[0-9-]{14,}$") & _valid(F.lit("card"), core)))
    lead = F.length("match") - F.length(F.regexp_replace("match", r"^[^\p{L}\p{N}@+#]+", ""))
    uses = (tokens.select("row", F.lower("word").alias("pattern"), core.alias("value"), known.cast("double").alias("seed"),
                          (F.col("start") + lead).alias("start")).where(r"pattern rlike '^\\p{L}{2,}[:=]?$' and length(value) >= 5"))
    edges = uses.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    edges.write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    scored = edges.withColumn("score", F.col("seed"))
    for n in range(rounds):
        patterns = (scored.groupBy("pattern").agg(F.avg("score").alias("trust"), F.sum("score").alias("support"))
                    .where((F.col("trust") >= trust) & (F.col("support") >= least_seeds)))
        patterns.write.parquet(f"{folder}/patterns-{n}")
        patterns = spark.read.parquet(f"{folder}/patterns-{n}")
        values = edges.join(patterns, "pattern").groupBy("value").agg(F.max("trust").alias("known"))
        scored = edges.join(values, "value", "left").withColumn("score", F.greatest("seed", F.coalesce("known", F.lit(0.0))))
    return (uses.where("seed = 0").join(patterns, "pattern")
            .select("row", F.lit(len(PATTERNS)).alias("n"), F.lit("id").alias("kind"), "start",
                    (F.col("start") + F.length("value")).alias("end")))
