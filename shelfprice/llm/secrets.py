"""Finds secrets in texts: key-like strings, sorted out by a random forest.

Every string of 16 or more key characters with a digit is a candidate, and so is any value
assigned to a name such as ``password``, however short or plain.  A forest trained
on labelled findings judges each by its length, how its characters follow each other, how
much of it is dictionary words, the words around it and the path of its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.session import run_dir

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
ASSIGNED = re.compile(r"(?:key|token|secret|passw|credential)[\w-]{0,30}[\"']?\s{0,3}[:=]\s{0,3}[\"']?([^\s\"',;]{4,})", re.I)
ABOUT_SECRETS = re.compile(r"key|token|secret|passw|auth|credential|bearer", re.I)
ABOUT_DIGESTS = re.compile(r"commit|sha|hash|md5|digest|checksum|uuid|guid|id\b|order|card", re.I)
SAMPLE_PATH = re.compile(r"test|example|sample|mock|fixture|doc", re.I)
WORDS = 1 << 16            # dictionary words that every task holds, at most
FIT_ROWS = 50_000
FOUND = "doc_id long, start long, end long, candidate string, features array<double>, label double"


def dictionary(docs: DataFrame) -> set[str]:
    """Lower-case words of 4 or more letters that are at least 1 in ``WORDS`` of all such words."""
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0))
    folder = run_dir(docs.sparkSession, "dictionary")
    docs.select(F.explode(found).alias("word")).groupBy("word").count().write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    total = counts.agg(F.sum("count")).first()[0] or 0
    return {r.word for r in counts.where(F.col("count") * WORDS >= total).collect()}


def spans(text: str) -> list[tuple[int, int]]:
    """Where candidates stand; an assigned value counts whole, not also its key-like parts."""
    found = [m.span(1) for m in ASSIGNED.finditer(text)]
    keys, at = [], 0
    for m in CANDIDATE.finditer(text):
        while at < len(found) and found[at][1] <= m.start():
            at += 1
        if at == len(found) or found[at][0] >= m.end():
            keys.append(m.span())
    return sorted(found + keys)


def features(value: str, before: str, after: str, path: str, words: set[str]) -> list[float]:
    kinds = ["0" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "-" for c in value]
    runs = re.findall(r"[A-Za-z]{4,}", value)
    return [len(value), sum(a != b for a, b in zip(kinds, kinds[1:])) / len(value), len(set(value)) / len(value),
            kinds.count("0") / len(value), kinds.count("A") / len(value), kinds.count("-") / len(value),
            max(map(len, re.findall(r"0+|A+|a+|-+", "".join(kinds)))) / len(value),
            sum(len(r) for r in runs if r.lower() in words) / len(value),
            bool(ABOUT_SECRETS.search(before)), bool(ABOUT_DIGESTS.search(before)), bool(re.search(r"[=:]\s*[\"']?$", before)),
            bool(ABOUT_SECRETS.search(after)), bool(SAMPLE_PATH.search(path))]


def candidates(docs: DataFrame, words: set[str]) -> DataFrame:
    """Candidates of every row of ``docs`` (``doc_id``, ``text``, ``path``, ``label``) with their features."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, path, label in zip(*batch.columns):
                text, path = text.as_py() or "", path.as_py() or ""
                for start, end in spans(text):
                    near = features(text[start:end], text[max(0, start - 40):start], text[end:end + 40], path, shared.value)
                    rows.append((doc_id.as_py(), start, end, text[start:end], list(map(float, near)), label.as_py()))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.float64()), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                             ["doc_id", "start", "end", "candidate", "features", "label"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("path").cast("string"),
                       F.col("label").cast("double")).mapInArrow(find, FOUND)


def fit_forest(labelled: DataFrame, words: set[str], fit_rows: int = FIT_ROWS, seed: int = 5) -> RandomForestClassificationModel | None:
    """Train on ``labelled`` texts (as ``docs``, with ``secret`` 0 or 1 for what they hold).

    About ``fit_rows`` labelled findings drawn at random are used when there are more.
    Returns ``None`` when there are none.
    """
    found = candidates(labelled.withColumn("label", F.col("secret")), words).where("label is not null")
    rows = found.count()
    if not rows:
        return None
    drawn = found.sample(fit_rows / rows, seed) if rows > fit_rows else found
    return RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed).fit(drawn.select("label", array_to_vector("features").alias("features")))


def find_secrets(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Secrets in ``docs`` (``doc_id``, ``text``, ``path``), learned from ``labelled`` findings.

    Returns every candidate: ``doc_id``, ``start``, ``end``, ``chance`` and ``secret`` (half or
    more).  The string itself is not returned.  Null texts hold nothing, a null path tells
    nothing, repeated rows are reported each, other columns are ignored.  When the labelled texts
    hold no candidates, nothing is judged: ``chance`` and ``secret`` are null.
    """
    words = dictionary(docs)
    model = fit_forest(labelled, words)
    found = candidates(docs.withColumn("label", F.lit(None)), words)
    if model is None:
        return found.select("doc_id", "start", "end", F.lit(None).cast("double").alias("chance"), F.lit(None).cast("boolean").alias("secret"))
    scored = model.transform(found.withColumn("features", array_to_vector("features")))
    return scored.select("doc_id", "start", "end", vector_to_array("probability")[1].alias("chance")).withColumn(
        "secret", F.col("chance") >= 0.5)
