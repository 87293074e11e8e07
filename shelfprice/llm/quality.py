"""Quality classifier trained on weak labels: heuristics vote, a linear model learns.

Simple heuristics each call a text good, bad or abstain.  Expectation-maximisation over
the counts of their vote patterns estimates how far each can be trusted, which turns
votes into a posterior.  A linear scorer over hashed words and word forms learns those
posteriors, so it also judges texts on which every heuristic abstains.

Abusive texts can be good prose, so no heuristic sees them.  Where people have labelled some
texts as toxic or not, a second scorer learns from these which words give abuse away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.word_counts import BUCKETS, WORDS, Measures, measure
from shelfprice.session import run_dir

FIT_ROWS = 20_000
SLICE = 64  # texts measured together
CLEAN = 0.995  # share of texts labelled clean that the second scorer is set to let pass
Scorer = tuple[np.ndarray, float]


def votes(m: Measures) -> np.ndarray:
    """One column per heuristic: 1 good, 0 bad, -1 abstains.

    Five look for one kind of junk each and abstain otherwise; the last calls a text good
    that has the letters, punctuation and vocabulary of prose.
    """
    variety = m.distinct / np.sqrt(np.maximum(m.n_words, 1))
    bad = [m.letters < 0.45, m.upper > 0.4, m.marks > 0.3, m.repeated > 0.3, (variety < 1.3) & (m.n_words > 20)]
    prose = (m.letters > 0.6) & (m.upper < 0.3) & (m.marks < 0.05) & (m.repeated < 0.05) & ((variety > 2) | (m.n_words <= 20))
    return np.column_stack([np.where(b, 0, -1) for b in bad] + [np.where(prose, 1, -1)]).astype(np.int32)


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """P(good | votes) of each vote pattern, by expectation-maximisation.

    Each heuristic has its own chance of every vote for good and for bad texts.  The
    start trusts each heuristic at 80%, which also fixes which class is called good.
    """
    given = patterns[:, :, None] == np.array([-1, 0, 1])
    chance = np.tile(np.array([[[0.2, 0.6, 0.2], [0.2, 0.2, 0.6]]]), (patterns.shape[1], 1, 1))
    prior = np.array([0.3, 0.7])
    for _ in range(rounds):
        joint = np.log(prior) + np.einsum("pmv,mcv->pc", given, np.log(chance))
        post = np.exp(joint - joint.max(axis=1, keepdims=True))
        post /= post.sum(axis=1, keepdims=True)
        mass = post * counts[:, None]
        prior = (mass.sum(axis=0) + 1) / (counts.sum() + 2)
        chance = np.einsum("pmv,pc->mcv", given, mass) + 0.5
        chance /= chance.sum(axis=2, keepdims=True)
    return post[:, 1]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Votes of every text, and the hashed words of those that a scorer is fitted on."""
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            part = batch.slice(at, SLICE)
            drawn, toxic = part.column("drawn").to_numpy(zero_copy_only=False), part.column("toxic")
            found = measure(part.column("text").to_pylist())
            known = toxic.is_valid().to_numpy(zero_copy_only=False)
            columns = [part.column("doc_id"), pa.array(list(votes(found)), pa.list_(pa.int32())), toxic]
            for used, row, values, kind in ((drawn, found.row, found.bucket, pa.int32()), (drawn, found.row, found.value, pa.float64()),
                                            (known, found.word_row, found.word, pa.int32())):
                ends = np.searchsorted(row, np.arange(len(part) + 1))
                columns.append(pa.array([values[a:b] if u else None for u, a, b in zip(used, ends, ends[1:])], pa.list_(kind)))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "votes", "toxic", "buckets", "values", "words"])


def _fit_junk(rows: DataFrame) -> Scorer:
    """Logistic regression on ``buckets``, ``values``, ``label`` and ``weight``."""
    vector = F.udf(lambda at, values: Vectors.sparse(BUCKETS, at, values), VectorUDT())
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=40, tol=1e-4).fit(
        rows.select(vector("buckets", "values").alias("features"), "label", "weight"))
    return model.coefficients.toArray(), model.intercept


def _fit_abuse(rows: DataFrame) -> Scorer | None:
    """Log odds of the words that are clearly more frequent in toxic texts, from four fifths of
    the labelled ones; the others set how much a text needs to be called toxic."""
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    toxic, texts = rows.where(~aside).agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < texts:
        return None
    share = toxic / texts
    counts = rows.where(~aside).select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    # five standard deviations: hardly a word in all gets there by chance
    telling = counts.where((F.col("bad") >= 4) & (F.col("bad") - F.col("n") * share > 5 * F.sqrt(F.col("n") * share * (1 - share))))
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (texts - toxic + 1))
    weights = np.zeros(WORDS)
    for word, weight in telling.select("word", odds).collect():
        weights[word] = -weight
    clean = rows.where(aside & (F.col("toxic") == 0)).select("words").toPandas()["words"]
    needed = np.quantile([-weights[words].sum() for words in clean], CLEAN) if len(clean) else 0.0
    return weights, max(needed, np.log((1 - share) / share)) + 1e-6


def fit_quality_model(docs: DataFrame, labelled: DataFrame | None = None, fit_rows: int = FIT_ROWS, seed: int = 7) -> tuple[Scorer | None, Scorer | None]:
    """Learn scorers from ``docs`` (``doc_id``, ``text``); votes are counted over all rows.

    Each is fitted on about ``fit_rows`` rows drawn at random: the first on posteriors, the
    second on ``labelled`` ids (``doc_id``, ``toxic`` 0 or 1).  One with only one class to learn from is ``None``.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "quality-votes")
    share = min(1.0, fit_rows / max(1, docs.count()))
    docs = docs.select("doc_id", "text", (F.rand(seed) < share).alias("drawn"))
    if labelled is None:
        docs = docs.withColumn("toxic", F.lit(None).cast("int"))
    else:
        known = labelled.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        known = known.sample(min(1.0, fit_rows / max(1, known.count())), seed)
        docs = docs.join(F.broadcast(known), "doc_id", "left")
    (docs.select(F.col("doc_id").cast("long"), "text", "drawn", "toxic")
     .mapInArrow(_measured, "doc_id long, votes array<int>, toxic int, buckets array<int>, values array<double>, words array<int>")
     .write.parquet(folder))
    rows = spark.read.parquet(folder)

    junk = None
    found = rows.where(F.exists("votes", lambda v: v >= 0)).groupBy("votes").count().collect()
    good = posteriors(np.array([r["votes"] for r in found]), np.array([r["count"] for r in found], float)) if found else np.empty(0)
    if len(good) and good.min() <= 0.5 <= good.max():
        learned = spark.createDataFrame([(r["votes"], float(p)) for r, p in zip(found, good)], "votes array<int>, good double")
        # a row counts for both classes, each with its posterior as weight
        both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
                                 F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight"))))
        drawn = rows.where("buckets is not null").join(F.broadcast(learned), "votes").select("buckets", "values", both.alias("y"))
        junk = _fit_junk(drawn.select("buckets", "values", "y.*").where("weight > 0.001"))
    return junk, _fit_abuse(rows.where("toxic is not null")) if labelled is not None else None


def score_quality(docs: DataFrame, labelled: DataFrame | None = None, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Add ``quality`` (chance that the text is good) and ``keep`` (0.5 or more) to ``docs``.

    ``labelled`` (``doc_id``, ``toxic``) names documents known to be toxic or not; without it
    abuse is not judged.  Of the chances to be no junk and not toxic, ``quality`` is the smaller.
    All other columns stay, except earlier ones of these two names.  A null or blank text has
    quality 0.  When nothing tells good from bad, every other text has quality 1; an empty table gives none.
    """
    docs = docs.drop("quality", "keep")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    junk, abuse = fit_quality_model(docs.select("doc_id", text.alias("text")).where(r"text rlike '\\S'"), labelled, fit_rows)

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), SLICE):
            found = measure(texts.iloc[at:at + SLICE].tolist())
            chance = (found.n_words > 0).astype(float)
            for scorer, row, score in ((junk, found.row, lambda w: found.value * w[found.bucket]),
                                       (abuse, found.word_row, lambda w: w[found.word])):
                if scorer is not None:
                    total = scorer[1] + np.bincount(row, score(scorer[0]), minlength=len(chance))
                    chance = np.minimum(chance, 1 / (1 + np.exp(-np.clip(total, -500, 500))))
            out.append(chance)
        return pd.Series(np.concatenate(out) if out else np.empty(0))

    return docs.withColumn("quality", quality(text)).withColumn("keep", F.col("quality") >= 0.5)
