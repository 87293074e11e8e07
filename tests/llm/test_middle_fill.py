"""Fill-in-the-middle texts against a plain version.  All texts are made up."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfprice.llm import jobs
from shelfprice.llm.middle_fill import MAX_ERROR, boundary_index, fill_in_middle, fit_lines, original_text

ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "a<P>b and more"), (904, "ends with <"), (904, "ends with <"), (905, "S>M><" * 40),
       (906, "x" * 70_000 + "é 漢 " * 30_000 + "y" * 900), (None, "no id at all"), ((1 << 62) + 1, "🙂 far id")]


def plain_version(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    first, last = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:first], tokens[first:last], tokens[last:]))
    if h4 % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def documents():
    rng = random.Random(5)
    parts = ["harbour", "Stone", "<", "P>", "S>", "M>", "é", "漢字", " ", "\n", "  ", "12", "🙂", "x" * 300]
    return [(i, "".join(rng.choice(parts) for _ in range(rng.randint(1, 400)))) for i in range(300)] + ODD


def test_texts_match_plain_version_and_are_restored(spark):
    rows = documents()
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], "doc_id long, text string, n int, form string, index int")
    got = fill_in_middle(docs).withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()
    key = repr
    assert sorted([(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got], key=key) == sorted((plain_version(*r) for r in rows), key=key)
    assert all(r.restored == r.text for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.where("false")).count() == 0


def test_a_stored_index_serves_later_passes(spark, tmp_path):
    docs = spark.createDataFrame(documents(), "doc_id long, text string")
    docs.withColumn("boundaries", boundary_index(F.col("text"))).write.parquet(f"{tmp_path}/indexed")
    stored = spark.read.parquet(f"{tmp_path}/indexed")
    for seed in ("1", "2"):
        assert sorted(fill_in_middle(stored, seed).collect(), key=repr) == sorted(fill_in_middle(docs, seed).collect(), key=repr)
    assert "ArrowEvalPython" not in fill_in_middle(stored)._jdf.queryExecution().toString()


@pytest.mark.parametrize("widest", [1, 12, 900])
def test_lines_guess_every_place(widest):
    places = np.cumsum(np.random.default_rng(3).integers(1, widest + 1, 20_000)).astype(np.int32)
    lines, corrections = fit_lines(places)
    assert np.abs(corrections.astype(int)).max() <= MAX_ERROR + 1
    ends = [line[0] for line in lines[1:]] + [len(places)]
    for (first, place, slope), end in zip(lines, ends):
        ranks = np.arange(end - first)
        assert (place + np.floor(slope * ranks + 0.5) + corrections[first:end] == places[first:end]).all()
    assert len(lines) < 200 or widest == 900


def test_job_on_the_stored_tables(spark, sf):
    rows = jobs.texts_with_moved_middle(spark, sf)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()}
    got = rows.collect()
    assert len(got) == len(texts)
    for r in got:
        *_, output = want = plain_version(r.doc_id, texts[r.doc_id])
        assert tuple(r[:5]) == want[:5]
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
