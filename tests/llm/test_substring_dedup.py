"""Removal of repeated passages against brute force.  All texts are made up."""

import random
import re
from collections import defaultdict

import pytest

from shelfprice.llm.substring_dedup import remove_repeated_passages


def brute_force(rows, window):
    words = [re.findall(r"[^ \t-\r]+", text or "") for _, text in rows]
    earliest = defaultdict(lambda: float("inf"))
    for (doc, _), own in zip(rows, words):
        if doc is not None:
            for i in range(len(own) - window + 1):
                key = tuple(own[i:i + window])
                earliest[key] = min(earliest[key], doc)
    out = []
    for (doc, _), own in zip(rows, words):
        gone = set()
        if doc is not None:
            for i in range(len(own) - window + 1):
                if earliest[tuple(own[i:i + window])] < doc:
                    gone.update(range(i, i + window))
        out.append((doc, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(out, key=repr)


def passage(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(seed):
    """Copies, near copies, shared passages around the length limit, and long runs and rhythms of words."""
    rng = random.Random(seed)
    shared = [passage(rng, n) for n in (48, 49, 50, 51, 60, 99, 150, 400)]
    runs = [["a"] * 120, ["a", "b"] * 60, ["=="] * 49, ["=="] * 51, ["a", "b", "a"] * 40, passage(rng, 70, 2), passage(rng, 300, 2)]
    rows = []
    for i in range(160):
        text = passage(rng, rng.randint(0, 120))
        for _ in range(rng.randint(0, 3)):
            text += rng.choice(shared + runs) + passage(rng, rng.randint(0, 60))
        rows.append((1000 - i if seed % 2 else i, "\n".join(text)))
        if rng.random() < 0.3:
            near = list(text)
            for _ in range(rng.randint(0, 3)):
                if near:
                    near[rng.randrange(len(near))] = "changed"
            rows.append((2000 + i, " ".join(near)))
    return rows + [(5000, None), (5001, ""), (5002, " \n "), (None, " ".join(shared[-1])), (1 << 61, " ".join(shared[-1])), (5003, " ".join(shared[-2])),
                   (5003, " ".join(shared[-2])), (5003, " ".join(shared[-1] + shared[-2])), (5004, " ".join(shared[-1]).upper()),
                   (5005, " ".join(passage(rng, 300_000, 50_000)) + " " + " ".join(shared[-1]))]


@pytest.mark.parametrize("seed,window", [(1, 50), (2, 50), (3, 20), (4, 8), (5, 50)])
def test_repeated_passages_match_brute_force(spark, tmp_path, seed, window):
    rows = documents(seed)
    docs = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], "doc_id long, text string, first int, copy int, words string").repartition(5)
    got = remove_repeated_passages(docs, f"{tmp_path}/run", window)
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(rows, window)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs, f"{tmp_path}/run").count() == 0
