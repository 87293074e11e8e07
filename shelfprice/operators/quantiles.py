"""Exact and approximate quantiles and right-closed bins.

Exact quantiles use two distributed passes instead of gathering every value in one
task: ``percentile_approx`` brackets each needed order statistic within a narrow
value range, and later passes count the values below each bracket and each distinct value
inside it.  The driver picks the exact order statistic from those counts: a value that
many rows share is one entry, and the accuracy grows with the rows, so the list stays short.  A bracket that fails its count
check falls back to Spark's exact ``percentile``.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUINTILES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
EDGE_DECIMALS = 9


def _order_statistics(df: DataFrame, col: str, ranks: list[int], n: int,
                      accuracy: int) -> dict[int, float]:
    """Exact values at the given 0-based ranks of ``col`` (no NULLs expected)."""
    slack = 2 * math.ceil(n / accuracy) + 1
    probs = []
    for r in ranks:
        probs.append(max(r - slack, 0) / max(n - 1, 1))
        probs.append(min(r + slack, n - 1) / max(n - 1, 1))
    approx = df.agg(F.percentile_approx(col, probs, accuracy).alias("q")).first()["q"]
    brackets = [(approx[2 * i], approx[2 * i + 1]) for i in range(len(ranks))]
    x = F.col(col)
    aggs = []
    for i, (lo, hi) in enumerate(brackets):
        aggs.append(F.count_if(x < F.lit(lo)).alias(f"below_{i}"))
        aggs.append(F.count_if(x <= F.lit(hi)).alias(f"upto_{i}"))
    row = df.agg(*aggs).first()
    inside = reduce(Column.__or__, [x.between(lo, hi) for lo, hi in brackets])
    counts = sorted((r[0], r[1]) for r in df.where(inside).groupBy(x).count().collect())
    out = {}
    for i, r in enumerate(ranks):
        below, upto = row[f"below_{i}"], row[f"upto_{i}"]
        if below <= r < upto:
            lo, hi = brackets[i]
            inner = [(v, c) for v, c in counts if lo <= v <= hi]
            upto_value = accumulate(c for _, c in inner)
            out[r] = next(v for (v, _), seen in zip(inner, upto_value) if seen > r - below)
        else:  # bracket missed; never expected, exact single-task fallback
            p = r / max(n - 1, 1)
            out[r] = df.agg(F.percentile(col, F.lit(p)).alias("v")).first()["v"]
    return out


def exact_quantiles(df: DataFrame, col: str, probs: tuple[float, ...],
                    accuracy: int = 10000) -> list[float] | None:
    """Quantiles with linear interpolation between order statistics (numpy 'linear').

    Returns None for an empty column.
    """
    values = df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull())
    n = values.count()
    if n == 0:
        return None
    accuracy = min(max(accuracy, n // 10_000), 1_000_000)
    positions = [(n - 1) * p for p in probs]
    ranks = sorted({int(math.floor(h)) for h in positions} | {int(math.ceil(h)) for h in positions})
    stats = _order_statistics(values, "_v", ranks, n, accuracy)
    out = []
    for h in positions:
        lo, hi = stats[int(math.floor(h))], stats[int(math.ceil(h))]
        out.append(lo + (hi - lo) * (h - math.floor(h)))
    return out


def approx_quantiles(df: DataFrame, col: str, probs: tuple[float, ...],
                     accuracy: int = 10000) -> list[float] | None:
    """Quantiles from one ``percentile_approx`` pass (rank error at most n / accuracy)."""
    row = df.agg(F.percentile_approx(col, list(probs), accuracy).alias("q"),
                 F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if row["q"] is None:
        return None
    q = list(row["q"])
    # The ends are exact: the minimum and the maximum.
    if probs[0] == 0.0:
        q[0] = row["lo"]
    if probs[-1] == 1.0:
        q[-1] = row["hi"]
    return q


def dedupe_edges(edges: list[float] | None, decimals: int | None = EDGE_DECIMALS) -> list[float]:
    """Round edges (unless ``decimals`` is None) and drop repeats, keeping ascending order."""
    if not edges:
        return []
    out: list[float] = []
    for e in edges:
        v = float(e) if decimals is None else round(float(e), decimals)
        if not out or v != out[-1]:
            out.append(v)
    return out


def bin_of(x, edges: list[float]):
    """Right-closed bin of ``x``: max(number of edges strictly below x, 1) - 1."""
    if not edges:
        return F.lit(0)
    arr = F.array(*[F.lit(float(e)) for e in edges])
    below = F.size(F.filter(arr, lambda e: e < x))
    return (F.greatest(below, F.lit(1)) - 1).cast("int")


def quantile_bins(df: DataFrame, col: str, n_bins: int = 5, approximate: bool = False,
                  accuracy: int = 10000, out: str = "bin") -> tuple[DataFrame, list[float]]:
    """Assign right-closed quantile bins of ``col``; returns the frame and the edges."""
    probs = tuple(i / n_bins for i in range(n_bins + 1))
    if approximate:  # approximate edges are data values; keep them unrounded
        edges = dedupe_edges(approx_quantiles(df, col, probs, accuracy), None)
    else:
        edges = dedupe_edges(exact_quantiles(df, col, probs, accuracy))
    return df.withColumn(out, bin_of(F.col(col), edges)), edges


def equal_width_bins(df: DataFrame, col: str, n_bins: int = 5,
                     out: str = "bin") -> tuple[DataFrame, list[float]]:
    """Right-closed equal-width bins between the minimum and maximum of ``col``."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return df.withColumn(out, F.lit(0)), []
    edges = dedupe_edges([lo + i * (hi - lo) / n_bins for i in range(n_bins + 1)])
    return df.withColumn(out, bin_of(F.col(col), edges)), edges
