"""Scoring expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def smape_term(actual: Column | str, pred: Column | str, use_log: bool = False) -> Column:
    """One listing's symmetric absolute percentage error; a 0/0 pair scores 0.

    With ``use_log`` both inputs are log prices and are mapped by ``exp(v) - 1`` first.
    """
    y, p = _c(actual), _c(pred)
    if use_log:
        y, p = F.expm1(y), F.expm1(p)
    denom = (F.abs(y) + F.abs(p)) / 2
    return F.when(denom == 0, F.lit(0.0)).otherwise(F.abs(p - y) / denom)


def smape(actual: Column | str, pred: Column | str, use_log: bool = False) -> Column:
    """Aggregate: 100 x mean of :func:`smape_term`."""
    return F.avg(smape_term(actual, pred, use_log)) * 100


def log_target(price: Column | str) -> Column:
    """``ln(1 + price)``."""
    return F.log1p(_c(price))


def from_log(pred: Column | str) -> Column:
    """Inverse of :func:`log_target`: ``exp(v) - 1``."""
    return F.expm1(_c(pred))


def filled_price(price: Column | str) -> Column:
    """Price with NULL and NaN as 0."""
    p = _c(price)
    return F.when(p.isNull() | F.isnan(p), F.lit(0.0)).otherwise(p)


def valid_price(price: Column | str) -> Column:
    """Price when it is neither NULL nor NaN, else NULL (for means that skip missing)."""
    p = _c(price)
    return F.when(~F.isnan(p), p)
