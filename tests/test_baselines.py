import pytest


def test_small_quantile_case(spark):
    from shelfprice.operators.quantiles import dedupe_edges, exact_quantiles, quantile_bins
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "x double")
    edges = dedupe_edges(exact_quantiles(df, "x", (0, .2, .4, .6, .8, 1)))
    assert edges == [1.0, 1.8, 2.6, 3.4, 23.2, 100.0]
    binned, _ = quantile_bins(df, "x")
    assert sorted(r["bin"] for r in binned.collect()) == [0, 1, 2, 3, 4]
