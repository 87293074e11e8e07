"""Inputs that once lost data: old files, long fields, lone carriage returns, tied values."""

import os

import numpy as np
from pyspark.sql import functions as F

from shelfprice.operators.csv_ingest import split_records
from shelfprice.operators.quantiles import exact_quantiles
from shelfprice.sources.streams import run_append, stream_table


def test_long_fields_and_lone_carriage_returns():
    long = "x" * 200_000
    assert split_records(f'a,b\r\n1,{long}\n2,"p\rq"\n3,r\rs\n') == [
        ["a", "b"], ["1", long], ["2", "p\rq"], ["3", "r\rs"]]


def test_old_file_is_still_streamed(spark, tmp_path):
    root, out, check = (str(tmp_path / n) for n in ("in", "out", "check"))
    table = f"{root}/t.parquet"
    spark.range(5).coalesce(1).write.parquet(table)
    run_append(stream_table(spark, root, "t"), out, check)
    before = set(os.listdir(table))
    spark.range(5, 12).coalesce(1).write.mode("append").parquet(table)
    for name in set(os.listdir(table)) - before:
        os.utime(f"{table}/{name}", (1_500_000_000, 1_500_000_000))
    run_append(stream_table(spark, root, "t"), out, check)
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == list(range(12))


def test_exact_quantiles_with_most_rows_tied(spark):
    values = spark.range(20_000).select(F.when(F.col("id") % 10 < 7, 5.0).otherwise(F.col("id") / 7).alias("v"))
    probs = (0.0, 0.1, 0.2, 0.5, 0.71, 0.9, 1.0)
    got = exact_quantiles(values, "v", probs)
    assert np.allclose(got, np.quantile([r.v for r in values.collect()], probs))
