import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfprice.functions.text import numeric_feature_columns
from shelfprice.plans import fetch_jobs, image_jobs, ingest
from shelfprice.streaming import jobs as S


def _rows(df, cols=None):
    pdf = df.toPandas()
    if cols:
        pdf = pdf[cols]
    return sorted(tuple(None if (not isinstance(v, (list, bytes)) and pd.isna(v)) else v for v in r)
                  for r in pdf.itertuples(index=False))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_append_streams_match_batch_and_resume(spark, data_root, sf, tmp_path):
    root = f"{data_root}/{sf}"
    train = spark.read.parquet(f"{root}/catalog_train.parquet")
    cases = [
        (S.numeric_features_stream, train.select("sample_id", *numeric_feature_columns())),
        (S.catalog_ingest_stream, ingest.catalog_csv_ingest(spark, root, str(tmp_path / "batch_ingest"))),
        (S.image_store_stream_scan, image_jobs.scan_images(spark, root)),
    ]
    for i, (job, batch) in enumerate(cases):
        out = str(tmp_path / f"s{i}")
        first = job(spark, root, out)
        assert _rows(first) == _rows(batch)
        again = job(spark, root, out)
        assert again.count() == first.count()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_fetch_status_stream(spark, data_root, sf, tmp_path):
    root = f"{data_root}/{sf}"
    r = pd.read_parquet(f"{root}/web_responses.parquet")
    r["hour"] = pd.to_datetime(r["captured_at"]).dt.floor("h")

    def cls(row):
        s = row["status"]
        if pd.isna(s):
            return "error"
        if s == 200:
            return "ok" if row["body"] is not None and len(row["body"]) > 0 else "empty"
        if 400 <= s <= 499:
            return "client_error"
        if 500 <= s <= 599:
            return "server_error"
        return "other"

    r["outcome"] = r.apply(cls, axis=1)
    exp = r.groupby(["hour", "outcome"]).agg(responses=("url", "size"), max_ms=("elapsed_ms", "max")).reset_index()
    out = str(tmp_path / "fs")
    got = S.fetch_status_stream(spark, root, out).toPandas()
    assert len(got) == len(exp)
    key = lambda d: sorted((pd.Timestamp(h).tz_localize(None), o, int(n), int(m))
                           for h, o, n, m in zip(d.hour, d.outcome, d.responses, d.max_ms))
    assert key(got) == key(exp)
    assert key(S.fetch_status_stream(spark, root, out).toPandas()) == key(exp)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_pending_assets_stream(spark, data_root, sf, tmp_path):
    root = f"{data_root}/{sf}"
    out = str(tmp_path / "pa")
    got = S.pending_assets_stream(spark, root, out)
    exp = fetch_jobs.pending_assets(spark, root)
    assert _rows(got, ["sample_id", "image_link", "target_name"]) == _rows(exp)
    assert _rows(S.pending_assets_stream(spark, root, out), ["sample_id", "image_link", "target_name"]) == _rows(exp)
