import re
import shutil

import pandas as pd
import pytest

from shelfprice.plans import fetch_jobs as J

FOLDER = "file:/mnt/catalog/images/train_mapped/"


def ext_of(link):
    """Plain-Python statement of the extension rule."""
    link = link.lstrip(" \t\r\n\x0b\x0c")
    m = re.match(r"^(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)", link, re.S)
    seg = m.group(1).split("/")[-1].split(";")[0]
    i = seg.rfind(".")
    if i > 0 and len(seg) - i <= 5:
        return seg[i:]
    return ".jpg"


@pytest.mark.parametrize("link,ext", [
    ("https://h/i/a.PNG", ".PNG"), ("https://h/i/a.webp?w=200", ".webp"), ("https://h/i/a.png;v=1", ".png"),
    ("https://h/i/a b.png", ".png"), ("https://h/i/a.backup", ".jpg"), ("https://h/i/.png", ".jpg"),
    ("https://h/i/a/", ".jpg")])
def test_extension_examples(spark, link, ext):
    from shelfprice.functions.urls import link_extension
    assert ext_of(link) == ext
    assert spark.createDataFrame([(link,)], "l string").select(link_extension("l").alias("e")).first().e == ext


def _expected(root, tables=("catalog_train", "catalog_test")):
    pairs = pd.concat([pd.read_parquet(f"{root}/{t}.parquet", columns=["sample_id", "image_link"])
                       for t in tables]).dropna(subset=["image_link"]).drop_duplicates()
    pairs["target_name"] = [f"{s}{ext_of(l)}" for s, l in zip(pairs.sample_id, pairs.image_link)]
    stored = set(pd.read_parquet(f"{root}/image_store.parquet", columns=["path"])["path"])
    pairs["stored"] = [FOLDER + t in stored for t in pairs.target_name]
    resp = pd.read_parquet(f"{root}/web_responses.parquet").set_index("url")
    return pairs, resp


def _err(r):
    if r is None:
        return "no response"
    ok = r["status"] == 200 and r["body"] is not None and len(r["body"]) > 0
    if ok:
        return None
    if pd.notna(r["status"]):
        return str(int(r["status"]))
    return r["error"] if r["error"] is not None else "no response"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_manifest_pending_fetch(spark, data_root, sf, tmp_path):
    root = f"{data_root}/{sf}"
    pairs, resp = _expected(root)
    man = J.asset_manifest(spark, root).toPandas()
    assert sorted(zip(man.sample_id, man.image_link, man.target_name)) == \
        sorted(zip(pairs.sample_id, pairs.image_link, pairs.target_name))
    pend = J.pending_assets(spark, root).toPandas()
    exp_p = pairs[~pairs.stored]
    assert sorted(zip(pend.sample_id, pend.image_link)) == sorted(zip(exp_p.sample_id, exp_p.image_link))
    got = J.fetch_assets(spark, root, str(tmp_path / "f")).toPandas()
    assert len(got) == len(exp_p)
    for r in got.itertuples():
        a = resp.loc[r.image_link] if r.image_link in resp.index else None
        assert r.error == _err(a)
        if r.error is None:
            assert bytes(r.content) == bytes(a["body"])
        else:
            assert r.content is None
    store = spark.read.parquet(str(tmp_path / "f" / "store")).toPandas()
    assert len(store) == got["error"].isna().sum()
    fails = J.fetch_failures(spark, root, str(tmp_path / "g")).toPandas()
    exp_f = got[got["error"].notna()]
    assert sorted(zip(fails.sample_id, fails.url, fails.error)) == \
        sorted(zip(exp_f.sample_id, exp_f.image_link, exp_f.error))


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_image_fetch_job_resumes(spark, data_root, sf, tmp_path):
    root = f"{data_root}/{sf}"
    pairs, resp = _expected(root, ("catalog_train",))
    out = str(tmp_path / "job")
    first = J.image_fetch_job(spark, root, out).toPandas()
    assert len(first) == len(pairs)
    exp = {}
    for s, t, st, link in zip(pairs.sample_id, pairs.target_name, pairs.stored, pairs.image_link):
        if st:
            exp[(s, t)] = ("stored", None)
        else:
            e = _err(resp.loc[link] if link in resp.index else None)
            exp[(s, t)] = ("fetched" if e is None else "failed", e)
    assert {(r.sample_id, r.target_name): (r.outcome, r.error) for r in first.itertuples()} == exp
    second = J.image_fetch_job(spark, root, out).toPandas()
    fetched = {k for k, v in exp.items() if v[0] == "fetched"}
    for r in second.itertuples():
        if (r.sample_id, r.target_name) in fetched:
            assert r.outcome == "stored"
    assert (second.outcome == "fetched").sum() == 0

    # stopped runs: one with a complete record but no store yet, one with an unfinished record
    stopped = tmp_path / "stopped"
    record = max((tmp_path / "job").glob("run-*/fetched"), key=lambda p: sum(f.stat().st_size for f in p.iterdir()))
    shutil.copytree(record, stopped / "run-0000" / "fetched")
    shutil.copytree(record, stopped / "run-0001" / "fetched", ignore=shutil.ignore_patterns("*_SUCCESS*"))
    again = J.image_fetch_job(spark, root, str(stopped)).toPandas()
    assert len(again) == len(pairs)
    assert (again.outcome == "fetched").sum() == 0
