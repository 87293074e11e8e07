import numpy as np
import pandas as pd
import pytest
from frame_checks import assert_frames_match, assert_same_rows, duck

from shelfprice.functions.text import NUMERIC_FEATURES
from shelfprice.plans import feature_jobs as J
from shelfprice.plans import oracle_sql as Q

KEYED = [
    (J.stack_splits, Q.STACK_SPLITS, "sample_id"),
    (J.log_target, Q.LOG_TARGET, "sample_id"),
    (J.missing_embeddings, Q.MISSING_EMBEDDINGS, "sample_id"),
    (J.check_feature_coverage, Q.CHECK_FEATURE_COVERAGE, "listings"),
]


@pytest.mark.parametrize("job,sql,key", KEYED, ids=[c[0].__name__ for c in KEYED])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keyed_jobs_match_sql(spark, data_root, job, sql, key, scale):
    root = f"{data_root}/{scale}"
    assert_frames_match(job(spark, root), duck(sql, root), key)


ROWS = [
    (J.attach_embedding, Q.ATTACH_EMBEDDING),
    (J.sanitize_features, Q.SANITIZE_FEATURES),
    (J.feature_store_round_trip, Q.FEATURE_STORE_ROUND_TRIP),
]


@pytest.mark.parametrize("job,sql", ROWS, ids=[c[0].__name__ for c in ROWS])
def test_vector_jobs_match_sql(spark, data_root, job, sql):
    root = f"{data_root}/odd"
    assert_same_rows(job(spark, root), duck(sql, root))


def test_round_trip_is_bit_exact(spark, sf):
    got = J.feature_store_round_trip(spark, sf).toPandas()
    exp = duck(Q.FEATURE_STORE_ROUND_TRIP, sf)
    def key(df):
        def bits(v):
            if v is None or v is pd.NA:
                return None
            return tuple("NULL" if (x is None or x is pd.NA) else np.float32(x).tobytes() for x in v)
        return sorted(((int(r.sample_id), bits(r.embedding)) for r in df.itertuples()), key=repr)
    assert key(got) == key(exp)


def test_l2_normalize(spark, data_root):
    root = f"{data_root}/odd"
    got = J.l2_normalize(spark, root).toPandas()
    src = duck("SELECT sample_id, embedding FROM image_vectors", root)
    assert len(got) == len(src)
    for v in got["embedding"]:
        if v is None:
            continue
        v = np.asarray(v, dtype=float)
        if np.isnan(v).any():
            assert np.isnan(v).all()
        elif np.all(v == 0):
            continue
        else:
            assert abs(np.linalg.norm(v) - 1) < 1e-9


def _features(spark, root):
    return J.FE.numeric_features(J.all_listings(spark, root)).toPandas().set_index("sample_id")


def test_standardize_and_align(spark, sf):
    f = _features(spark, sf)
    z = J.standardize(spark, sf).toPandas().set_index("sample_id").loc[f.index]
    for c in NUMERIC_FEATURES:
        x = f[c].astype(float)
        m, s = x.mean(), x.std(ddof=0)
        exp = (x - m) / s if s > 0 else x * 0
        np.testing.assert_allclose(z[c].astype(float), exp, rtol=1e-9, atol=1e-9)
    t = J.standardize_on_train(spark, sf).toPandas().set_index("sample_id").loc[f.index]
    tr = f[f["split"] == "train"]
    for c in NUMERIC_FEATURES:
        x = f[c].astype(float).fillna(0)
        xt = tr[c].astype(float).fillna(0)
        s = xt.std(ddof=0) or 1.0
        np.testing.assert_allclose(t[c], (x - xt.mean()) / s, rtol=1e-9, atol=1e-9)
    a = J.align_numeric(spark, sf).toPandas().set_index("sample_id").loc[f.index]
    np.testing.assert_allclose(np.stack(a["num"].values),
                               f[NUMERIC_FEATURES].astype(float).fillna(0).values)
    ls = J.log_scale(spark, sf).toPandas().set_index("sample_id").loc[f.index]
    np.testing.assert_allclose(ls["log_weight"], np.log1p(f["weight_g"].astype(float).fillna(0)))


def test_reduce_pca_matches_numpy(spark, sf, tmp_path):
    got = J.reduce_pca(spark, sf, k=128, out_dir=str(tmp_path)).toPandas().set_index("sample_id")
    mat = J.image_matrix(spark, sf).toPandas().set_index("sample_id").loc[got.index]
    x = np.stack(mat["image_vec"].values)
    xc = x - x.mean(axis=0)
    w, v = np.linalg.eigh(np.cov(xc, rowvar=False))
    order = np.argsort(w)[::-1][:128]
    exp = xc @ v[:, order]
    g = np.stack(got["clip"].values)
    # Compare components with clear eigen-gaps, after aligning signs.
    gaps = np.abs(np.diff(w[np.argsort(w)[::-1]]))[:127]
    for j in range(20):
        if gaps[j] < 1e-6 or (j > 0 and gaps[j - 1] < 1e-6):
            continue
        s = np.sign(np.dot(g[:, j], exp[:, j])) or 1.0
        np.testing.assert_allclose(g[:, j] * s, exp[:, j], atol=1e-6)
    assert (tmp_path / "pca_model").exists()
