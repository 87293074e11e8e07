import pytest
from frame_checks import assert_frames_match, duck

from shelfprice.plans import oracle_sql as Q
from shelfprice.plans import profiling as J

CASES = [
    (J.null_profile, Q.NULL_PROFILE, ["table", "column"]),
    (J.price_summary, Q.PRICE_SUMMARY, ["count"]),
    (J.text_length_profile, Q.TEXT_LENGTH_PROFILE, ["table"]),
    (J.duplicate_rows, Q.DUPLICATE_ROWS, ["groups"]),
    (J.duplicate_keys, Q.DUPLICATE_KEYS, ["repeated_ids"]),
    (J.url_basename, Q.URL_BASENAME, ["image_link"]),
    (J.asset_coverage, Q.ASSET_COVERAGE, ["unique_filenames"]),
    (J.missing_assets, Q.MISSING_ASSETS, ["sample_id", "image_link"]),
    (J.shared_assets, Q.SHARED_ASSETS, ["image_file"]),
    (J.list_assets, Q.LIST_ASSETS, ["name"]),
    (J.distinct_links, Q.DISTINCT_LINKS, ["image_link"]),
    (J.catalog_key_validation, Q.CATALOG_KEY_VALIDATION, ["sample_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_matches_sql(spark, data_root, job, sql, key, scale):
    root = f"{data_root}/{scale}"
    assert_frames_match(job(spark, root), duck(sql, root), key)


def test_numeric_summary_small_case(spark):
    from shelfprice.operators.profile import numeric_summary
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]] + [(None,), (float("nan"),)],
                               "price double")
    r = numeric_summary(df, "price").first()
    assert r["count"] == 5 and r["median"] == 3.0
    assert r["std"] == pytest.approx(43.617657, abs=1e-6)
    assert r["skew"] == pytest.approx(2.232396, abs=1e-6)


def test_approx_distinct_links_within_two_percent(spark, sf):
    exact = duck("SELECT count(DISTINCT image_link) AS n FROM "
                 "(SELECT image_link FROM catalog_train UNION ALL SELECT image_link FROM catalog_test)",
                 sf)["n"][0]
    got = J.approx_distinct_links(spark, sf).first()["distinct_links"]
    assert abs(got - exact) <= 0.02 * exact


def test_quality_report_fields(spark, sf, tmp_path):
    rep = J.catalog_quality_report(spark, sf, out_dir=str(tmp_path / "rep")).first()
    cov = duck(Q.ASSET_COVERAGE, sf).iloc[0]
    assert rep["csv_rows_with_local_file"] == cov["rows_with_file"]
    assert rep["csv_rows_with_local_file"] + rep["csv_rows_missing_local_file"] == rep["rows"]
    assert rep["columns"] == ["sample_id", "catalog_content", "image_link", "price", "brand"]
    assert rep["duplicate_rows"] == duck(Q.DUPLICATE_ROWS, sf)["duplicate_rows"][0]
    assert (tmp_path / "rep" / "report").exists()
    assert (tmp_path / "rep" / "missing_images").exists()
