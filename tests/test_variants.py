from frame_checks import assert_frames_match, duck

from shelfprice.plans.variants import KNOWN_VARIANT_PRICES_SQL, known_variant_prices


def test_variant_prices_match_sql(spark, sf):
    found = known_variant_prices(spark, sf)
    assert not found.isEmpty()
    assert_frames_match(found, duck(KNOWN_VARIANT_PRICES_SQL, sf), ["sample_id"])
