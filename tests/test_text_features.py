import math

import pytest
import textref as R

from shelfprice.plans import feature_jobs as J

CASES = [
    ("Acme Tea 12 oz, 6 pack", 22, 6, 3, 6, 6, 340.194, None),
    ("Flour 2.5kg 3 PCS", 17, 4, 3, 3, 3, 2500.0, None),
    ("Oil 1.5 L", 9, 3, 2, None, 1, None, 1500.0),
    ("Juice 16 fl oz", 14, 4, 2, None, 1, None, 473.176),
    ("Pack of 3", 9, 3, 1, None, 1, None, None),
    ("Soap 4 Pack", 11, 3, 1, 4, 1, None, None),
    ("Pen 1 pc", 8, 3, 1, None, 1, None, None),
    ("Frame 8x10", 10, 2, 3, 8, 1, None, None),
    ("Rice 2 lb", 9, 3, 1, None, 1, None, 2000.0),
    ("Paint 5 gallon", 14, 3, 1, None, 1, 5.0, None),
    ("Value: 12.0 Unit: Ounce", 23, 4, 3, 0, 1, None, None),
    ("Milk 1,000 ml", 13, 3, 4, None, 1, None, 0.0),
    ("", 0, 0, 0, None, 1, None, None),
    (None, 0, 0, 0, None, 1, None, None),
    ("Tea ٣ pack x²", 13, 4, 2, 3, 3, None, None),  # made-up text: no-break space, Arabic digit
]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_text_cases(spark):
    from shelfprice.functions import text as T
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    rows = df.select(T.text_len("t"), T.num_words("t"), T.num_digits("t"), T.pack_quantity("t"),
                     T.pack_quantity_strict("t"), T.weight_grams("t"), T.volume_ml("t")).collect()
    for case, row in zip(CASES, rows):
        assert tuple(row[:5]) == case[1:6], case
        assert _close(row[5], case[6]) and _close(row[6], case[7]), case


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_features_match_python_rules(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    feats = J.numeric_features(spark, root).toPandas().set_index("sample_id")
    texts = J.stack_splits(spark, root).toPandas().set_index("sample_id")["catalog_content"]
    strict = J.pack_quantity_strict(spark, root).toPandas().set_index("sample_id")
    first = J.first_token(spark, root).toPandas().set_index("sample_id")["first_token"]
    assert len(feats) == len(texts)
    for sid, t in texts.items():
        t = None if t is None or (isinstance(t, float) and math.isnan(t)) else t
        f = feats.loc[sid]
        s = t or ""
        assert f["text_len"] == len(s)
        assert f["num_words"] == len(R.words(s))
        assert f["num_digits"] == R.n_digits(s)
        exp_ipq = R.ipq(t)
        got_ipq = None if f["ipq"] is None or (isinstance(f["ipq"], float) and math.isnan(f["ipq"])) else int(f["ipq"])
        assert got_ipq == exp_ipq, (sid, t[:200] if t else t)
        w = None if math.isnan(f["weight_g"]) else f["weight_g"]
        v = None if math.isnan(f["volume_ml"]) else f["volume_ml"]
        assert _close(w, R.weight(t)), (sid, t[:200] if t else t)
        assert _close(v, R.volume(t)), (sid, t[:200] if t else t)
        assert strict.loc[sid, "ipq_strict"] == R.ipq_strict(t)
        assert strict.loc[sid, "multipack"] == int(R.ipq_strict(t) > 1)
        ws = R.words(s)
        assert first.loc[sid] == (ws[0] if ws else "")
