import io

import pandas as pd
import pytest

from shelfprice.plans import ingest as J
from shelfprice.operators import csv_ingest as CI

# Made-up upload files for the test: a BOM, quoted commas, quotes and line breaks,
# CRLF endings, NA markers, malformed numbers, short and long records, and a
# Latin-1 file that is not valid UTF-8.
TRAIN = ("﻿sample_id,catalog_content,image_link,price\r\n"
         '1,"Tea, green ""extra""\nline two",http://x/a.jpg,12.5\r\n'
         " 2 ,NA,,  3 \n"
         "3,plain,http://x/b.jpg,1e5\n"
         "4,short\n"
         "5,too,many,fields,here\n"
         "x7,#N/A,None,-1.#IND\n"
         "8.0,ok,<NA>,.5\n"
         "\n").encode("utf-8")
TEST = "sample_id,catalog_content,image_link\n9,Caf\xe9 cr\xe8me,http://x/c.png\n".encode("iso-8859-1")

EXPECTED = [
    ("u/train_1.csv", 1, 1, 'Tea, green "extra"\nline two', "http://x/a.jpg", 12.5),
    ("u/train_1.csv", 2, 2, None, None, 3.0),
    ("u/train_1.csv", 3, 3, "plain", "http://x/b.jpg", None),
    ("u/train_1.csv", 4, 4, "short", None, None),
    ("u/train_1.csv", 6, None, None, None, None),
    ("u/train_1.csv", 7, 8, "ok", None, 0.5),
    ("u/test_1.csv", 1, 9, "Caf\xe9 cr\xe8me", "http://x/c.png", None),
]


@pytest.fixture()
def uploads(spark):
    rows = [("u/train_1.csv", 0, len(TRAIN), bytearray(TRAIN)), ("u/test_1.csv", 0, len(TEST), bytearray(TEST))]
    return spark.createDataFrame(rows, "path string, modification_time long, length long, content binary")


def test_typed_records_of_made_up_files(uploads):
    got = CI.typed_records(CI.parse_files(uploads)).toPandas()
    assert list(got.columns) == ["path", "record", "sample_id", "catalog_content", "image_link", "price"]
    rows = sorted((tuple(None if pd.isna(v) else v for v in r) for r in got.itertuples(index=False)),
                  key=lambda r: (r[0], r[1]))
    assert rows == sorted(EXPECTED, key=lambda r: (r[0], r[1]))


def test_file_encodings_of_made_up_files(uploads):
    got = {r.path: (r.encoding, r.records, r.dropped, r.padded)
           for r in CI.file_encodings(CI.parse_files(uploads)).collect()}
    assert got == {"u/train_1.csv": ("utf-8", 7, 1, 1), "u/test_1.csv": ("iso-8859-1", 1, 0, 0)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ingest_matches_pandas(spark, data_root, sf):
    root = f"{data_root}/{sf}"
    files = pd.read_parquet(f"{root}/catalog_files.parquet")
    got = J.catalog_csv_ingest(spark, root).toPandas()
    enc = J.csv_file_encoding(spark, root).toPandas().set_index("path")
    total = 0
    for path, content in zip(files["path"], files["content"]):
        try:
            text = bytes(content).decode("utf-8")
        except UnicodeDecodeError:
            text = bytes(content).decode("iso-8859-1")
        exp = pd.read_csv(io.StringIO(text.lstrip("﻿")), dtype=str, keep_default_na=True,
                          skip_blank_lines=False)
        mine = got[got["path"] == path].sort_values("record")
        assert enc.loc[path, "records"] >= len(mine)
        if enc.loc[path, "dropped"] == 0:
            assert len(mine) == len(exp)
            ids = pd.to_numeric(exp["sample_id"].str.strip(), errors="coerce")
            assert mine["sample_id"].astype("float").fillna(-1).tolist() == ids.fillna(-1).tolist()
            assert mine["catalog_content"].fillna("<null>").tolist() == exp["catalog_content"].fillna("<null>").tolist()
        total += len(mine)
    assert total == len(got)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_csv_round_trip(spark, data_root, sf):
    import math
    import struct
    root = f"{data_root}/{sf}"
    got = J.write_table_round_trip(spark, root).toPandas()
    src = pd.read_parquet(f"{root}/catalog_train.parquet")

    def canon(r):
        sid, text, link, price, brand = r
        text = None if text is None or text == "" else text
        link = None if link is None or link == "" else link
        brand = None if brand is None or brand == "" else brand
        price = None if price is None or (isinstance(price, float) and math.isnan(price)) else struct.pack(">d", price)
        return (int(sid), text, link, price, brand)

    def rows(df):
        return sorted((canon(tuple(None if v is pd.NA else v for v in r)) for r in
                       df[["sample_id", "catalog_content", "image_link", "price", "brand"]]
                       .astype(object).where(df.notna(), None).itertuples(index=False)), key=repr)

    assert rows(got) == rows(src)
