import re
import struct
import zlib

import numpy as np
import pandas as pd
import pytest

from shelfprice.functions import images as IM
from shelfprice.operators import images as IO
from shelfprice.plans import image_jobs as J

FOLDER = "file:/mnt/catalog/images/train_mapped/"


def _png(width, height, color, depth, rows, palette=None, filters=None):
    """Encode raw scanlines as a PNG (made-up images for the decoder test)."""
    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)
    raw = b"".join(bytes([(filters or [0] * height)[i]]) + r for i, r in enumerate(rows))
    out = IM.PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, depth, color, 0, 0, 0))
    if palette is not None:
        out += chunk(b"PLTE", bytes(palette))
    return out + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_png_decoder_colour_types():
    rgb = np.arange(2 * 3 * 3, dtype=np.uint8).reshape(2, 3, 3) * 10
    assert np.array_equal(IM.decode_rgb(_png(3, 2, 2, 8, [r.tobytes() for r in rgb])), rgb)
    # 'Sub' filter on the second row: each byte stores the difference to the byte 3 to its left
    sub = rgb[1].reshape(-1).astype(int)
    diff = bytes(((sub - np.concatenate([[0, 0, 0], sub[:-3]])) & 255).astype(np.uint8))
    assert np.array_equal(IM.decode_rgb(_png(3, 2, 2, 8, [rgb[0].tobytes(), diff], filters=[0, 1])), rgb)
    pal = [255, 0, 0, 0, 255, 0]
    got = IM.decode_rgb(_png(2, 1, 3, 8, [bytes([1, 0])], palette=pal))
    assert got.tolist() == [[[0, 255, 0], [255, 0, 0]]]
    gray4 = IM.decode_rgb(_png(2, 1, 0, 4, [bytes([0xF0])]))
    assert gray4.tolist() == [[[255, 255, 255], [0, 0, 0]]]
    rgba = IM.decode_rgb(_png(1, 1, 6, 8, [bytes([1, 2, 3, 4])]))
    assert rgba.tolist() == [[[1, 2, 3]]]
    good = _png(3, 2, 2, 8, [r.tobytes() for r in rgb])
    for bad in [b"", good[:-20], b"<html>not an image</html>", b"\xff\xd8\xff\xe0 cut"]:
        assert IM.decode_rgb(bad) is None


def _scan_expected(root):
    store = pd.read_parquet(f"{root}/image_store.parquet", columns=["path", "length"])
    rows = []
    for p, n in zip(store.path, store.length):
        if not p.startswith(FOLDER) or "/" in p[len(FOLDER):]:
            continue
        name = p[len(FOLDER):]
        if "." not in name or not name.lower().endswith((".jpg", ".jpeg", ".png")):
            continue
        stem, ext = name[: name.rfind(".")], name[name.rfind("."):]
        if re.fullmatch(r"[0-9]+", stem):
            rows.append((p, int(stem), ext, int(n)))
    return sorted(rows)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_scan_and_decode(spark, data_root, sf):
    root = f"{data_root}/{sf}"
    got = J.scan_images(spark, root).toPandas()
    assert sorted(zip(got.path, got.sample_id, got.extension, got.length)) == _scan_expected(root)
    dec = J.decode_images(spark, root).toPandas()
    assert sorted(dec.path) == sorted(got.path)
    store = pd.read_parquet(f"{root}/image_store.parquet").set_index("path")
    for r in dec.itertuples():
        content = bytes(store.loc[r.path, "content"])
        if r.decodable:
            w, h = struct.unpack(">II", content[16:24])
            assert (r.width, r.height) == (w, h)
            assert 0 <= min(r.mean_r, r.mean_g, r.mean_b) and max(r.mean_r, r.mean_g, r.mean_b) <= 255
        else:
            assert (r.width, r.height, r.mean_r, r.mean_g, r.mean_b) == (224, 224, 0, 0, 0)
            assert not content.startswith(IM.PNG_SIGNATURE) or len(content) < 60 or b"IEND" not in content


def test_embed_unit_vectors(spark, data_root):
    root = f"{data_root}/sf0.01"

    def model(x):
        return x.reshape(len(x), 3, 8, 28, 8, 28).mean(axis=(3, 5)).reshape(len(x), 192)

    emb = J.image_embedding_job(spark, root, model, 192).toPandas()
    scan = J.scan_images(spark, root).toPandas()
    assert sorted(emb.sample_id) == sorted(set(scan.sample_id))
    norms = np.array([np.linalg.norm(np.asarray(v, dtype=float)) for v in emb.embedding])
    assert np.all((np.abs(norms - 1) < 1e-5) | (norms == 0))


def test_resized_pixels_lie_between_their_neighbours():
    rng = np.random.default_rng(3)
    for h, w in ((1, 1), (5, 3), (64, 20), (65, 70), (500, 30)):
        img = rng.integers(0, 256, (h, w, 3), dtype=np.uint8)
        y, x = (np.clip((np.arange(224) + 0.5) * n / 224 - 0.5, 0, n - 1) for n in (h, w))
        down, across = (np.maximum(1 - np.abs(at[:, None] - np.arange(n)), 0) for at, n in ((y, h), (x, w)))
        want = np.einsum("ih,hwc,jw->ijc", down, img, across, optimize=True)
        assert np.allclose(IM.resize_bilinear(img), want, atol=0.02)
        got = IM.model_input(img, np.empty((3, 224, 224), np.float32))
        assert np.allclose(got, ((want / 255 - IM.CLIP_MEAN) / IM.CLIP_STD).transpose(2, 0, 1), atol=1e-3)


def test_few_small_files_are_spread_over_all_cores(spark):
    # a made-up store of one partition
    files = spark.createDataFrame([(f"{i}.png", i, b"") for i in range(64)], "path string, sample_id long, content binary").coalesce(1)
    found = IO.preprocess_summary(files)
    assert found.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert found.count() == 64
