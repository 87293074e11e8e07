"""Stored images to unit vectors: scan, decode, preprocess and embed in Arrow batches.

Selecting the id-named files is plain Spark SQL on the store listing.  Decoding,
resizing and the model run per image inside ``mapInPandas`` batches, so images
are spread over all tasks and the model is loaded once per Python worker; the
per-id choice of one file is a keyed aggregate.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DoubleType, FloatType, IntegerType,
                               LongType, StringType, StructField, StructType)

from shelfprice.functions import images as IM

IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png")


def image_files(store: DataFrame, folder: str, content: bool = True) -> DataFrame:
    """``path, sample_id, extension, length`` (and ``content``) of the files directly in
    ``folder`` ending in an image extension (any case) whose stem is a decimal integer.

    Without ``content`` the scan reads only the listing columns of the store.
    """
    prefix = folder.rstrip("/") + "/"
    name = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    has_dot = F.locate(".", name) > 0
    dot = F.length(name) - F.locate(".", F.reverse(name)) + 1
    ext = F.when(has_dot, F.substring(name, dot, 1 << 30))
    stem = F.when(has_dot, F.substring(name, 1, dot - 1))
    keep = ["content"] if content else []
    picked = (store.where(F.col("path").startswith(prefix))
              .select("path", "length", *keep, name.alias("_name"), ext.alias("extension"),
                      stem.alias("_stem"))
              .where(~F.col("_name").contains("/") & F.lower("extension").isin(*IMAGE_EXTENSIONS)
                     & F.col("_stem").rlike(r"^[0-9]+$")))
    return (picked.select("path", F.col("_stem").try_cast("long").alias("sample_id"), "extension",
                          F.col("length").cast("long").alias("length"), *keep)
            .where(F.col("sample_id").isNotNull()))


def scan_images(store: DataFrame, folder: str) -> DataFrame:
    """Id-named image files the embedding step accepts: ``path, sample_id, extension, length``."""
    return image_files(store, folder, content=False)


def _spread(files: DataFrame) -> DataFrame:
    """``files`` in enough partitions to keep every core busy.

    Small images fill few partitions by their bytes, but each takes as long to work on as a
    large one.  A store that already has several partitions for each core stays as it is.
    """
    wanted = 4 * files.sparkSession.sparkContext.defaultParallelism
    return files if files.rdd.getNumPartitions() >= wanted else files.repartition(wanted)


DECODED_SCHEMA = StructType([
    StructField("path", StringType()), StructField("sample_id", LongType()),
    StructField("decodable", BooleanType()), StructField("width", IntegerType()),
    StructField("height", IntegerType()), StructField("mean_r", DoubleType()),
    StructField("mean_g", DoubleType()), StructField("mean_b", DoubleType()),
])


def _decode_batches(batches):
    import pandas as pd
    for pdf in batches:
        out = []
        for path, sid, content in zip(pdf["path"], pdf["sample_id"], pdf["content"]):
            img = IM.decode_rgb(content)
            ok = img is not None
            img = img if ok else IM.black_image()
            m = img.reshape(-1, 3).astype(np.float64).mean(axis=0)
            out.append((path, sid, ok, int(img.shape[1]), int(img.shape[0]), *map(float, m)))
        yield pd.DataFrame(out, columns=DECODED_SCHEMA.fieldNames())


def decode_images(files: DataFrame) -> DataFrame:
    """Decode ``path, sample_id, content`` rows to RGB; report size and channel means.

    Unreadable content becomes a black 224 x 224 image with ``decodable`` false.
    """
    return _spread(files.select("path", "sample_id", "content")).mapInPandas(_decode_batches, DECODED_SCHEMA)


PIXELS_SCHEMA = StructType([
    StructField("path", StringType()), StructField("sample_id", LongType()),
    StructField("decodable", BooleanType()), StructField("pixels", BinaryType()),
])

# Rows per Arrow batch leaving a Python step that emits 224 x 224 tensors (~600 kB each).
TENSOR_CHUNK = 32


def _tensors(pdf, room):
    """Decoded, resized and normalised ``3 x 224 x 224`` float32 tensors of a batch, written to ``room`` in turn."""
    for path, sid, content, out in zip(pdf["path"], pdf["sample_id"], pdf["content"], room):
        img = IM.decode_rgb(content)
        ok = img is not None
        yield path, sid, ok, IM.model_input(img if ok else IM.black_image(1), out)


def _room(images: int) -> np.ndarray:
    return np.empty((images, 3, IM.SIZE, IM.SIZE), dtype=np.float32)


def _chunks(pdf, size):
    for start in range(0, len(pdf), size):
        yield pdf.iloc[start:start + size]


def preprocess_images(files: DataFrame) -> DataFrame:
    """``path, sample_id, decodable, pixels``: 224 x 224 RGB, channel-normalised, as
    float32 ``3 x 224 x 224`` bytes (channel-major), ready for the model.

    Each image costs about 600 kB here, so output batches are kept small; the
    embedding step does not go through this table but fuses the same work.
    """
    def run(batches):
        import pandas as pd
        room = _room(TENSOR_CHUNK)
        for pdf in batches:
            for part in _chunks(pdf, TENSOR_CHUNK):
                rows = [(p, s, ok, t.tobytes()) for p, s, ok, t in _tensors(part, room)]
                yield pd.DataFrame(rows, columns=PIXELS_SCHEMA.fieldNames())

    return _spread(files.select("path", "sample_id", "content")).mapInPandas(run, PIXELS_SCHEMA)


SUMMARY_SCHEMA = StructType([
    StructField("path", StringType()), StructField("sample_id", LongType()),
    StructField("decodable", BooleanType()), StructField("channels", IntegerType()),
    StructField("height", IntegerType()), StructField("width", IntegerType()),
    StructField("mean", ArrayType(DoubleType())), StructField("std", ArrayType(DoubleType())),
])


def preprocess_summary(files: DataFrame) -> DataFrame:
    """Shape and per-channel mean and deviation of each image's model input."""
    def run(batches):
        import itertools

        import pandas as pd
        room = itertools.repeat(_room(1)[0])
        for pdf in batches:
            rows = []
            for p, s, ok, t in _tensors(pdf, room):
                flat = t.reshape(3, -1).astype(np.float64)
                mean = flat.mean(axis=1)
                flat -= mean[:, None]
                rows.append((p, s, ok, *t.shape, mean.tolist(), [float(np.sqrt(c @ c / len(c))) for c in flat]))
            yield pd.DataFrame(rows, columns=SUMMARY_SCHEMA.fieldNames())

    return _spread(files.select("path", "sample_id", "content")).mapInPandas(run, SUMMARY_SCHEMA)


def onnx_model(path: str, input_name: str | None = None) -> Callable[[np.ndarray], np.ndarray]:
    """A batch model backed by an ONNX file, loaded once per Python worker."""
    cache: dict = {}

    def run(batch: np.ndarray) -> np.ndarray:
        if "s" not in cache:
            import onnxruntime as ort
            cache["s"] = ort.InferenceSession(path, providers=["CPUExecutionProvider"])
        s = cache["s"]
        name = input_name or s.get_inputs()[0].name
        return np.asarray(s.run(None, {name: batch})[0])

    return run


def embed_images(files: DataFrame, model: Callable[[np.ndarray], np.ndarray], dim: int,
                 batch_size: int = 64) -> DataFrame:
    """``path, sample_id, embedding``: the model's output for each image file, scaled to
    unit length.  Decoding, preprocessing and inference are fused per batch of
    ``batch_size`` images, so the large input tensors never leave the worker."""
    schema = StructType([StructField("path", StringType()), StructField("sample_id", LongType()),
                         StructField("embedding", ArrayType(FloatType()))])

    def run(batches):
        import pandas as pd
        room = _room(batch_size)
        for pdf in batches:
            for part in _chunks(pdf, batch_size):
                x = room[:sum(1 for _ in _tensors(part, room))]
                y = np.asarray(model(x), dtype=np.float64).reshape(len(part), dim)
                norm = np.linalg.norm(y, axis=1, keepdims=True)
                y = np.where(norm > 0, y / np.where(norm > 0, norm, 1), y).astype(np.float32)
                yield pd.DataFrame({"path": part["path"], "sample_id": part["sample_id"], "embedding": list(y)})

    return _spread(files.select("path", "sample_id", "content")).mapInPandas(run, schema)


def one_per_id(embedded: DataFrame, key: str = "sample_id") -> DataFrame:
    """One vector per id: that of the id's smallest path (a keyed aggregate, no sort)."""
    best = embedded.groupBy(key).agg(F.min_by(F.col("embedding"), F.col("path")).alias("embedding"))
    return best.select(key, "embedding")
