"""Image jobs: pick the id-named stored images, decode, preprocess and embed them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfprice.operators import images as IO
from shelfprice.plans.profiling import ID_NAMED_FOLDER
from shelfprice.session import run_dir
from shelfprice.sources.sinks import write_parquet
from shelfprice.sources.tables import read_table

STORE = "image_store"


def _files(spark: SparkSession, root: str, folder: str = ID_NAMED_FOLDER) -> DataFrame:
    return IO.image_files(read_table(spark, root, STORE), folder)


def scan_images(spark: SparkSession, root: str, folder: str = ID_NAMED_FOLDER) -> DataFrame:
    """Stored image files named by listing id that the embedding step accepts."""
    return IO.scan_images(read_table(spark, root, STORE), folder)


def decode_images(spark: SparkSession, root: str) -> DataFrame:
    """Each id-named image decoded to RGB: size, channel means, and whether it was readable."""
    return IO.decode_images(_files(spark, root))


def preprocess_images(spark: SparkSession, root: str) -> DataFrame:
    """Each id-named image resized to 224 x 224 and channel-normalised for the model,
    reported by shape and per-channel mean and deviation (``IO.preprocess_images``
    gives the tensors themselves)."""
    return IO.preprocess_summary(_files(spark, root))


def embed_images(spark: SparkSession, root: str, model: Callable[[np.ndarray], np.ndarray] | str,
                 dim: int, batch_size: int = 64) -> DataFrame:
    """Unit vectors of every id-named image from ``model`` (a batch callable or an ONNX file)."""
    fn = IO.onnx_model(model) if isinstance(model, str) else model
    return IO.embed_images(_files(spark, root), fn, dim, batch_size)


def image_embedding_job(spark: SparkSession, root: str, model: Callable[[np.ndarray], np.ndarray] | str,
                        dim: int, out_dir: str | None = None) -> DataFrame:
    """One unit vector per listing id from its stored image, written as a keyed table."""
    vectors = IO.one_per_id(embed_images(spark, root, model, dim))
    path = write_parquet(vectors, f"{out_dir or run_dir(spark, 'image_embedding_job')}/image_vectors")
    return spark.read.parquet(path)
