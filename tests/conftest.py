import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shelfprice.session import DEFAULT_CONF, ensure_checkpoint_dir

TABLES = ["catalog_train", "catalog_test", "catalog_files", "image_store",
          "web_responses", "image_vectors"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("shelfprice-tests")
               .config("spark.sql.shuffle.partitions", "8"))
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    if not os.environ.get("SPARK_CHECKPOINT_PRESET"):
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="shelfprice-test-"))
    s = builder.getOrCreate()
    ensure_checkpoint_dir(s)
    s.sparkContext.setLogLevel("ERROR")
    yield s
