"""Streaming reads of the catalog tables and exactly-once sinks.

A table is read as a file stream: new Parquet files landing in its folder are
picked up by later micro-batches.  Progress lives in the checkpoint folder, and
the file sink commits each batch once, so a stopped query resumes where it left
off without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of its Parquet files.

    A table stored as a folder is streamed as the folder; a table stored as one
    file is streamed from ``root`` filtered to that file name.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # files may land late with any time stamp; none is too old to be read
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_append(df: DataFrame, out: str, checkpoint: str) -> str:
    """Append a stream to the Parquet table ``out`` until the available input is
    processed (``availableNow``), with progress kept in ``checkpoint``."""
    q = (df.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
    q.awaitTermination()
    return out


def run_complete(df: DataFrame, out: str, checkpoint: str,
                 finish: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Run a streaming aggregate in complete mode until the available input is
    processed; each micro-batch replaces the Parquet table ``out`` with the current
    result (after ``finish``).  Aggregation state lives in ``checkpoint``."""
    def write(batch: DataFrame, _: int) -> None:
        (finish(batch) if finish else batch).write.mode("overwrite").parquet(out)

    q = (df.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return out
