"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T



def read_landing(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int | None) -> DataFrame:
    """A file stream over Parquet files arriving in ``folder`` (declared schema, no inference)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(folder)


def write_epoch(df: DataFrame, folder: str, epoch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's output to a new folder ``folder/epoch=<id>/attempt=<unique>``.

    Nothing is overwritten or removed: a micro-batch replayed after a restart writes identical
    rows to a fresh attempt folder, and readers take one committed attempt per epoch.
    """
    attempt = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{folder.rstrip('/')}/epoch={epoch_id}/attempt={attempt}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def committed_attempts(spark: SparkSession, folder: str, below: int | None = None) -> list[str]:
    """One committed attempt folder per epoch (the earliest with a ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/epoch=*/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    chosen: dict[int, str] = {}
    for status in found:
        attempt_dir = status.getPath().getParent()
        epoch = int(attempt_dir.getParent().getName().split("=", 1)[1])
        if below is not None and epoch >= below:
            continue
        path = attempt_dir.toString()
        if epoch not in chosen or path < chosen[epoch]:
            chosen[epoch] = path
    return [chosen[e] for e in sorted(chosen)]


def read_epochs(spark: SparkSession, folder: str, schema: str, below: int | None = None) -> DataFrame:
    """All rows written by committed epochs (optionally only epochs below ``below``), with an
    ``epoch`` column; partition columns written by ``write_epoch`` are read back as well."""
    full = f"{schema}, epoch long, attempt string"
    paths = committed_attempts(spark, folder, below)
    if not paths:
        return spark.createDataFrame([], full).drop("attempt")
    return (spark.read.schema(full).option("basePath", folder.rstrip("/")).parquet(*paths)
            .drop("attempt"))


def run_to_completion(writer, available_now: bool = True):
    """Start a stream and, for ``available_now``, wait until it has drained its input."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def join_path(*parts: str) -> str:
    return os.path.join(*parts)
