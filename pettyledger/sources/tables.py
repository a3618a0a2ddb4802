"""Reading stored tables with declared schemas, and guarded writes."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pettyledger.schemas import TABLES


COMMIT_FILE = "tables.json"  # names the tables of a stored book (see ``sources.book``)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    return _path_exists(spark, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, on any Hadoop-supported file system; it must not exist yet."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.setWriteChecksum(False)  # local file systems would put a checksum file beside it
    try:
        stream = fs.create(jpath, False)
        stream.write(bytearray(text.encode()))
        stream.close()
    finally:
        fs.setWriteChecksum(True)


def committed_tables(spark: SparkSession, base_dir: str) -> dict[str, dict]:
    """The tables of a stored book by name, with path and schema; none if the folder holds plain tables."""
    commit = os.path.join(base_dir, COMMIT_FILE)
    return json.loads(spark.read.text(commit, wholetext=True).first()[0]) if _path_exists(spark, commit) else {}


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return stored == declared


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` with its declared schema.

    Only the file footers are consulted to check that every declared column exists with the
    declared type; the data itself is read with the declared schema, so no inference happens
    and column pruning and filter push-down still reach the scan. In a stored book the table is read as
    it was committed; its ledger also has ``year``, by which files are pruned.
    """
    committed = committed_tables(spark, base_dir).get(name)
    if committed:  # sums of imported amounts may be wider than the declared columns
        return spark.read.schema(T.StructType.fromJson(committed["schema"])).parquet(os.path.join(base_dir, committed["path"]))
    schema = schema or TABLES[name]
    path = table_path(base_dir, name)
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _same_type(stored[field.name], field.dataType):
            problems.append(f"column {field.name} is {stored[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def table_exists(spark: SparkSession, base_dir: str, name: str) -> bool:
    return name in committed_tables(spark, base_dir) or _path_exists(spark, table_path(base_dir, name))


def write_new(df: DataFrame, path: str, *, partition_by: list[str] | None = None,
              fmt: str = "parquet", **options) -> str:
    """Write ``df`` to a location that must not exist yet, and return the path."""
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path

