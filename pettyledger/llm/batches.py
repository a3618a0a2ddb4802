"""Run a function over Arrow batches and attach its results as columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROWS_IN_SMALL_BATCH = 1_000
BYTES_AT_ONCE = 2_000_000  # of text that a task works on at a time, or one longer text


def with_arrow_columns(df: DataFrame, column: str, outputs: str,
                       compute: Callable[[pa.Array], list[pa.Array]], keep_input: bool = True,
                       at_once: int = BYTES_AT_ONCE) -> DataFrame:
    """``df`` with the columns ``outputs`` (a DDL list) that ``compute`` derives from ``column``.

    ``compute`` gets some rows of the column (text or binary), about ``at_once`` bytes of it, as an Arrow array
    and returns one array per output. An existing column that has an output's name, in any case, is replaced. ``keep_input=False`` leaves the
    input column out of the result, which saves copying long texts back to the JVM.
    """
    added = StructType.fromDDL(outputs)
    taken = {name.lower() for name in added.names}
    if not keep_input:
        taken.add(column.lower())
    kept = [field for field in df.schema.fields if field.name.lower() not in taken]
    names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_size(batch, source, at_once):
                results = compute(rows.column(source))
                yield pa.RecordBatch.from_arrays([rows.column(n) for n in names] + results, names + added.names)

    source = next(name for name in df.columns if name.lower() == column.lower())
    return df.mapInArrow(run, StructType([*kept, *added.fields]))


def slices_by_size(batch: pa.RecordBatch, column: str, at_once: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``at_once`` bytes in a column; every row counts 64 bytes more."""
    start = total = 0
    for i, length in enumerate(pc.binary_length(batch.column(column)).fill_null(0).to_pylist()):
        total += length + 64
        if total >= at_once:
            yield batch.slice(start, i + 1 - start)
            start, total = i + 1, 0
    if start < len(batch):
        yield batch.slice(start)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """While it lasts, jobs pass few rows at a time to Python, so that neither side holds many long texts."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= ROWS_IN_SMALL_BATCH:
        spark.conf.set(name, ROWS_IN_SMALL_BATCH)
    try:
        yield
    finally:
        spark.conf.set(name, before)
