"""Helpers for running Arrow and NumPy code in Spark's Python workers on size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import Context
from functools import cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

import paysieve
from paysieve.llm.arrays import split_by_size
from paysieve.llm.text import sanitize_text
from paysieve.runtime import files
from paysieve.runtime.workspace import scratch_folder

# Bounds worker memory: intermediate arrays use tens of bytes per byte of text.
MAX_SLICE_SIZE = 2 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_COMBINED_KEYS = 1 << 19

Batches = Iterator[pa.RecordBatch]
ComputeFn = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library importable on the workers."""

    def run_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused, and the next task may need this memory for NumPy instead.
        pa.default_memory_pool().release_unused()

    _prepare_workers(df.sparkSession)
    return df.mapInArrow(run_and_release_memory, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group with ``applyInArrow``. The caller must ensure that each group fits in memory."""
    _prepare_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by ``keys``. Either group may be empty."""
    _prepare_workers(left.sparkSession)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: func(left_group, right_group), schema
    )


def stream_groups(
    df: DataFrame, key: str, func: Callable[[int, Batches], Batches], schema: str
) -> DataFrame:
    """Like :func:`map_groups`, but for groups of any size: ``func`` receives the key and an iterator of batches."""

    def apply_with_key(
        key_values: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return func(key_values[0].as_py(), batches)

    _prepare_workers(df.sparkSession)
    return df.groupBy(key).applyInArrow(apply_with_key, schema)


def map_texts(df: DataFrame, column: str, compute: ComputeFn, schema: str) -> DataFrame:
    """Apply :func:`map_column` to whole texts, passing nulls as empty strings."""
    return map_column(df, column, sanitize_text(column), compute, schema)


def map_column(
    df: DataFrame, column: str, values: Column, compute: ComputeFn, schema: str
) -> DataFrame:
    """Replace ``column`` with the columns in ``schema``, produced by calling ``compute`` on arrays of ``values``."""
    added_schema = StructType.fromDDL(schema)
    retained_schema = df.drop(column, *added_schema.names).schema
    # Use positional aliases because ``mapInArrow`` does not support every column name.
    fields = [
        StructField(f"_{i}", field.dataType)
        for i, field in enumerate([*retained_schema, *added_schema])
    ]

    def append_columns(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "values"):
            yield pa.record_batch(
                [*batch.columns[:-1], *compute(batch["values"])],
                [field.name for field in fields],
            )

    retained_cols = (
        F.col("`{}`".format(name.replace("`", "``"))).alias(f"_{i}")
        for i, name in enumerate(retained_schema.names)
    )
    result_df = map_batches(
        df.select(*retained_cols, values.alias("values")),
        append_columns,
        StructType(fields),
    )
    return result_df.toDF(*retained_schema.names, *added_schema.names)


def slice_batches(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Yield slices with at most ``MAX_SLICE_SIZE`` bytes or elements in ``column``, not counting their first row."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        yield from (
            batch[row_slice]
            for row_slice in split_by_size(
                length_fn(batch[column]).to_numpy(), MAX_SLICE_SIZE
            )
        )


def combine_counts(batches: Batches) -> Batches:
    """Pre-aggregate ``count`` by the key in the first column. The buffer is bounded, so output keys may repeat."""

    def sum_by_key(key_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys, counts = pa.concat_batches(key_batches).columns
        encoded_keys = keys.dictionary_encode()
        sums = np.bincount(encoded_keys.indices, counts).astype(np.int64)
        return pa.record_batch([encoded_keys.dictionary, sums], key_batches[0].schema)

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > 2 * _MAX_COMBINED_KEYS:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0]) > _MAX_COMBINED_KEYS:
                yield buffer.pop()
    if buffer:
        yield sum_by_key(buffer)


def _prepare_workers(spark: SparkSession) -> None:
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(4 * MAX_SLICE_SIZE))
    _ship_library(spark.sparkContext)


@cache
def _ship_library(context: SparkContext) -> None:
    """Distribute this library as a zip archive so that workers can import it without having it installed."""
    spark = SparkSession.active()
    package_dir = Path(paysieve.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    # Create the directory outside any scratch scope, because executors that start later also fetch the archive.
    path = files.qualified(
        spark, f"{Context().run(scratch_folder, spark)}/paysieve-{uuid4().hex}.zip"
    )
    files.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
