"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from paysieve.runtime import files
from paysieve.runtime.session import is_local
from paysieve.sources.bucketing import read_bucketed, write_bucketed

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")
_folder_by_frame: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = f"{_get_shared_root(spark).rstrip('/')}/paysieve-{uuid4().hex}"
    files.make_temp_folder(spark, folder)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this context on exit, so long-running applications do not leak them."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            files.remove_temp_folder(spark, folder)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the folder for a job's tables: ``output``, or a scratch folder if the caller only needs the result."""
    return output or scratch_folder(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back. This truncates lineage and gives the planner its real size."""
    folder = scratch_folder(df.sparkSession)
    df.write.parquet(f"{folder}/rows")
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    _folder_by_frame[materialized_df] = folder
    return materialized_df


def materialize_bucketed(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Like :func:`materialize`, but bucket ``df`` by ``keys`` so that repeated joins on them do not shuffle it."""
    folder = scratch_folder(df.sparkSession)
    write_bucketed(df, folder, keys, num_buckets)
    materialized_df = read_bucketed(df.sparkSession, folder, df.schema, keys)
    _folder_by_frame[materialized_df] = folder
    return materialized_df


def discard_materialized(df: DataFrame) -> None:
    """Delete the files of a :func:`materialize` result, which must not be read again. No-op for other DataFrames."""
    if folder := _folder_by_frame.pop(df, None):
        files.remove_temp_folder(df.sparkSession, folder)


def materialize_with_metric(
    df: DataFrame, metric: Column
) -> tuple[DataFrame, int | float]:
    """Like :func:`materialize`, but also return the aggregate ``metric`` observed during the write, or 0 if null."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"] or 0


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paysieve-"))
    return spark.sparkContext.getCheckpointDir()
