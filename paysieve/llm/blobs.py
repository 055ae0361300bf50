"""Binary file I/O performed directly by Spark tasks, on any shared file system that Arrow supports.

Tasks can fail or run twice, so the manifest is the source of truth for a directory's contents. The manifest is a
Parquet table that Spark commits once all tasks have succeeded.
"""

import hashlib
import re
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

_MANIFEST = "manifest.parquet"
_FILES_PER_TASK = 4


def write_blob(directory: str, suffix: str, content: bytes) -> str:
    """Write ``content`` to a content-addressed file and return its name. Readers never see a partial write."""
    file_system, path = _resolve_uri(directory)
    file_name = hashlib.sha256(content).hexdigest()[:32] + suffix
    temp_path = f"{path}/.{uuid4().hex}.draft"
    file_system.create_dir(path)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, f"{path}/{file_name}")
    return file_name


def open_blob(uri: str) -> pa.NativeFile:
    """Open a file for sequential or random reads."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def commit_manifest(manifest_df: DataFrame, directory: str) -> None:
    """Write a directory's manifest, with one row per file. Fails if a manifest already exists."""
    manifest_df.write.parquet(f"{directory}/{_MANIFEST}")


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory's manifest."""
    return spark.read.parquet(f"{directory}/{_MANIFEST}")


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with one row per file, since Spark would underestimate the work from its small size."""
    num_files = files_df.count()
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(
        max(1, min(num_files, parallelism), num_files // _FILES_PER_TASK)
    )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))
