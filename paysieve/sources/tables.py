"""Read and write Parquet tables by name. Table ``name`` is the file or directory ``name.parquet`` in a folder."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from paysieve.functions.rules import first_matching_label
from paysieve.runtime import files
from paysieve.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str, **partition: object) -> str:
    """Return the path of table ``name`` in ``folder``, or of the given ``partition``."""
    return "/".join(
        [
            f"{folder}/{name}.parquet",
            *(f"{column}={value}" for column, value in partition.items()),
        ]
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, falling back to the schema stored in its files."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(folder, name))


def write_table(
    rows: DataFrame, folder: str, name: str, **partition: object
) -> DataFrame:
    """Create or overwrite a table, or only the given ``partition``, and read the written rows back."""
    path = table_path(folder, name, **partition)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_routed_tables(
    rows: DataFrame, folder: str, **tables: Column
) -> list[DataFrame]:
    """Route each row to the first of ``tables`` whose condition matches, and return the written tables.

    They are created or overwritten together, as ``table=<name>`` under ``folder``, in one pass and without caching.
    """
    routed_df = rows.withColumn("table", first_matching_label(tables))
    routed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("table").parquet(folder)
    paths = [f"{folder}/table={name}" for name in tables]
    for path in paths:
        if not files.exists(rows.sparkSession, path):
            rows.limit(0).write.parquet(path)
    return [rows.sparkSession.read.schema(rows.schema).parquet(path) for path in paths]


class StagedTable:
    """Staged data that can be promoted to a table without being rewritten."""

    def __init__(self, rows: DataFrame, path: str, folder: str) -> None:
        self.rows = rows
        self._path, self._folder = path, folder

    def become(self, name: str, **partition: object) -> DataFrame:
        """Promote the staged data to a table or partition. Like :func:`write_table`, but moves the existing files."""
        spark = self.rows.sparkSession
        target_path = table_path(self._folder, name, **partition)
        if files.exists(spark, target_path):
            write_table(self.rows.limit(0), self._folder, name, **partition)
        else:
            files.make_folder(spark, target_path)
        files.move_files(spark, f"{self._path}/*.parquet", target_path)
        return spark.read.schema(self.rows.schema).parquet(target_path)


@contextmanager
def staged_split(
    rows: DataFrame, folder: str, **parts: Column
) -> Iterator[list[StagedTable]]:
    """Run :func:`write_routed_tables` in a temporary staging folder and yield the parts for promotion to ``folder``."""
    spark = rows.sparkSession
    staging_dir = f"{folder}/staging-{uuid4().hex}"
    files.make_temp_folder(spark, staging_dir)
    try:
        staged_dfs = write_routed_tables(rows, f"{staging_dir}/parts", **parts)
        yield [
            StagedTable(df, f"{staging_dir}/parts/table={name}", folder)
            for name, df in zip(parts, staged_dfs)
        ]
    finally:
        files.remove_temp_folder(spark, staging_dir)
