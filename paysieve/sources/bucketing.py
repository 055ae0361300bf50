"""Read and write Parquet folders bucketed by key, so that joins on that key do not shuffle them.

Spark gets bucketing metadata only from the catalog. Each folder is therefore registered as an external table just
long enough to write it or plan a read. All persistent state lives in the folder itself.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve.runtime import files

# Stored tables consist mostly of random IDs, which the default codec barely compresses.
COMPRESSION = "zstd"

_BUCKET_MARKER = "_BUCKETED"


def write_bucketed(
    df: DataFrame, folder: str, keys: Sequence[str], num_buckets: int | None = None
) -> None:
    """Write ``df`` to a new bucketed folder, by default one bucket per shuffle partition. Keys must not be skewed."""
    spark = df.sparkSession
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = files.qualified(spark, f"{folder}/buckets={num_buckets}")
    with _temp_table_name(spark) as table_name:
        writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
        writer.saveAsTable(table_name, "parquet", path=path, compression=COMPRESSION)
    files.touch(spark, f"{path}/{_BUCKET_MARKER}")


def read_bucketed(
    spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Read a folder written by :func:`write_bucketed`, regardless of the current number of shuffle partitions."""
    [bucket_folder] = files.list_folders_containing(spark, folder, _BUCKET_MARKER)
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet CLUSTERED BY ({', '.join(keys)}) "
            f"INTO {bucket_folder.removeprefix('buckets=')} BUCKETS LOCATION {{path}}",
            path=files.qualified(spark, f"{folder}/{bucket_folder}"),
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"paysieve_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
