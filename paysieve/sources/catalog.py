"""Register datasets as catalog tables and views for analysts to query."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve.runtime import files
from paysieve.sources.tables import write_table


def publish_view(df: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Create or replace the temporary view ``name`` from ``df``, and return the view.

    If ``output`` is given, ``df`` is first written to that folder as a table of the same name, which the view reads.
    """
    source_df = write_table(df, output, name) if output else df
    source_df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


class CatalogSchema:
    """A catalog schema of external tables and views. It owns no files, so none of its operations delete data."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"a namespace consists of letters, digits and underscores, got {name!r}"
            )
        self.spark = spark
        self.name = name
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}`")

    def qualify(self, name: str) -> str:
        """Return the qualified SQL name of a table or view in this schema."""
        return f"`{self.name}`.`{name}`"

    def register_table(self, name: str, path: str, schema: StructType) -> None:
        """Register the Parquet data at ``path`` as the external table ``name``. Call again after rewriting the data."""
        table_name = self.qualify(name)
        location = files.qualified(self.spark, path)
        if self.spark.catalog.tableExists(table_name):
            self.spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION {{location}}", location=location
            )
            self.spark.catalog.refreshTable(table_name)
        else:
            self.spark.catalog.createTable(table_name, location, "parquet", schema)

    def follow_files(self, name: str, path: str, schema: StructType) -> None:
        """Create a view ``name`` over the Parquet files present in ``path`` at query time, cast to ``schema``.

        A session caches the file listing of a catalog table, whereas a view over the path relists it on every read.
        """
        select_list = ", ".join(
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
        )
        location = files.qualified(self.spark, path).replace("`", "``")
        self.create_view(name, f"SELECT {select_list} FROM parquet.`{location}`")

    def create_view(self, name: str, query: str) -> None:
        """Create or replace the view ``name``."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualify(name)} AS {query}")

    def read(self, name: str) -> DataFrame:
        """Read a table or view in this schema."""
        return self.spark.table(self.qualify(name))
