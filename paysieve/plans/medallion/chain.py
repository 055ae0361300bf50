"""End-to-end pipeline from source CSV files to gold metrics, persisting each stage as tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.operators.frames import union_all
from paysieve.plans.medallion import gold
from paysieve.plans.medallion.bronze import load_entity
from paysieve.plans.medallion.silver import Layer, clean_layer
from paysieve.plans.quality.anomalies import count_anomalies
from paysieve.runtime import files
from paysieve.runtime.parallel import map_concurrently
from paysieve.runtime.session import configure
from paysieve.runtime.workspace import resolve_output_folder
from paysieve.schemas import ENTITIES, REJECTED_LINES_SCHEMA, Entity
from paysieve.sources.catalog import CatalogSchema
from paysieve.sources.csv_files import resolve_csv_path
from paysieve.sources.tables import read_table, table_path, write_table

ANOMALY_REPORT = "anomaly_report"


class StageRunner:
    """Builds the tables of one run, skipping those that an earlier attempt completed for the same input files.

    Each completed table gets a marker file named after the delivery id. Overwriting the table also removes its marker.
    """

    def __init__(self, namespace: CatalogSchema, input_dir: str, output: str) -> None:
        self.spark = namespace.spark
        self.namespace = namespace
        self.input_dir = input_dir
        self.output = output
        self.delivery_id = _compute_delivery_id(self.spark, input_dir)

    def load(self, entity: Entity) -> None:
        """Build an entity's bronze table and rejected-lines table."""
        write_fn = partial(load_entity, self.spark, entity, self.input_dir, self.output)
        self._build(
            write_fn,
            {
                entity.bronze: entity.schema,
                entity.rejected_lines: REJECTED_LINES_SCHEMA,
            },
        )

    def store(self, tables: Mapping[str, DataFrame]) -> None:
        """Build tables concurrently. They must not depend on each other."""

        def build_table(name: str) -> None:
            self._build(
                partial(write_table, tables[name], self.output, name),
                {name: tables[name].schema},
            )

        map_concurrently(self.spark, build_table, tables)

    def _build(
        self, write_fn: Callable[[], object], schemas: Mapping[str, StructType]
    ) -> None:
        markers = [
            f"{table_path(self.output, name)}/_BUILT_FROM_{self.delivery_id}"
            for name in schemas
        ]
        if not all(files.exists(self.spark, marker) for marker in markers):
            write_fn()
            for marker in markers:
                files.touch(self.spark, marker)
        for name, schema in schemas.items():
            self.namespace.register_table(name, table_path(self.output, name), schema)


def medallion_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    namespace: str = "payments_delivery",
) -> DataFrame:
    """Build bronze, the anomaly report, silver and gold from the input CSV files, and return the summary metrics.

    All tables are stored under ``output`` and registered in ``namespace``. Rerunning after an interruption builds
    only the incomplete tables. If the input files have changed in the meantime, everything is rebuilt.
    """
    output = resolve_output_folder(configure(spark), output)
    runner = StageRunner(CatalogSchema(spark, namespace), data_dir, output)
    map_concurrently(spark, runner.load, ENTITIES)

    bronze = Layer(*(read_table(spark, output, entity.bronze) for entity in ENTITIES))
    silver_tables = {
        entity.silver: df for entity, df in zip(ENTITIES, clean_layer(bronze))
    }
    runner.store({ANOMALY_REPORT: count_anomalies(*bronze), **silver_tables})

    silver = Layer(*(read_table(spark, output, entity.silver) for entity in ENTITIES))
    runner.store(gold.build_gold_tables(silver.transactions, silver.app_events))
    return collect_run_metrics(spark, output)


def collect_run_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Return a completed run's row counts, anomaly counts and metrics as rows of ``layer``, ``item`` and ``value``."""
    row_counts = [
        gold.figures(read_table(spark, output, table), layer, entity.name, F.count("*"))
        for entity in ENTITIES
        for layer, table in (
            ("bronze", entity.bronze),
            ("rejected", entity.rejected_lines),
            ("silver", entity.silver),
        )
    ]
    anomaly_label = F.concat_ws(":", "table_name", "anomaly_type")
    anomaly_counts = gold.figures(
        read_table(spark, output, ANOMALY_REPORT),
        "anomaly",
        anomaly_label,
        F.col("bad_rows"),
    )
    return union_all(
        [*row_counts, anomaly_counts, gold.read_gold_metrics(spark, output)]
    ).orderBy("layer", "item")


def _compute_delivery_id(spark: SparkSession, input_dir: str) -> str:
    """Hash the paths, sizes and modification times of the input files without reading their contents."""
    paths = [resolve_csv_path(spark, input_dir, entity) for entity in ENTITIES]
    file_listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return (
        file_listing.agg(
            F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        or "0"
    )
