"""The bronze layer: source records ingested into typed tables without cleaning."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.frames import union_entity_results, explode_records
from paysieve.plans.inputs import Inputs
from paysieve.runtime.session import configure
from paysieve.runtime.workspace import resolve_output_folder
from paysieve.schemas import APP_EVENTS, TRANSACTIONS, USERS, Entity
from paysieve.sources import csv_files
from paysieve.sources.tables import staged_split, write_table

EXPORT_REPORT = "export_report"

_log = logging.getLogger(__name__)


def load_entity(
    spark: SparkSession, entity: Entity, input_dir: str, output: str
) -> DataFrame:
    """Create or replace an entity's bronze table and rejected-lines table, and return the bronze table.

    A single write splits valid records from rejected lines. The bronze files therefore contain an always-null
    ``refusal`` column that is not part of the table's declared schema.
    """
    parsed = csv_files.parse_and_validate_lines(
        csv_files.read_csv_dataset(configure(spark), input_dir, entity), entity.schema
    )
    is_valid = F.col("reason").isNull()
    reject_details = F.when(
        ~is_valid,
        F.struct(*(name for name in parsed.columns if name not in entity.columns)),
    )
    records = parsed.select(*entity.columns, reject_details.alias("refusal"))
    with staged_split(
        records, output, accepted=F.isnull("refusal"), refused=F.lit(True)
    ) as (accepted, rejected):
        write_table(
            csv_files.rejected_lines(rejected.rows.select("refusal.*")),
            output,
            entity.rejected_lines,
        )
        return accepted.become(entity.bronze).drop("refusal")


def load_bronze_users(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the user CSV files into ``bronze_users``, and bad lines into ``rejected_users_lines``."""
    return load_entity(spark, USERS, data_dir, resolve_output_folder(spark, output))


def load_bronze_transactions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the payment CSV files into ``bronze_transactions``, and bad lines into ``rejected_transactions_lines``."""
    return load_entity(
        spark, TRANSACTIONS, data_dir, resolve_output_folder(spark, output)
    )


def load_bronze_app_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the event CSV files into ``bronze_app_events``, and bad lines into ``rejected_app_events_lines``."""
    return load_entity(
        spark, APP_EVENTS, data_dir, resolve_output_folder(spark, output)
    )


def export_csv_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export each bronze table as a folder of CSV files in the loader's format, and return the records as written.

    Any previous export is overwritten. All rows round-trip through the loader, except that empty strings become null
    and multiline records cannot be loaded. The ``export_report`` table counts these cases per table.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output)
    report_rows = []
    for name, counts in csv_files.write_csv_datasets(
        output, inputs.users, inputs.transactions, inputs.events
    ).items():
        if counts.multiline_records:
            _log.warning(
                "%d exported %s records span lines and cannot be loaded",
                counts.multiline_records,
                name,
            )
        report_rows.append(
            {"table_name": F.lit(name)}
            | {key: F.lit(n).cast("long") for key, n in counts._asdict().items()}
        )
    write_table(
        spark.range(1, numPartitions=1).select(explode_records(report_rows)),
        output,
        EXPORT_REPORT,
    )
    return union_entity_results(
        lambda entity: csv_files.read_raw_records(spark, output, entity)
    )
