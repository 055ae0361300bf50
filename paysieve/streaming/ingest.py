"""Streaming ingestion of app events: CSV to bronze, deduplication, and bronze to silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.cleaning import silver_event_rows
from paysieve.operators.frames import cached
from paysieve.plans.inputs import Inputs
from paysieve.runtime.session import configure
from paysieve.runtime.workspace import resolve_output_folder
from paysieve.schemas import (
    APP_EVENTS,
    EVENT_FEED_SCHEMA,
    REJECTED_LINES_SCHEMA,
    STRING,
    Entity,
)
from paysieve.sources import csv_files
from paysieve.sources.maintained import open_bronze_append_table
from paysieve.sources.stored import AppendTable, MergeOnReadTable
from paysieve.sources.tables import read_table, table_path
from paysieve.streaming.runner import (
    MAX_BATCH_BYTES,
    read_stream,
    run_micro_batches,
    run_query,
    run_aggregation_updates,
)


class CsvIngest:
    """Ingests whole CSV files, appending valid records to bronze and rejected lines to a separate table."""

    def __init__(self, spark: SparkSession, output: str, entity: Entity) -> None:
        self.entity = entity
        self.bronze = open_bronze_append_table(spark, output, entity, file_name=STRING)
        self.rejected = AppendTable(
            spark, f"{output}/{entity.rejected_lines}", REJECTED_LINES_SCHEMA
        )

    def merge(self, label: str, text_df: DataFrame) -> None:
        with cached(
            csv_files.parse_and_validate_lines(
                csv_files.CsvDataset.from_text(text_df), self.entity.schema
            )
        ) as parsed_df:
            self.rejected.append(label, csv_files.rejected_lines(parsed_df))
            self.bronze.append(label, csv_files.get_valid_records(parsed_df))


def deduplicate_events(deliveries: DataFrame) -> DataFrame:
    """Return the earliest delivery of each event. Partial aggregation reduces hot keys before the shuffle."""
    other_cols = (
        name
        for name in deliveries.columns
        if name not in ("arrived_ts", "delivery_id", "event_id")
    )
    earliest_delivery = F.min(F.struct("arrived_ts", "delivery_id", *other_cols)).alias(
        "first"
    )
    keyed_df = deliveries.filter(F.col("event_id").isNotNull())
    return (
        keyed_df.groupBy("event_id")
        .agg(earliest_delivery)
        .select("event_id", "first.*")
    )


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Load each event CSV file that lands in the ``app_events`` folder into bronze exactly once.

    Applies the same validation rules as the batch load. Each record includes its source file name.
    """
    output = resolve_output_folder(configure(spark), output)
    ingest = CsvIngest(spark, output, APP_EVENTS)
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    text_df = csv_files.read_text(spark, reader, f"{data_dir}/{APP_EVENTS.name}")
    run_micro_batches(text_df, ingest.merge, output, "csv_ingest", interval)
    return ingest.bronze.read()


def stream_dedup_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the event feed, keeping each event's earliest delivery no matter how late duplicates arrive.

    Files may land out of order: a delivery with an earlier arrival time replaces the stored one.
    """
    output = resolve_output_folder(spark, output)
    events = MergeOnReadTable(
        spark, f"{output}/unique_events", EVENT_FEED_SCHEMA, [APP_EVENTS.key]
    )
    deduplicated_df = deduplicate_events(read_stream(spark, data_dir, "event_feed"))
    run_aggregation_updates(
        deduplicated_df, events.merge, output, "unique_events", interval
    )
    return events.read()


def stream_silver_app_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean new bronze events with the same rules as the batch job and append them to ``silver_app_events``."""
    output = resolve_output_folder(spark, output)
    silver_df = silver_event_rows(
        read_stream(spark, data_dir, APP_EVENTS.bronze),
        Inputs(spark, data_dir).clean_users,
    )
    writer = silver_df.writeStream.format("parquet").option(
        "path", table_path(output, APP_EVENTS.silver)
    )
    run_query(writer, output, APP_EVENTS.silver, interval)
    return read_table(spark, output, APP_EVENTS.silver)
