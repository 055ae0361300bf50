"""Helpers for reading tables as streams and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from paysieve.runtime.session import configure
from paysieve.runtime.workspace import scratch_folder, scratch_scope
from paysieve.schemas import TABLE_SCHEMAS
from paysieve.sources.tables import table_path

# Process a backlog in micro-batches of about this size, so only one batch is reprocessed after a failure.
MAX_BATCH_BYTES = 256 * 2**30

BatchHandler = Callable[[str, DataFrame], None]


def read_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a file stream with its declared schema. Pending files are processed in no guaranteed order."""
    reader = (
        configure(spark)
        .readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    )
    # A glob pattern can match a single file; a plain path would have to be a directory.
    return reader.parquet(table_path(folder, f"{{{name}}}"))


def run_query(
    writer: DataStreamWriter, output: str, name: str, interval: str | None
) -> None:
    """Run a query from its checkpoint under ``output`` until it catches up, or indefinitely if ``interval`` is set."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{output}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_micro_batches(
    stream: DataFrame,
    handler: BatchHandler,
    output: str,
    name: str,
    interval: str | None,
) -> None:
    """Call ``handler(label, batch_df)`` for each micro-batch. A failed batch is replayed with the same label."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(str(batch_id), batch_df)

    run_query(stream.writeStream.foreachBatch(process_batch), output, name, interval)


def run_aggregation_updates(
    aggregated_df: DataFrame,
    handler: BatchHandler,
    output: str,
    name: str,
    interval: str | None,
) -> None:
    """Like :func:`run_micro_batches`, but for a streaming aggregation: ``handler`` gets each batch's updated groups.

    Updates are materialized first so that state advances exactly once, however often they are read. They are read
    back in the caller's session because Spark disables adaptive query execution in a stateful query's session.
    """
    spark = aggregated_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            path = f"{scratch_folder(spark)}/updates"
            batch_df.write.parquet(path)
            handler(str(batch_id), spark.read.schema(batch_df.schema).parquet(path))

    run_query(
        aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
        name,
        interval,
    )
