"""Ingestion quality checks for delivered file contents and feed latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.time import (
    DEFAULT_MONTH,
    HOUR,
    Month,
    elapsed_time,
    parse_timestamp,
    utc_date,
)
from paysieve.operators.frames import union_entity_results, union_all
from paysieve.operators.ranking import exact_percentiles
from paysieve.plans.inputs import Inputs
from paysieve.runtime.session import configure
from paysieve.schemas import Entity
from paysieve.sources.csv_files import (
    parse_and_validate_lines,
    read_csv_dataset,
    rejected_lines,
)

# Event-time column for each feed.
FEED_TIME_COLUMNS = {
    "user_feed": "changed_ts",
    "transaction_feed": "created_ts",
    "event_feed": "event_ts",
}


def audit_timestamps(lines: DataFrame, month: Month) -> DataFrame:
    """Return each file's record count, time range, and counts of missing, unparseable and out-of-month timestamps.

    The timestamp is the second field of every record type. It is extracted by splitting on commas rather than
    parsing the record, so the audit also covers lines that the load will reject.
    """
    is_record = (F.col("line_no") > 1) & (F.col("line") != "")
    raw_ts, parsed_ts = F.col("text"), F.col("ts")
    return (
        lines.withColumn(
            "text", F.when(is_record, F.split_part("line", F.lit(","), F.lit(2)))
        )
        .withColumn("ts", parse_timestamp(raw_ts))
        .groupBy("file_name")
        .agg(
            F.count(raw_ts).alias("records"),
            F.count_if(raw_ts == "").alias("missing_times"),
            F.count_if((raw_ts != "") & parsed_ts.isNull()).alias("bad_times"),
            F.count_if(~month.contains(parsed_ts)).alias("outside_month"),
            F.min(parsed_ts).alias("first_ts"),
            F.max(parsed_ts).alias("last_ts"),
        )
    )


def summarize_delays(delays: DataFrame, sla_seconds: float) -> DataFrame:
    """Compute delivery counts and exact ``delay`` percentiles per ``feed`` and ``day``."""
    group_keys = ["feed", "day"]
    delay = F.col("delay")
    counts = delays.groupBy(*group_keys).agg(
        F.count("*").alias("deliveries"),
        F.count_if(delay.isNull()).alias("undated"),
        F.count_if(delay < 0).alias("ahead"),
        F.count_if(delay > sla_seconds).alias("late"),
        F.max(delay).alias("max_seconds"),
    )
    percentiles = exact_percentiles(
        delays, group_keys, "delay", {"p50_seconds": 50, "p95_seconds": 95}
    )
    return counts.join(percentiles, group_keys, "left").select(
        *group_keys,
        "deliveries",
        "undated",
        "ahead",
        "late",
        "p50_seconds",
        "p95_seconds",
        "max_seconds"
    )


def csv_time_audit(
    spark: SparkSession, data_dir: str, *, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Report the time range and invalid timestamp counts of each delivered file before loading."""
    inputs = Inputs(spark, data_dir)
    target_month = Month.parse(month)
    return union_entity_results(
        lambda entity: audit_timestamps(inputs.table(entity.delivery), target_month)
    )


def csv_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records a load would reject, by file and reason, with an example line for the data provider."""
    configure(spark)

    def read_rejected_lines(entity: Entity) -> DataFrame:
        return rejected_lines(
            parse_and_validate_lines(
                read_csv_dataset(spark, data_dir, entity), entity.schema
            )
        )

    by_reason = union_entity_results(read_rejected_lines).groupBy(
        "table_name", "file_name", "reason"
    )
    return by_reason.agg(F.count("*").alias("records"), F.min("line").alias("example"))


def delivery_delay_report(
    spark: SparkSession, data_dir: str, *, service_level_hours: int = 24
) -> DataFrame:
    """Report delivery latency and SLA breaches per feed and arrival date."""
    inputs = Inputs(spark, data_dir)
    delays = union_all(
        inputs.table(feed).select(
            F.lit(feed).alias("feed"),
            utc_date("arrived_ts").alias("day"),
            elapsed_time(ts_col, "arrived_ts").alias("delay"),
        )
        for feed, ts_col in FEED_TIME_COLUMNS.items()
    )
    return summarize_delays(delays, (service_level_hours * HOUR).total_seconds())
