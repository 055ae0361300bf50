"""Split a feed of deliveries into one batch per UTC arrival date."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.time import start_of_day, utc_date


class PendingBatches(NamedTuple):
    """Unprocessed daily batches, oldest first. In ``deliveries``, ``step`` is each row's batch index in ``labels``."""

    labels: list[str]
    deliveries: DataFrame


def find_pending_batches(
    feed: DataFrame, processed_labels: Collection[str]
) -> PendingBatches | None:
    """Return the daily batches of ``feed`` whose label is not in ``processed_labels``, or None if there are none.

    A label combines the date and its row count, so a date that gained rows since it was merged is reprocessed.
    """
    arrival_date = utc_date("arrived_ts")
    labels_by_date = {
        day: f"{day}-{row_count}"
        for day, row_count in sorted(feed.groupBy(arrival_date).count().collect())
    }
    pending_dates = [
        day for day, label in labels_by_date.items() if label not in processed_labels
    ]
    if not pending_dates:
        return None
    deliveries = (
        feed.filter(F.col("arrived_ts") >= F.lit(start_of_day(pending_dates[0])))
        .withColumn("step", F.array_position(F.lit(pending_dates), arrival_date) - 1)
        .filter(F.col("step") >= 0)
    )
    return PendingBatches([labels_by_date[day] for day in pending_dates], deliveries)


def parse_label_date(label: str) -> str:
    """Extract the arrival date from a batch label produced by :func:`find_pending_batches`."""
    return label.rpartition("-")[0]
