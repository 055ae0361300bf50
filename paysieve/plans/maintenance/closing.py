"""Month-end close for payment reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.time import DEFAULT_MONTH, Month
from paysieve.plans.inputs import Inputs
from paysieve.runtime.workspace import resolve_output_folder
from paysieve.sources.tables import staged_split

CLOSED_TABLE = "monthly_payments"
REVIEW_TABLE = "off_window_payments"


def close_reporting_month(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = DEFAULT_MONTH,
    output: str | None = None
) -> DataFrame:
    """Write a month's clean payments, route those dated outside the month to a review table, and return both.

    Only this month's partitions of the two tables are overwritten. The month filter is applied after cleaning, so a
    version inside the month is never used in place of a newer version outside it.
    """
    inputs = Inputs(spark, data_dir)
    reporting_month = Month.parse(month)
    payments = inputs.silver_payments.withColumn(
        "window_state", reporting_month.locate(F.col("created_ts"))
    )
    in_month = F.col("window_state") == "inside"
    with staged_split(
        payments,
        resolve_output_folder(spark, output),
        closed=in_month,
        review=~in_month,
    ) as (closed, review):
        return closed.become(CLOSED_TABLE, month=reporting_month).unionByName(
            review.become(REVIEW_TABLE, month=reporting_month)
        )
