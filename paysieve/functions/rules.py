"""Row-level data quality rules, shared by all jobs that apply or report them."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.schemas import Entity

# Maximum plausible payment amount, in any currency.
MAX_AMOUNT = 100000
# Maximum delay between an in-app confirmation and its payment being recorded.
PAYMENT_LAG_SECONDS = 300


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, treating null as false so that a null comparison never violates a rule."""
    return F.coalesce(reduce(operator.or_, conditions), F.lit(False))


def is_incomplete(entity: Entity) -> Column:
    """Check whether any of the entity's required fields is null."""
    return F.expr(" OR ".join(f"{name} IS NULL" for name in entity.required))


def is_valid_amount(max_amount: int = MAX_AMOUNT) -> Column:
    """Check that ``0 < amount <= max_amount``. Return null if the amount is null."""
    return (F.col("amount") > 0) & (F.col("amount") <= max_amount)


def succeeded() -> Column:
    """Check whether the payment succeeded. The status must match exactly."""
    return F.col("status") == "succeeded"


def failed() -> Column:
    """Check whether the payment failed."""
    return F.col("status") == "failed"


def after_deletion(ts: Column) -> Column:
    """Check whether the account is flagged as deleted and ``ts`` is after its non-null ``deleted_ts``.

    Return null if ``ts`` is after ``deleted_ts`` but ``is_deleted`` is null.
    """
    return (
        F.col("is_deleted")
        & F.col("deleted_ts").isNotNull()
        & (ts > F.col("deleted_ts"))
    )


def join_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Join the labels of all true conditions with commas, in order. Return an empty string if none is true."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items()),
        F.lit(otherwise),
    )
