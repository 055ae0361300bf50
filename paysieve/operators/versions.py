"""Deduplication and change detection for versioned records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paysieve.operators.ranking import first_per_group
from paysieve.operators.screening import prefiltered_semi_join
from paysieve.schemas import TRANSACTIONS

# Sentinel ``step`` for stored rows, so that they sort before every incoming batch.
_STORED_MARKER = -1


@dataclass(frozen=True)
class VersionPolicy:
    """Ordering rules that select the current version among rows with the same ``key``.

    Rows are ranked by the ``newest`` columns descending, then the ``tiebreak`` columns ascending, with nulls last.
    The result does not depend on input order.
    """

    key: str
    newest: tuple[str, ...]
    tiebreak: tuple[str, ...] = ()

    @property
    def order(self) -> list[Column]:
        """Sort order that puts the current version first."""
        return [
            *map(F.desc_nulls_last, self.newest),
            *map(F.asc_nulls_last, self.tiebreak),
        ]

    def latest(self, versions: DataFrame) -> DataFrame:
        """Return the latest version for each non-null key."""
        return first_per_group(
            versions.filter(F.col(self.key).isNotNull()), [self.key], self.order
        )

    def replacements(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the ``incoming`` rows that become current (``sign`` 1) and the ``stored`` rows they supersede (-1)."""
        # The stored row sorts first on ties, so a redelivery is a no-op.
        latest_version_step = F.first("step").over(self._best_first)
        return (
            self._finalists(stored, incoming.withColumn("step", F.lit(1)))
            .withColumn("_winner_step", latest_version_step)
            .filter(F.col("_winner_step") != _STORED_MARKER)
            .select(*stored.columns, F.signum("step").cast("int").alias("sign"))
        )

    def advances(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the rows that change the current state when the ``incoming`` batches are upserted in ``step`` order.

        These rows rank first in their batch and supersede every version in ``stored`` or an earlier batch.
        ``stored`` is read once, regardless of the number of batches. Without a ``step`` column, ``incoming`` is
        treated as a single batch, which takes one shuffle instead of two.
        """
        if "step" not in incoming.columns:
            versions = self._rivals(stored, incoming.withColumn("step", F.lit(0)))
            return first_per_group(
                versions, [self.key], [*self.order, F.asc("step")]
            ).filter(F.col("step") != _STORED_MARKER)
        return (
            self._finalists(stored, incoming)
            .withColumn("_earliest", F.min("step").over(self._best_first))
            .filter(
                (F.col("step") == F.col("_earliest"))
                & (F.col("step") != _STORED_MARKER)
            )
            .drop("_earliest")
        )

    @property
    def _best_first(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(*self.order, "step")

    def _finalists(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the latest stored row and the latest row per step for each incoming key, bounding the rows per key."""
        return first_per_group(
            self._rivals(stored, incoming), [self.key, "step"], self.order
        )

    def _rivals(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        matched_stored = prefiltered_semi_join(stored, incoming, self.key).withColumn(
            "step", F.lit(_STORED_MARKER)
        )
        valid_incoming = incoming.filter(F.col(self.key).isNotNull()).select(
            *matched_stored.columns
        )
        return matched_stored.union(valid_incoming)


PAYMENT_VERSION_POLICY = VersionPolicy(
    key=TRANSACTIONS.key,
    newest=(TRANSACTIONS.time,),
    tiebreak=(
        "sender_user_id",
        "receiver_user_id",
        "amount",
        "currency",
        "status",
        "channel",
    ),
)

ACCOUNT_VERSION_POLICY = VersionPolicy(
    key="user_id", newest=("changed_ts", "delivery_id")
)


def deduplicate_changes(user_feed: DataFrame) -> DataFrame:
    """Deduplicate account changes on ``user_id`` and ``changed_ts``, keeping the highest ``delivery_id``."""
    valid_changes = user_feed.filter(F.col("user_id").isNotNull())
    return first_per_group(
        valid_changes, ["user_id", "changed_ts"], [F.desc("delivery_id")]
    )
