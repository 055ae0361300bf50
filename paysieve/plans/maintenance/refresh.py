"""Daily incremental refresh of bronze, silver and gold from the user, transaction and event feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.rules import is_incomplete
from paysieve.functions.time import DAY, start_of_day
from paysieve.operators import cleaning
from paysieve.operators.accounts import explode_user_ids, split_by_ambiguity
from paysieve.operators.frames import repeat_rows, union_all
from paysieve.operators.joins import semi_join, anti_join, lookup_join
from paysieve.operators.screening import prefiltered_semi_join
from paysieve.operators.versions import (
    ACCOUNT_VERSION_POLICY,
    PAYMENT_VERSION_POLICY,
    VersionPolicy,
)
from paysieve.plans.inputs import Inputs
from paysieve.plans.maintenance.upserts import get_current_payments_table
from paysieve.plans.medallion import gold
from paysieve.runtime import files
from paysieve.runtime.parallel import run_concurrently, map_concurrently
from paysieve.runtime.workspace import materialize, resolve_output_folder, scratch_scope
from paysieve.schemas import (
    APP_EVENTS,
    LONG,
    TIMESTAMP,
    PARTIES,
    STRING,
    TRANSACTIONS,
    USERS,
)
from paysieve.sources import maintained
from paysieve.sources.feeds import parse_label_date, find_pending_batches
from paysieve.sources.stored import AppendTable, MergeOnReadTable
from paysieve.sources.tables import write_table

FEEDS = ("user_feed", "transaction_feed", "event_feed")

_INITIAL_BATCH_LABEL = "start"
_BEGUN = "_BEGUN"
_DONE = "_DONE"
_IN_GOLD = "_IN_GOLD"
_LINEAGE_FIELDS = {"delivery_id": LONG, "arrived_ts": TIMESTAMP, "delivered_in": STRING}
# The only user columns that cleaning depends on.
_ACCOUNT_STATUS_COLUMNS = ("user_id", "signup_ts", "is_deleted", "deleted_ts")
_PARTY_ID_COLUMNS = tuple(f"{role}_user_id" for role in PARTIES)


class MedallionStore:
    """The stored bronze, silver and gold layers. Each batch step is idempotent, and the batch is marked done last.

    A batch scans the stored tables, but shuffles and writes only the rows affected by its feed records.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, output
        self.accounts = maintained.bronze_accounts_table(spark, output)
        self.transactions = maintained.open_bronze_append_table(
            spark, output, TRANSACTIONS, **_LINEAGE_FIELDS
        )
        self.events = maintained.open_bronze_append_table(
            spark, output, APP_EVENTS, **_LINEAGE_FIELDS
        )
        self.winners = get_current_payments_table(spark, output)
        self.silver_users = maintained.silver_users_table(spark, output)
        self.silver_payments = maintained.silver_payments_table(spark, output)
        self.silver_events = maintained.silver_events_table(spark, output)

    @property
    def done(self) -> set[str]:
        """The labels of the batches fully applied to bronze and silver."""
        return self._marked(_DONE)

    @property
    def unfinished(self) -> set[str]:
        """The label of the batch that an interrupted run left incomplete, if any."""
        return self._marked(_BEGUN) - self.done

    def create(
        self, users: DataFrame, transactions: DataFrame, events: DataFrame
    ) -> None:
        """Run the initial load of bronze and silver, before any feed batch is applied."""
        run_concurrently(
            self.spark,
            lambda: self.accounts.create(users),
            lambda: self.transactions.append(
                _INITIAL_BATCH_LABEL,
                transactions.withColumn("delivered_in", F.lit(_INITIAL_BATCH_LABEL)),
            ),
            lambda: self.events.append(
                _INITIAL_BATCH_LABEL,
                events.withColumn("delivered_in", F.lit(_INITIAL_BATCH_LABEL)),
            ),
            lambda: self.winners.create(PAYMENT_VERSION_POLICY.latest(transactions)),
        )
        clean_users = cleaning.clean_users(self.accounts.read_initial())
        run_concurrently(
            self.spark,
            lambda: self.silver_users.create(clean_users),
            lambda: self._create_silver_payments(clean_users),
            lambda: self._create_silver_events(clean_users),
        )
        self._mark(_INITIAL_BATCH_LABEL, _DONE)

    def apply(
        self,
        label: str,
        batch_filter: Column,
        user_changes: DataFrame,
        payments: DataFrame,
        events: DataFrame,
    ) -> None:
        """Ingest the feed records whose ``arrived_ts`` satisfies ``batch_filter``."""
        self._mark(label, _BEGUN)
        user_changes, payments = user_changes.filter(batch_filter), payments.filter(
            batch_filter
        )
        run_concurrently(
            self.spark,
            lambda: _upsert_newer_versions(
                self.accounts, label, user_changes, ACCOUNT_VERSION_POLICY
            ),
            lambda: _upsert_newer_versions(
                self.winners, label, payments, PAYMENT_VERSION_POLICY
            ),
            lambda: _append_new_deliveries(
                self.transactions, label, payments, batch_filter
            ),
            lambda: _append_new_deliveries(self.events, label, events, batch_filter),
        )
        with scratch_scope(self.spark):
            current_users = materialize(
                semi_join(
                    self._users_for(user_changes, USERS.key), user_changes, USERS.key
                )
            )
            previous_users = semi_join(
                self.silver_users.read_covering(user_changes.select(USERS.key)),
                user_changes,
                USERS.key,
            )
            changed_user_ids = materialize(
                _find_changed_user_ids(current_users, previous_users)
            )
            run_concurrently(
                self.spark,
                lambda: self._judge_payments(label, payments, changed_user_ids),
                lambda: self._judge_events(label, changed_user_ids),
            )
            # Merge users last, so that a retry before this point detects the same changed accounts.
            self.silver_users.merge(label, current_users, replacing=user_changes)
        self._mark(label, _DONE)

    def update_gold(self) -> None:
        """Recompute gold from the stored silver tables, unless it already reflects every batch."""
        if pending_labels := self.done - self._marked(_IN_GOLD):
            tables = gold.build_gold_tables(
                self.silver_payments.read(), self.silver_events.read()
            )
            map_concurrently(
                self.spark,
                lambda name: write_table(tables[name], self.output, name),
                tables,
            )
            for label in pending_labels:
                self._mark(label, _IN_GOLD)

    def figures(self) -> DataFrame:
        """Return the silver row counts and gold metrics as rows of ``layer``, ``item`` and ``value``."""
        tables = {
            USERS: self.silver_users,
            TRANSACTIONS: self.silver_payments,
            APP_EVENTS: self.silver_events,
        }
        row_counts = [
            gold.figures(table.read(), "silver", entity.name, F.count("*"))
            for entity, table in tables.items()
        ]
        return union_all([*row_counts, gold.read_gold_metrics(self.spark, self.output)])

    def _users_for(self, facts: DataFrame, *id_columns: str) -> DataFrame:
        """Return the current clean rows of all accounts referenced by ``facts``. May include other accounts."""
        return cleaning.clean_users(
            self.accounts.read_covering(explode_user_ids(facts, id_columns))
        )

    def _clean_payments(self, latest_payments: DataFrame) -> DataFrame:
        return cleaning.repeat_per_user_pair(
            cleaning.filter_valid_payments(latest_payments),
            self._users_for(latest_payments, *_PARTY_ID_COLUMNS),
        )

    def _clean_events(self, events: DataFrame) -> DataFrame:
        return cleaning.silver_event_rows(events, self._users_for(events, USERS.key))

    def _create_silver_payments(self, users: DataFrame) -> None:
        valid_payments = cleaning.filter_valid_payments(self.winners.read_initial())
        with scratch_scope(self.spark):
            _, ambiguous = split_by_ambiguity(
                valid_payments, users, _PARTY_ID_COLUMNS, TRANSACTIONS.time
            )
            accepted = self._clean_payments(ambiguous).withColumn("copies", F.lit(1))
            weighted_rows = accepted.unionByName(
                ambiguous.withColumn("copies", F.lit(0))
            )
            copy_counts = weighted_rows.groupBy(TRANSACTIONS.key).agg(
                F.sum("copies").alias("copies")
            )
            # Join the counts as a lookup, so the payments keep their bucketing and are written without a shuffle.
            with_copies = lookup_join(
                valid_payments, copy_counts, TRANSACTIONS.key, "left"
            ).fillna({"copies": 1})
            self.silver_payments.create(
                repeat_rows(with_copies.filter("copies > 0"), F.col("copies"))
            )

    def _create_silver_events(self, users: DataFrame) -> None:
        events = self.events.read().filter(~is_incomplete(APP_EVENTS))
        with scratch_scope(self.spark):
            unambiguous, ambiguous = split_by_ambiguity(
                events, users, [USERS.key], APP_EVENTS.time
            )
            self.silver_events.create(
                unambiguous.unionByName(self._clean_events(ambiguous))
            )

    def _judge_payments(
        self, label: str, batch_payments: DataFrame, changed_user_ids: DataFrame
    ) -> None:
        """Revalidate the batch's payments and all payments involving an account in ``changed_user_ids``."""
        parties = explode_user_ids(
            self.winners.read_with_outdated(), _PARTY_ID_COLUMNS, TRANSACTIONS.key
        )
        key_sources = (
            batch_payments,
            materialize(
                prefiltered_semi_join(parties, changed_user_ids, USERS.key).select(
                    TRANSACTIONS.key
                )
            ),
        )
        # The read may return a few extra payments. Revalidating them leaves them unchanged.
        affected = materialize(
            self.winners.read_covering(
                union_all(df.select(TRANSACTIONS.key) for df in key_sources)
            )
        )
        self.silver_payments.merge(
            label, self._clean_payments(affected), replacing=affected
        )

    def _judge_events(self, label: str, changed_user_ids: DataFrame) -> None:
        """Validate the batch's events and revalidate all earlier events of the accounts in ``changed_user_ids``."""
        earlier_events = self.events.read().filter(F.col("delivered_in") != label)
        affected = materialize(
            prefiltered_semi_join(earlier_events, changed_user_ids, USERS.key)
        )
        clean_events = self._clean_events(
            affected.unionByName(self.events.read_batch(label))
        )
        self.silver_events.merge(
            label,
            clean_events,
            replacing=affected.select(*self.silver_events.keys).distinct(),
        )

    def _mark(self, label: str, marker: str) -> None:
        files.touch(self.spark, f"{self.output}/refreshed/{label}/{marker}")

    def _marked(self, marker: str) -> set[str]:
        return set(
            files.list_folders_containing(
                self.spark, f"{self.output}/refreshed", marker
            )
        )


def daily_refresh_run(
    spark: SparkSession,
    data_dir: str,
    *,
    daily_from: str = "2026-02-01",
    output: str | None = None,
) -> DataFrame:
    """Apply the three feeds to the stored bronze, silver and gold layers, and return the final summary metrics.

    The layers are initialized from the bronze tables. Records that arrived before ``daily_from`` form one batch, and
    each subsequent UTC day forms another. When an account arrives late, changes signup time or is deleted, its
    earlier payments and events are also corrected. Gold is refreshed once the backlog is processed. Rerunning with
    the same ``output`` resumes an interrupted run and ingests any new records.
    """
    inputs = Inputs(spark, data_dir)
    store = MedallionStore(spark, resolve_output_folder(spark, output))
    if _INITIAL_BATCH_LABEL not in store.done:
        store.create(inputs.users, inputs.transactions, inputs.events)
    feeds = [inputs.table(name) for name in FEEDS]
    arrived_ts = F.col("arrived_ts")
    backfill_day = start_of_day(daily_from) - DAY
    arrivals = union_all(
        feed.select(F.greatest(arrived_ts, F.lit(backfill_day)).alias("arrived_ts"))
        for feed in feeds
    )
    backlog = find_pending_batches(arrivals, store.done | store.unfinished)
    # Finish an interrupted batch under its original label first, even if its day has new records and is queued again.
    for label in [*store.unfinished, *(backlog.labels if backlog else ())]:
        day_start = start_of_day(parse_label_date(label))
        lower_bound_filter = (
            arrived_ts >= F.lit(day_start) if day_start > backfill_day else F.lit(True)
        )
        store.apply(
            label, lower_bound_filter & (arrived_ts < F.lit(day_start + DAY)), *feeds
        )
    store.update_gold()
    return store.figures()


def _upsert_newer_versions(
    table: MergeOnReadTable,
    label: str,
    updates: DataFrame,
    version_policy: VersionPolicy,
) -> None:
    table.merge(label, version_policy.advances(table.read_with_outdated(), updates))


def _append_new_deliveries(
    table: AppendTable, label: str, feed: DataFrame, batch_filter: Column
) -> None:
    """Append only records not yet ingested, since a period that gains records is reprocessed under a new label."""
    incoming = feed.filter(batch_filter)
    existing = table.read(1).filter(batch_filter)
    new_records = (
        incoming if existing.isEmpty() else anti_join(incoming, existing, "delivery_id")
    )
    table.append(label, new_records.withColumn("delivered_in", F.lit(label)))


def _find_changed_user_ids(
    current_users: DataFrame, previous_users: DataFrame
) -> DataFrame:
    """Return the ids of users whose rows differ in a way that affects the cleaning of their payments or events."""
    signed_rows = current_users.withColumn("sign", F.lit(1)).unionByName(
        previous_users.withColumn("sign", F.lit(-1))
    )
    differences = (
        signed_rows.groupBy(*_ACCOUNT_STATUS_COLUMNS)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )
    return differences.select(USERS.key).distinct()
