"""Stress tests: generate a dataset with every fault type and measure what the cleaning rules detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.draws import DEFAULT_SEED
from paysieve.functions.rules import join_matching_labels, any_of
from paysieve.operators import cleaning
from paysieve.operators.frames import union_all
from paysieve.plans.faults import injection
from paysieve.plans.faults.injection import Fault
from paysieve.plans.faults.repairs import shift_after_signup
from paysieve.plans.inputs import Inputs
from paysieve.runtime.parallel import run_concurrently
from paysieve.runtime.workspace import materialize, resolve_output_folder
from paysieve.schemas import APP_EVENTS, TRANSACTIONS, USERS, Entity
from paysieve.sources.csv_files import write_csv
from paysieve.sources.tables import write_table

_CLEANERS = {
    TRANSACTIONS.name: cleaning.clean_payments,
    APP_EVENTS.name: cleaning.clean_events,
}


def corrupt_payments(
    transactions: DataFrame, users: DataFrame, id_prefix: str, seed: int
) -> DataFrame:
    """Apply all payment faults and the signup repair, recording each ``original`` row and the ``faults`` applied."""
    faults = {
        "amount": injection.make_invalid_amount_fault(seed),
        "orphan": injection.make_orphan_receiver_fault(id_prefix, seed),
        "drift": injection.make_time_drift_fault(seed),
    }
    corrupted = transactions.withColumn("original", F.struct(*TRANSACTIONS.columns))
    for fault in faults.values():
        corrupted = fault.apply(corrupted)
    fault_conditions = {
        **{name: fault.hits for name, fault in faults.items()},
        "repair": F.col("repaired"),
    }
    return (
        shift_after_signup(corrupted, users, seed)
        .withColumn("created_ts", F.col("new_created_ts"))
        .select(
            *TRANSACTIONS.columns,
            "original",
            join_matching_labels(fault_conditions).alias("faults"),
        )
    )


def count_fault_outcomes(
    raw_df: DataFrame,
    clean_users: DataFrame,
    entity: Entity,
    faults: dict[str, Fault],
    output: str,
) -> DataFrame:
    """For each fault, count the clean ids, those it corrupts, and the corrupted ids that still pass cleaning.

    The corrupted ids are written to ``corrupted_ids``. Cleaning validates each id independently, so only the rows
    affected by a fault are cleaned a second time.
    """
    clean_fn, key = _CLEANERS[entity.name], entity.key
    eligible_ids = materialize(clean_fn(raw_df, clean_users).select(key).distinct())
    affected_rows = materialize(
        raw_df.filter(any_of(fault.hits for fault in faults.values()))
    )
    eligible_count = F.lit(eligible_ids.count()).cast("long")
    results = []
    for name, fault in faults.items():
        corrupted_ids = write_table(
            eligible_ids.filter(fault.hits).toDF("record_id"),
            output,
            "corrupted_ids",
            fault=name,
        )
        still_clean_ids = (
            clean_fn(fault.apply(affected_rows), clean_users).select(key).distinct()
        )
        results.append(
            corrupted_ids.join(
                still_clean_ids, F.col("record_id") == F.col(key), "left"
            ).select(
                F.lit(name).alias("fault"),
                eligible_count.alias("eligible_ids"),
                F.count("*").alias("chosen_ids"),
                F.count(key).alias("surviving_ids"),
            )
        )
    return union_all(results)


def export_faulty_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Export the raw tables as CSV with every fault type injected, and return each payment's old and new values.

    Timestamps that end up before the sender's signup are repaired, so drift only affects the reporting window.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output)
    id_prefix = injection.find_unused_id_prefix(inputs.users)
    events = injection.make_orphan_event_user_fault(id_prefix, seed).apply(
        inputs.events
    )

    def export_payments() -> DataFrame:
        corrupted = materialize(
            corrupt_payments(inputs.transactions, inputs.users, id_prefix, seed)
        )
        write_csv(
            corrupted.select(*TRANSACTIONS.columns), f"{output}/{TRANSACTIONS.name}"
        )
        return corrupted

    payments, *_ = run_concurrently(
        spark,
        export_payments,
        lambda: write_csv(inputs.users, f"{output}/{USERS.name}"),
        lambda: write_csv(events, f"{output}/{APP_EVENTS.name}"),
    )
    original_columns = (
        "transaction_id",
        "created_ts",
        "sender_user_id",
        "receiver_user_id",
        "amount",
    )
    return payments.select(
        *(F.col("original")[name].alias(name) for name in original_columns),
        *(
            F.col(name).alias(f"new_{name}")
            for name in ("created_ts", "receiver_user_id", "amount")
        ),
        "faults",
    )


def fault_detection_check(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Inject each fault type in isolation, rerun cleaning, and count the corrupted records that go undetected.

    Only time drift should go undetected: cleaning catches it only when it moves a payment before a signup.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output)
    id_prefix = injection.find_unused_id_prefix(inputs.users)
    payment_faults = {
        "inject_invalid_amounts": injection.make_invalid_amount_fault(seed),
        "inject_orphan_receivers": injection.make_orphan_receiver_fault(
            id_prefix, seed
        ),
        "inject_time_drift": injection.make_time_drift_fault(seed),
    }
    event_faults = {
        "inject_orphan_event_users": injection.make_orphan_event_user_fault(
            id_prefix, seed
        )
    }
    return count_fault_outcomes(
        inputs.transactions, inputs.clean_users, TRANSACTIONS, payment_faults, output
    ).unionByName(
        count_fault_outcomes(
            inputs.events, inputs.clean_users, APP_EVENTS, event_faults, output
        )
    )
