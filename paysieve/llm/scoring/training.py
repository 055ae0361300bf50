"""Train the context-mixing model on a full corpus and compute the coding cost of every event in it.

Long-context counts grow with the corpus and are never collected on one node. Events are hash-partitioned into shards
by their previous three bytes, which all long contexts include, so each shard has the complete counts for its own
events. Events are deduplicated first, so a frequent string increases a count rather than skewing a shard.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm import arrays
from paysieve.llm.scoring.contexts import (
    EVENT_BITS,
    LONG_CONTEXT_MASKS,
    SHORT_CONTEXT_MASKS,
    BitCounts,
    iter_event_chunks,
)
from paysieve.llm.scoring.lexicon import Lexicon
from paysieve.llm.scoring.mixer import Mixer, initial_parameters
from paysieve.llm.scoring.prices import UNITS_PER_BIT, EventCostTable
from paysieve.llm.text import sanitize_text
from paysieve.llm.workers import (
    Batches,
    combine_counts,
    map_batches,
    map_groups,
    slice_batches,
)
from paysieve.runtime.workspace import (
    discard_materialized,
    materialize,
    materialize_with_metric,
)

SHARD_EVENTS = 1 << 17

_ENTRY_BYTES = 24
_SHARDS_PER_TASK = 16


class ContextModel:
    """Trains on every byte of the ``docs`` that are not ``held_out``, and computes event costs for every ``text``.

    The mixer's ``parameters`` are independent of the held-out texts and of document order and partitioning.
    A task holds about ``shard_events`` distinct events at a time, regardless of corpus size.
    """

    def __init__(
        self, docs: DataFrame, head_bytes: int, shard_events: int = SHARD_EVENTS
    ) -> None:
        in_training = F.col("seen") > 0
        events_df, row_counts = materialize_with_metric(
            _aggregate_event_counts(docs),
            F.array(F.count_if(in_training), F.count("*")),
        )
        n_train_shards, n_scoring_shards = (
            max(1, math.ceil(n_rows / shard_events)) for n_rows in row_counts
        )
        short_counts_bc = docs.sparkSession.sparkContext.broadcast(
            _count_short_contexts(events_df.filter(in_training))
        )

        shard_parameters_df = _apply_per_shard(
            events_df.filter(in_training),
            n_train_shards,
            short_counts_bc,
            _train_shard,
            "place long, value float, evidence double",
        )
        self.parameters = _average_parameters(shard_parameters_df)
        compute_costs = partial(_compute_event_costs, parameters=self.parameters)
        costs_df = materialize(
            _apply_per_shard(
                events_df,
                n_scoring_shards,
                short_counts_bc,
                compute_costs,
                "key long, value long, count long",
            )
        )
        discard_materialized(events_df)

        self._lexicon = Lexicon(costs_df, F.lit(_ENTRY_BYTES), head_bytes)
        self.head = EventCostTable(
            self._lexicon.head["key"].to_numpy(), self._lexicon.head["value"].to_numpy()
        )

    def complete(self, df: DataFrame) -> DataFrame:
        """Compute the log10 ``score`` and ``bits_per_byte`` from the ``PARTIAL_COSTS_SCHEMA`` columns.

        ``df`` must be materialized and keyed by ``row``.
        """
        bits = (F.col("price") + F.coalesce("total", F.lit(0))) / UNITS_PER_BIT
        scores = {
            "score": -bits * math.log10(2),
            "bits_per_byte": bits / F.col("n_bytes"),
        }
        tail_totals = self._lexicon.look_up_rest(df, "rare_events")
        return (
            tail_totals.attach(df, row=F.col("row"))
            .withColumns(scores)
            .drop("rare_events", "found", "total")
        )


def _aggregate_event_counts(docs: DataFrame) -> DataFrame:
    """Return each ``event`` with its frequency in all texts (``count``) and in the training texts (``seen``)."""
    texts_df = docs.select("held_out", sanitize_text("text").alias("text"))
    train_count = F.when(F.col("tagged") % 2 == 0, F.col("count")).otherwise(0)
    return (
        map_batches(texts_df, _count_events, "tagged long, count long")
        .groupBy(F.shiftright("tagged", 1).alias("event"))
        .agg(F.sum("count").alias("count"), F.sum(train_count).alias("seen"))
    )


def _count_events(batches: Batches) -> Batches:
    """Compute partial event counts keyed by ``tagged``, the event with the held-out flag appended as its lowest bit."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        events = np.concatenate(
            [events for _, events in iter_event_chunks(batch["text"])]
        )
        events.sort()
        run_offsets = arrays.find_run_offsets(events)
        tagged = events[run_offsets[:-1]] << 1 | batch["held_out"][0].as_py()
        return pa.record_batch([tagged, np.diff(run_offsets)], ["tagged", "count"])

    split_batches = (
        batch.filter(pc.equal(batch["held_out"], held_out))
        for batch in batches
        for held_out in (False, True)
    )
    return combine_counts(map(count_batch, slice_batches(split_batches, "text")))


def _count_short_contexts(events_df: DataFrame) -> BitCounts:
    """Build the short-context counts shared by all shards. Collects one row per byte trigram, so at most 2**24 rows."""
    trigram = F.col("event").bitwiseAND(SHORT_CONTEXT_MASKS[-1] | 0xFF)
    trigrams, frequencies = (
        column.to_numpy()
        for column in events_df.groupBy(trigram).agg(F.sum("seen")).toArrow().columns
    )
    return BitCounts(trigrams, frequencies, SHORT_CONTEXT_MASKS)


def _apply_per_shard(
    events_df: DataFrame,
    n_shards: int,
    short_counts_bc: Broadcast,
    func: Callable[[pa.Table, list[BitCounts]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard of ``events_df``, passing the shard and its short- and long-context counts."""

    def process_shard(shard: pa.Table) -> pa.Table:
        return func(
            shard,
            [
                short_counts_bc.value,
                BitCounts(
                    shard["event"].to_numpy(),
                    shard["seen"].to_numpy(),
                    LONG_CONTEXT_MASKS,
                ),
            ],
        )

    shard_id = F.pmod(
        F.xxhash64(F.col("event").bitwiseAND(LONG_CONTEXT_MASKS[0])), F.lit(n_shards)
    )
    # Events are small but CPU-intensive, so AQE partition coalescing would leave most cores idle.
    n_partitions = min(
        n_shards,
        max(
            events_df.sparkSession.sparkContext.defaultParallelism,
            n_shards // _SHARDS_PER_TASK,
        ),
    )
    return map_groups(
        events_df.withColumn("shard", shard_id).repartition(n_partitions, "shard"),
        ["shard"],
        process_shard,
        schema,
    )


def _train_shard(shard: pa.Table, counts: list[BitCounts]) -> pa.Table:
    """Train a new mixer for one epoch over a shard in pseudorandom order and return the updated parameters.

    A frequent event is split into several samples that share its weight, so that it does not dominate any one update.
    """
    events = shard["event"].to_numpy()
    frequencies = shard["seen"].to_numpy()
    repeats = np.ceil(frequencies * (len(frequencies) / frequencies.sum())).astype(
        np.int64
    )
    sample_keys = np.repeat(events, repeats) + (
        arrays.segment_positions(arrays.lengths_to_offsets(repeats)) << EVENT_BITS
    )
    shuffled_indices = np.repeat(np.arange(len(events)), repeats)[
        np.argsort(arrays.splitmix64(sample_keys.view(np.uint64)))
    ]
    mixer = Mixer(counts)
    evidence = mixer.learn(
        events[shuffled_indices], (frequencies / repeats)[shuffled_indices]
    )
    updated_indices = np.flatnonzero(evidence)
    return pa.table(
        {
            "place": updated_indices,
            "value": mixer.parameters[updated_indices],
            "evidence": evidence[updated_indices],
        }
    )


def _average_parameters(shard_parameters_df: DataFrame) -> np.ndarray:
    """Average each parameter across shards, weighted by each shard's ``evidence`` for it."""
    weighted_mean = F.sum(F.col("value") * F.col("evidence")) / F.sum("evidence")
    indices, values = (
        column.to_numpy()
        for column in shard_parameters_df.groupBy("place")
        .agg(weighted_mean)
        .toArrow()
        .columns
    )
    parameters = initial_parameters()
    parameters[indices] = values
    return parameters


def _compute_event_costs(
    shard: pa.Table, counts: list[BitCounts], parameters: np.ndarray
) -> pa.Table:
    costs = Mixer(counts, parameters).costs(shard["event"].to_numpy())
    fixed_point_costs = np.ceil(costs * UNITS_PER_BIT).astype(np.int64)
    return pa.table(
        {"key": shard["event"], "value": fixed_point_costs, "count": shard["count"]}
    )
