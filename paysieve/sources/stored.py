"""Parquet tables with exactly-once batch writes.

Each batch is a regular Spark write to a new folder and becomes visible only once its commit marker exists. A job that
fails midway therefore exposes no partial data, and a replayed batch is identified by its label and skipped. A table
supports one writer at a time. Folders are never modified or deleted.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.functions.rules import any_of
from paysieve.operators.frames import empty_frame, union_all
from paysieve.operators.joins import semi_join, lookup_join
from paysieve.operators.screening import build_key_filter, passing, stopped
from paysieve.runtime import files
from paysieve.runtime.workspace import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)
from paysieve.schemas import LONG, BOOLEAN, STRING, build_schema
from paysieve.sources.bucketing import COMPRESSION, read_bucketed, write_bucketed
from paysieve.sources.tables import write_routed_tables

_COMMIT_MARKER = "_COMMITTED"


class Batch(NamedTuple):
    """A batch's zero-based sequence number, writer-assigned label and write attempt ID."""

    number: int
    label: str
    attempt: str

    @classmethod
    def from_folder(cls, name: str) -> Self:
        number, attempt, label = name.removeprefix("batch=").split("-", 2)
        return cls(int(number), label, attempt)

    def __str__(self) -> str:
        return f"{self.number:09d}-{self.attempt}-{self.label}"


class AppendTable:
    """An append-only table. Batch labels consist of letters, digits and dashes.

    An instance sees the batches committed before it was opened, plus those it appends itself.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.batches = [
            Batch.from_folder(name)
            for name in files.list_folders_containing(spark, path, _COMMIT_MARKER)
        ]

    @property
    def labels(self) -> list[str]:
        """The labels of the committed batches, oldest first."""
        return [batch.label for batch in self.batches]

    @property
    def exists(self) -> bool:
        """Whether the table has any committed batches."""
        return bool(self.batches)

    def append(self, label: str, df: DataFrame) -> None:
        """Append ``df`` as the next batch, unless a batch with this label is already committed."""
        if label not in self.labels:
            [batch] = self._next_batches([label])
            self._write_folder(df.to(self.schema), self._folder(batch))
            self._commit(batch)

    def append_series(self, labels: Sequence[str], df: DataFrame) -> None:
        """Append several new batches in one write. The ``step`` column is the index of a row's batch in ``labels``."""
        batches = self._next_batches(labels)
        partition_value = F.get(
            F.lit([str(batch) for batch in batches]), F.col("step").cast("int")
        )
        batched_df = df.withColumn("batch", partition_value).to(
            build_schema(self.schema, batch=STRING)
        )
        if len(batches) > 1:
            # Rebalance so that each task does not write a small file to every batch partition.
            batched_df = batched_df.hint("rebalance", "batch")
        batched_df.write.mode("append").partitionBy("batch").parquet(self.path)
        for batch in batches:
            self._commit(batch)

    def read(self, start: int = 0, stop: int | None = None) -> DataFrame:
        """Read all batches, or those in the slice ``start:stop``."""
        folders = [self._folder(batch) for batch in self.batches[start:stop]]
        return (
            self._read_folders(folders)
            if folders
            else empty_frame(self.spark, self.schema)
        )

    def read_batch(self, label: str) -> DataFrame:
        """Read the batch with the given label."""
        batch_number = self.labels.index(label)
        return self.read(batch_number, batch_number + 1)

    def _write_folder(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder, compression=COMPRESSION)

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _next_batches(self, labels: Sequence[str]) -> list[Batch]:
        attempt_id = uuid4().hex[:8]
        return [
            Batch(number, label, attempt_id)
            for number, label in enumerate(labels, len(self.batches))
        ]

    def _folder(self, batch: Batch) -> str:
        return f"{self.path}/batch={batch}"

    def _commit(self, batch: Batch) -> None:
        files.touch(self.spark, f"{self._folder(batch)}/{_COMMIT_MARKER}")
        self.batches.append(batch)


class RoutedAppendTables(AppendTable):
    """Append-only tables committed together. One write routes each row to the first table whose condition matches."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, **tables: Column
    ) -> None:
        super().__init__(spark, path, schema)
        self.tables = tables

    def table(self, name: str) -> DataFrame:
        """Read the table with the given name."""
        folders = [f"{self._folder(batch)}/table={name}" for batch in self.batches]
        return (
            super()._read_folders(folders)
            if folders
            else empty_frame(self.spark, self.schema)
        )

    def _write_folder(self, df: DataFrame, folder: str) -> None:
        write_routed_tables(df, folder, **self.tables)

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        return super()._read_folders(
            [f"{folder}/table={name}" for folder in folders for name in self.tables]
        )


class DayPartitionedTable(AppendTable):
    """An append-only table whose batches are partitioned by ``day`` to allow partition pruning."""

    def _write_folder(self, df: DataFrame, folder: str) -> None:
        df.hint("rebalance", "day").write.partitionBy("day").parquet(folder)

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.fieldNames())


class _BucketedSnapshots(AppendTable):
    """Snapshot batches, each bucketed by ``keys``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = keys

    def _write_folder(self, df: DataFrame, folder: str) -> None:
        write_bucketed(df, folder, self.keys)

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        return union_all(
            read_bucketed(self.spark, folder, self.schema, self.keys)
            for folder in folders
        )


class MergeOnReadTable:
    """A merge-on-read table in which a batch replaces or deletes all rows for the keys it contains.

    A batch writes only its changes. Reads apply the changelog to the latest snapshot, and every ``compact_every``
    batches the changes are compacted into a new snapshot. A ``bucketed`` snapshot is never shuffled on merge or read,
    which suits large tables with few rows per key. With ``screened``, reads pre-filter the snapshot by key and shuffle
    only the rows that may have changed, at the cost of a second scan. A ``daily`` table includes ``day`` in its keys
    and supports partition pruning by day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        bucketed: bool = False,
        compact_every: int = 50,
        daily: bool = False,
        screened: bool = False,
    ) -> None:
        self.columns = schema.fieldNames()
        self.keys = list(keys)
        self.compact_every = compact_every
        self.bucketed, self.screened = bucketed, screened
        # A snapshot's label is the number of change batches compacted into it.
        table_factory = DayPartitionedTable if daily else AppendTable
        snapshot_factory = (
            partial(_BucketedSnapshots, keys=keys) if bucketed else table_factory
        )
        self._snapshots = snapshot_factory(spark, f"{path}/snapshots", schema)
        self._changes = table_factory(
            spark,
            f"{path}/changes",
            build_schema(schema, _batch=LONG, _deleted=BOOLEAN),
        )

    @property
    def labels(self) -> list[str]:
        """The labels of the batches merged so far, oldest first."""
        return self._changes.labels

    @property
    def exists(self) -> bool:
        """Whether the table has a committed snapshot or change batch."""
        return self._snapshots.exists or self._changes.exists

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot of a new table. Does nothing if that snapshot already exists."""
        self._snapshots.append("0", df)

    def merge(
        self, label: str, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows for its keys, and delete keys that appear only in ``replacing``."""
        self._write(label, _build_changelog(df, replacing, self.keys))

    def merge_series(
        self, labels: Sequence[str], df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """:meth:`merge` several new batches in one write. ``step`` is the index of a row's batch in ``labels``."""
        changes = _build_changelog(df, replacing, [*self.keys, "step"])
        self._changes.append_series(
            labels, changes.withColumn("_batch", F.col("step") + len(self.labels))
        )
        self._compact_if_due()

    def align(self, df: DataFrame) -> None:
        """Sync the table to match ``df`` exactly. Writes only the keys that differ, and no batch if none do."""
        if not self.exists:
            self.create(df)
            return
        with scratch_scope(df.sparkSession):
            source_df = materialize(df.select(*self.columns))
            signed_df = source_df.withColumn("_sign", F.lit(1)).union(
                self.read().withColumn("_sign", F.lit(-1))
            )
            diff_df = (
                signed_df.groupBy(*self.columns)
                .agg(F.sum("_sign").alias("_surplus"))
                .filter("_surplus != 0")
            )
            changed_keys, count = materialize_with_metric(
                diff_df.select(*self.keys).distinct(), F.count("*")
            )
            if count:
                self.merge(
                    f"aligned-{len(self.labels)}",
                    semi_join(source_df, changed_keys, *self.keys),
                    replacing=changed_keys,
                )

    def add(self, label: str, increments: DataFrame) -> None:
        """Add ``increments`` to a table of running totals. A key whose totals all return to zero is deleted."""
        measures = [name for name in self.columns if name not in self.keys]
        totals = (
            self.read()
            .unionByName(
                increments.withColumn("_touched", F.lit(True)), allowMissingColumns=True
            )
            .groupBy(*self.keys)
            .agg(
                *(F.sum(name).alias(name) for name in measures),
                F.some("_touched").alias("_touched"),
            )
            .filter("_touched")
        )
        self._write(
            label,
            totals.withColumn(
                "_deleted", ~any_of(F.col(name) != 0 for name in measures)
            ),
        )

    def read(self, keys: Column | str = "true") -> DataFrame:
        """Read the current rows, optionally filtered by ``keys``, a predicate on the key columns."""
        snapshot = self._snapshots.read(-1).filter(keys)
        changes = self._changes.read(self._folded).filter(keys)
        if not self.screened:
            return self._overlay(snapshot, changes)
        key_filter = build_key_filter(changes.select(*self.keys))
        unchanged_df = stopped(snapshot, key_filter, *self.keys)
        return unchanged_df.union(
            self._overlay(passing(snapshot, key_filter, *self.keys), changes)
        )

    def read_covering(self, keys: DataFrame) -> DataFrame:
        """Read the current rows for ``keys`` without shuffling the rest of the table. May include false positives."""
        key_filter = build_key_filter(keys)
        snapshot_and_changes = (
            self._snapshots.read(-1),
            self._changes.read(self._folded),
        )
        return self._overlay(
            *(passing(df, key_filter, *self.keys) for df in snapshot_and_changes)
        )

    def read_with_outdated(self) -> DataFrame:
        """Read the current rows plus some superseded ones. Avoids a join when stale rows cannot affect the result."""
        return self._snapshots.read(-1).union(
            _filter_upserts(self._changes.read(self._folded)).select(*self.columns)
        )

    def read_initial(self) -> DataFrame:
        """Read the initial snapshot."""
        return self._snapshots.read_batch("0")

    def read_series(self, start: int) -> DataFrame:
        """Read the upserts from batch number ``start`` onward, with each batch's offset from ``start`` as ``step``."""
        return _filter_upserts(self._changes.read(start)).select(
            *self.columns, (F.col("_batch") - start).alias("step")
        )

    @property
    def _folded(self) -> int:
        return int(self._snapshots.labels[-1]) if self._snapshots.batches else 0

    def _overlay(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        if self.bucketed:
            # Each key has few rows, so its changes fit in one task and a window can replace the self-join.
            keyed_df = changes.filter(~any_of(F.isnull(key) for key in self.keys))
            windowed_df = keyed_df.withColumn(
                "_newest", F.max("_batch").over(Window.partitionBy(*self.keys))
            )
            upserts = _filter_upserts(
                windowed_df.filter(F.col("_batch") == F.col("_newest"))
            ).select(*self.columns)
            return lookup_join(
                snapshot, changes.select(*self.keys), self.keys, "left_anti"
            ).union(upserts)
        latest_batches = changes.groupBy(*self.keys).agg(
            F.max("_batch").alias("_newest")
        )
        upserts = lookup_join(
            _filter_upserts(changes),
            latest_batches,
            self.keys,
            "left_semi",
            F.col("_batch") == F.col("_newest"),
        )
        return lookup_join(snapshot, latest_batches, self.keys, "left_anti").union(
            upserts.select(*self.columns)
        )

    def _write(self, label: str, changes: DataFrame) -> None:
        self._changes.append(
            label, changes.withColumn("_batch", F.lit(len(self.labels)))
        )
        self._compact_if_due()

    def _compact_if_due(self) -> None:
        if len(self.labels) - self._folded >= self.compact_every:
            self._snapshots.append(str(len(self.labels)), self.read())


def _build_changelog(
    df: DataFrame, replacing: DataFrame | None, key_cols: Sequence[str]
) -> DataFrame:
    upserts = df.withColumn("_deleted", F.lit(False))
    if replacing is None:
        return upserts
    return upserts.unionByName(
        replacing.select(*key_cols, F.lit(True).alias("_deleted")),
        allowMissingColumns=True,
    )


def _filter_upserts(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col("_deleted"))
