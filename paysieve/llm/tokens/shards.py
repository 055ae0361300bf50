"""Store a tokenized corpus as one id stream, split at document boundaries into searchable wavelet matrix shards."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysieve.llm import blobs
from paysieve.llm.arrays import to_list_array, from_list_array, lengths_to_offsets
from paysieve.llm.side_tables import SideTable
from paysieve.llm.text import sanitize_text
from paysieve.llm.tokens.vocabulary import TextEncoder, broadcast_tokenizer
from paysieve.llm.tokens.wavelet import WaveletMatrix, pack_matrix
from paysieve.llm.workers import Batches, map_batches, slice_batches
from paysieve.runtime import files
from paysieve.runtime.workspace import materialize

SHARD_TOKENS = 1 << 21


class Shard:
    """An open shard, with its ``matrix``, global ``start`` offset, and per-document ``doc_ids`` and ``offsets``."""

    def __init__(self, file: pa.NativeFile, start: int) -> None:
        self.matrix = WaveletMatrix(file)
        self.start = start
        doc_index = pa.ipc.open_stream(self.matrix.notes).read_next_batch()
        self.doc_ids = doc_index["doc_id"]
        self.offsets = lengths_to_offsets(doc_index["n_tokens"].to_numpy())


class TokenStore:
    """Queries a directory of token shards. Each query runs as a Spark job with a few shards per task."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self.folder = files.qualified(spark, directory)
        self.manifest = blobs.read_manifest(spark, self.folder)

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its global ``start`` offset and ``token_ids``, including the end token."""

        def decode_shard(shard: Shard) -> Iterator[list]:
            ids = to_list_array(shard.offsets, shard.matrix.decode().astype(np.int32))
            yield [shard.doc_ids, shard.start + shard.offsets[:-1], ids]

        return self.ask(decode_shard, "doc_id long, start long, token_ids array<int>")

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the number of ``occurrences`` of each requested ``token_id``."""
        distinct_ids = sorted(set(token_ids))

        def count_in_shard(shard: Shard) -> Iterator[list]:
            yield [
                pa.array(distinct_ids, pa.int32()),
                pa.array(map(shard.matrix.count, distinct_ids), pa.int64()),
            ]

        shard_counts_df = self.ask(count_in_shard, "token_id int, occurrences long")
        return shard_counts_df.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each global ``position`` of a token, with its ``doc_id`` and ``offset`` within that document."""

        def locate_in_shard(shard: Shard) -> Iterator[list]:
            positions = shard.matrix.locate(token_id)
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            yield [
                shard.start + positions,
                shard.doc_ids.take(doc_indices),
                positions - shard.offsets[doc_indices],
            ]

        return self.ask(locate_in_shard, "position long, doc_id long, offset long")

    def window(self, start: int, stop: int) -> DataFrame:
        """Return the ``token_id`` at each global ``position`` in ``[start, stop)``."""

        def read_range(shard: Shard) -> Iterator[list]:
            positions = np.arange(
                max(start, shard.start), min(stop, shard.start + shard.matrix.size)
            )
            yield [
                positions,
                shard.matrix.access(positions - shard.start).astype(np.int32),
            ]

        overlapping_df = self.manifest.filter(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )
        return self.ask(read_range, "position long, token_id int", overlapping_df)

    def ask(
        self,
        query: Callable[[Shard], Iterable[list]],
        schema: str,
        shards_df: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``query`` on each shard and return the combined results.

        ``query`` yields batches as lists of columns. Pass manifest rows as ``shards_df`` to scan only those shards.
        """
        directory = self.folder
        column_names = [field.split()[0] for field in schema.split(",")]

        def scan_shards(batches: Batches) -> Batches:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with blobs.open_blob(f"{directory}/{entry['file']}") as file:
                    for columns in query(Shard(file, entry["start"])):
                        yield pa.record_batch(columns, column_names)

        return map_batches(
            blobs.repartition_files(self.manifest if shards_df is None else shards_df),
            scan_shards,
            schema,
        )


def write_token_store(
    docs_df: DataFrame,
    directory: str,
    tokenizer_path: str | None = None,
    *,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Encode each ``text`` with the ``tokenizers`` library and write the ids to a new ``directory``.

    Documents are sorted by ascending ``doc_id``, with nulls last and ties broken by a hash of the text. Each document
    ends with ``end_id``, so null or empty text is stored as that id alone. Duplicate rows are preserved. A shard is
    closed after the document that brings it to at least ``shard_tokens``, so documents never span shards. Empty input
    produces a store with no shards.
    """
    spark = docs_df.sparkSession
    directory = files.qualified(spark, directory)
    definition = broadcast_tokenizer(spark, tokenizer_path)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            offsets, ids = from_list_array(
                _build_library_encoder(definition.value)(batch["text"])
            )
            terminated_ids = to_list_array(
                offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)
            )
            yield pa.record_batch(
                [batch["doc_id"], terminated_ids], ["doc_id", "token_ids"]
            )

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in _rebatch_by_tokens(encode_batches(batches), shard_tokens):
            offsets, ids = from_list_array(batch["token_ids"])
            filename = blobs.write_blob(
                directory,
                ".wm",
                pack_matrix(ids, _serialize_document_index(batch["doc_id"], offsets)),
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "file": filename,
                        "part": partition_id,
                        "start": tokens_written,
                        "n_tokens": len(ids),
                    }
                ]
            )
            tokens_written += len(ids)

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = materialize(
        map_batches(
            sorted_df,
            write_partition,
            "file string, part long, start long, n_tokens long",
        )
    )
    blobs.commit_manifest(_assign_global_offsets(shards_df), directory)
    return TokenStore(spark, directory)


@lru_cache(maxsize=1)
def _build_library_encoder(definition: str) -> TextEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    return TextEncoder(definition, encode)


def _rebatch_by_tokens(batches: Batches, shard_tokens: int) -> Batches:
    """Regroup whole documents into batches, flushing each batch once it reaches ``shard_tokens``."""
    pending, remaining_tokens = [], shard_tokens
    for batch in batches:
        while len(batch):
            end_offsets = np.cumsum(batch["token_ids"].value_lengths().to_numpy())
            num_docs = min(
                np.searchsorted(end_offsets, remaining_tokens) + 1, len(batch)
            )
            pending.append(batch[:num_docs])
            batch = batch[num_docs:]
            remaining_tokens = remaining_tokens - end_offsets[num_docs - 1]
            if remaining_tokens <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_tokens = [], shard_tokens
    if pending:
        yield pa.concat_batches(pending)


def _serialize_document_index(doc_ids: pa.Array, offsets: np.ndarray) -> bytes:
    """Serialize a shard's document ids and token counts as an Arrow IPC stream."""
    doc_index = pa.record_batch([doc_ids, np.diff(offsets)], ["doc_id", "n_tokens"])
    return (
        doc_index.schema.serialize().to_pybytes() + doc_index.serialize().to_pybytes()
    )


def _assign_global_offsets(shards_df: DataFrame) -> DataFrame:
    """Convert each shard's ``start`` from a partition-local offset to a global offset in the token stream.

    The unpartitioned window only processes one row per write task.
    """
    sizes_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    joined_df = SideTable(
        sizes_df.select("part", partition_offset.alias("before"))
    ).attach(shards_df, part=F.col("part"))
    return joined_df.select(
        "file", (F.col("before") + F.col("start")).alias("start"), "n_tokens"
    )
