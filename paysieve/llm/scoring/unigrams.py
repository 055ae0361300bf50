"""Baseline unigram language model: exact word counts with add-one smoothing."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm import arrays
from paysieve.llm.scoring.lexicon import Lexicon
from paysieve.llm.text import sanitize_text
from paysieve.llm.workers import Batches, combine_counts, map_batches, slice_batches
from paysieve.runtime.workspace import materialize_with_metric

PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, rare_words array<string>"
)

# End-of-text token. Words never contain spaces, so it cannot collide with one.
_END_TOKEN = " "
_ENTRY_BYTES = 64


class FrequentWordTable(NamedTuple):
    """The most frequent ``words``, their log10 smoothed counts (``logs``), and the end token count (``ends``)."""

    words: pa.Array
    logs: np.ndarray
    ends: int

    def score(self, texts: pa.Array) -> list:
        """Return the ``PARTIAL_SCORES_SCHEMA`` columns: token counts, score of the tokens found, and words to look up."""
        words = arrays.dictionary_encode_words(pc.ascii_lower(texts))
        indices = pc.index_in(self.words, words.distinct)
        log_counts = np.zeros(len(words.distinct))
        log_counts[indices.drop_null().to_numpy()] = self.logs[
            indices.is_valid().to_numpy(zero_copy_only=False)
        ]
        is_rare = (log_counts == 0)[words.codes]
        n_words = np.diff(words.offsets).astype(np.int64)
        n_rare = arrays.segment_sums(is_rare, words.offsets)
        log_count_sums = arrays.segment_sums(
            log_counts[words.codes], words.offsets, np.float64
        )
        rare_words = arrays.to_list_array(
            arrays.lengths_to_offsets(n_rare), words.distinct.take(words.codes[is_rare])
        )
        return [
            n_words + 1,
            n_words - n_rare + (self.ends > 0),
            log_count_sums + math.log10(self.ends + 1),
            rare_words,
        ]


class UnigramModel:
    """Token counts over ``docs``, where each text is tokenized into ASCII-lowercased words plus one end token."""

    def __init__(self, docs: DataFrame, head_bytes: int) -> None:
        partial_counts_df = map_batches(
            docs.select(sanitize_text("text").alias("text")),
            _count_words,
            "key string, count long",
        )
        count = F.col("count")
        totals = F.array(
            F.count("*"), F.sum(count), F.sum(F.when(F.col("key") == _END_TOKEN, count))
        )
        vocabulary_df, metrics = materialize_with_metric(
            partial_counts_df.groupBy("key").agg(F.sum(count).alias("count")), totals
        )
        self.distinct_tokens, self.tokens, n_end_tokens = (
            value or 0 for value in metrics
        )

        entries_df = vocabulary_df.withColumn("value", F.log10(count + 1))
        self._lexicon = Lexicon(
            entries_df, F.octet_length("key") + _ENTRY_BYTES, head_bytes
        )
        self.head = FrequentWordTable(
            self._lexicon.head["key"].combine_chunks(),
            self._lexicon.head["value"].to_numpy(),
            n_end_tokens,
        )

    def complete(self, df: DataFrame) -> DataFrame:
        """Compute ``n_known``, ``train_tokens`` and ``base_score`` from the ``PARTIAL_SCORES_SCHEMA`` columns.

        ``df`` must be materialized and keyed by ``row``.
        """
        log_normalizer = F.col("n_tokens") * math.log10(
            self.tokens + self.distinct_tokens + 1
        )
        scores = {
            "n_known": F.col("n_known") + F.coalesce("found", F.lit(0)),
            "train_tokens": F.lit(self.tokens).cast("long"),
            "base_score": F.col("base_score")
            + F.coalesce("total", F.lit(0.0))
            - log_normalizer,
        }
        tail_totals = self._lexicon.look_up_rest(df, "rare_words")
        return (
            tail_totals.attach(df, row=F.col("row"))
            .withColumns(scores)
            .drop("rare_words", "found", "total")
        )


def _count_words(batches: Batches) -> Batches:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        word_counts = pc.value_counts(
            arrays.word_lists(pc.ascii_lower(batch["text"])).values
        )
        end_token_counts = pa.RecordBatch.from_pylist(
            [{"key": _END_TOKEN, "count": len(batch)}]
        )
        return pa.concat_batches(
            [pa.record_batch(word_counts.flatten(), ["key", "count"]), end_token_counts]
        )

    return combine_counts(map(count_batch, slice_batches(batches, "text")))
