"""Document-level language model scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.scoring.prices import PARTIAL_COSTS_SCHEMA
from paysieve.llm.scoring.training import SHARD_EVENTS, ContextModel
from paysieve.llm.scoring.unigrams import PARTIAL_SCORES_SCHEMA, UnigramModel
from paysieve.llm.side_tables import releasing_shuffles
from paysieve.llm.workers import map_texts
from paysieve.runtime.workspace import materialize

HEAD_BYTES = 32 << 20


def score_documents(
    docs: DataFrame,
    held_out: Column,
    *,
    head_bytes: int = HEAD_BYTES,
    shard_events: int = SHARD_EVENTS,
) -> DataFrame:
    """Train on all documents that are not ``held_out``, then score the full ``text`` of every ``doc_id``.

    ``score`` is the text's log10 probability under the context-mixing model, and ``bits_per_byte`` is its
    length-normalized form, for comparing texts of different lengths. ``base_score`` is the log10 probability under a
    word unigram model trained on ``train_tokens`` tokens, whose vocabulary covers ``n_known`` of the text's
    ``n_tokens``. That model assigns no cost to the spelling of out-of-vocabulary words, so it overrates texts that
    have many. Both models ignore ASCII case and differences in whitespace.

    Both models are lookup tables that grow with the corpus. The most frequent entries of each are broadcast, up to
    ``head_bytes``, and the rest are joined, so the limit only affects performance. Texts are never shuffled.

    A null or empty text is scored as just the end token. Rows where ``held_out`` is null are used for training,
    duplicate rows are counted and returned once per occurrence, and other columns are ignored. With no training data,
    every byte costs eight bits.
    """
    flagged_df = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    with releasing_shuffles(docs.sparkSession):
        unigram_model = UnigramModel(flagged_df.filter(~F.col("held_out")), head_bytes)
        context_model = ContextModel(flagged_df, head_bytes, shard_events)
        words_bc, events_bc = (
            docs.sparkSession.sparkContext.broadcast(model.head)
            for model in (unigram_model, context_model)
        )
        schema = f"{PARTIAL_SCORES_SCHEMA}, {PARTIAL_COSTS_SCHEMA}"
        partial_scores_df = map_texts(
            flagged_df,
            "text",
            lambda texts: words_bc.value.score(texts) + events_bc.value.score(texts),
            schema,
        )
        indexed_df = materialize(
            partial_scores_df.withColumn("row", F.monotonically_increasing_id())
        )
        scored_df = unigram_model.complete(context_model.complete(indexed_df))
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    return scored_df.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "bits_per_byte"
    )
