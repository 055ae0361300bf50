"""Corpus jobs. Each applies one operator to a full table in a data directory and returns a result per row."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.embeddings.dedup import group_similar_vectors
from paysieve.llm.extraction.main_text import extract_main_text
from paysieve.llm.jaccard.join import JaccardJoin
from paysieve.llm.mixing import mix_sources
from paysieve.llm.pii.spans import BASE_KINDS, find_personal_data
from paysieve.llm.quality import assess_quality
from paysieve.llm.scoring.scores import score_documents
from paysieve.llm.tokens.bpe import encode_and_decode
from paysieve.llm.tokens.shards import Shard, write_token_store
from paysieve.llm.warc.archives import index_records, read_archives, write_archives
from paysieve.runtime.session import configure
from paysieve.runtime.workspace import resolve_output_folder
from paysieve.sources.tables import read_table

# Production data mix: weights are assigned to sources in name order, and the budget is 1.5x the corpus size.
MIX_CONFIG = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}
END_OF_DOCUMENT_ID = 2
FOLDS, HELD_OUT_FOLD = 7, 2


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix, with its source's size and target."""
    mixed_df = mix_sources(_load_table(spark, data_dir, "documents"), **MIX_CONFIG)
    sampled_words = F.col("copies") * F.col("size")
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count by cosine similarity, its group, and whether it is the one to keep."""
    return group_similar_vectors(_load_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on all but the held-out fold."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    return score_documents(
        _load_table(spark, data_dir, "documents"), held_out=fold == HELD_OUT_FOLD
    )


def token_shards(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the documents as token shards, then read back each document's start offset, length and checksum."""
    docs = _load_table(spark, data_dir, "documents")
    store = write_token_store(
        docs,
        f"{resolve_output_folder(spark, output)}/tokens",
        end_id=END_OF_DOCUMENT_ID,
    )
    return store.ask(
        _compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extract_main_text(_load_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read back each page's record. A corrupt record fails the job."""
    archives = write_archives(
        _load_table(spark, data_dir, "pages"),
        f"{resolve_output_folder(spark, output)}/archives",
    )
    corrupt_record_error = F.raise_error(
        F.format_string("%s, offset %d: %s", "path", "offset", "error")
    )
    return index_records(read_archives(archives)).select(
        F.when(F.isnull("error"), F.col("page_id"))
        .otherwise(corrupt_record_error)
        .alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans matched by the base patterns."""
    spans_df = find_personal_data(
        _load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    digest = F.sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        digest,
        serialize_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct five-word shingle count and the first document in its near-duplicate group."""
    return JaccardJoin(_load_table(spark, data_dir, "documents")).documents()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    docs = _load_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    assessed_df = assess_quality(docs, language="lang").drop("text", "lang")
    return assessed_df.withColumn("failed_rules", F.array_join("failed_rules", ","))


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token IDs and the decoded text."""
    encoded_df = encode_and_decode(
        _load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(configure(spark), data_dir, name)


def _compute_checksums(shard: Shard) -> Iterator[list]:
    token_ids = shard.matrix.decode().astype("<u4")
    checksums = np.array(
        [zlib.crc32(token_ids[start:stop]) for start, stop in pairwise(shard.offsets)],
        np.int64,
    )
    yield [
        shard.doc_ids,
        shard.start + shard.offsets[:-1],
        np.diff(shard.offsets),
        checksums,
    ]
