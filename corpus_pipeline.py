"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except the
last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.jaccard.join import JaccardJoin
from paysieve.llm.mixing import mix_sources, explode_copies
from paysieve.llm.pii.spans import redact_personal_data
from paysieve.llm.quality import assess_quality
from paysieve.llm.queries import MIX_CONFIG
from paysieve.llm.tokens.bpe import encode_and_decode
from paysieve.runtime.session import configure
from paysieve.runtime.workspace import scratch_folder, scratch_scope
from paysieve.sources.tables import read_table, write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules. Documents with null or empty text are dropped."""
    return (
        assess_quality(_pack_documents(docs, "text", "lang"), language="lang")
        .filter("kept")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group. Documents with no words are kept."""
    configure(spark)
    return JaccardJoin(docs).survivors()


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders in every document and recompute ``n_chars``."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the production source mix. Each document appears zero or more times."""
    configure(spark)
    return explode_copies(
        mix_sources(_pack_documents(docs, "doc_id", "text", "source"), **MIX_CONFIG)
    ).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids``, ``n_tokens`` and a SHA-256 digest of the decoded tokens."""
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encode_and_decode(docs).withColumns(summary_columns).drop("decoded")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact),
    ("source_mix", mix),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's result as a table, under ``output`` if given."""
    docs = read_table(configure(spark), sf_dir, "documents")
    output_dir = output or scratch_folder(spark)
    for stage_name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_dir, stage_name)
    return docs


def _pack_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and pack the full row into a ``document`` struct, so operators can't overwrite its fields."""
    return docs.select(F.struct("*").alias("document"), *columns)
