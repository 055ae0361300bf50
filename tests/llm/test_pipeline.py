from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import records
from tests.llm.corpora import (
    SCHEMAS,
    documents,
    replace_words,
    create_df,
    load,
    make_edge_case_documents,
    prose,
    tokenizer_path,
)

CONFLICTING_COLUMN_NAMES = [
    "kept",
    "size",
    "spans",
    "copies",
    "row",
    "document",
    "fingerprint",
]


def test_each_stage_processes_previous_stage_output(spark, data_dir, output):
    original = prose("original", 200)
    # The email address and the low-quality text are synthetic.
    injected_texts = [
        original.upper(),
        original,
        original,
        replace_words(original, 0, 2),
        f"{prose('mail')} ann@example.org",
    ]
    docs = make_edge_case_documents() + documents(injected_texts, 100, source="mail")
    docs_df = create_df(spark, "documents", docs).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")

    encoded = records(corpus_pipeline.run(spark, data_dir, output=output))
    filtered, deduplicated, redacted, mixed = (
        load(output, name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    for stage_rows in (filtered, deduplicated, redacted, mixed):
        assert (
            list(stage_rows[0]) == SCHEMAS["documents"].names + CONFLICTING_COLUMN_NAMES
        )
        assert {
            row[name] for row in stage_rows for name in CONFLICTING_COLUMN_NAMES
        } == {"mine"}

    clean_ids = [*range(20), 30, 4, None]
    assert Counter(row["doc_id"] for row in filtered) == Counter(
        [*clean_ids, 3, 101, 102, 103, 104]
    )
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [*clean_ids, 101, 104]
    )
    expected = {
        row["text"].replace("ann@example.org", "[EMAIL]") for row in deduplicated
    }
    assert Counter((row["text"], row["n_chars"]) for row in redacted) == {
        (text, len(text)): 1 for text in expected
    }
    copy_counts = Counter(row["text"] for row in mixed)
    assert copy_counts.keys() <= expected and max(copy_counts.values()) == 2
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    assert sorted(row["token_ids"] for row in encoded) == sorted(
        tokenizer.encode(row["text"]).ids for row in mixed
    )


def test_empty_input_returns_no_rows(spark, no_rows_dir):
    assert corpus_pipeline.run(spark, no_rows_dir).collect() == []
