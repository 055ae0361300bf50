"""Builders for small test corpora. All text is synthetic."""

import os
import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

FIRST_SAMPLE_ID = 1000

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_STOPWORDS = "the of and to in is was for with".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Two  WORDS",
    "\n\nleading and trailing\r\n",
    "no\u00a0break\u2003spaces\x1cand\x85others\u2028stay inside",
    "ÉCOLE école İstanbul ΟΔΟΣ Straße J\u030c e\u0301 \ufeff😀 𝔘𝔫𝔦 漢字 \x00 nul",
    "it's HE'LL we'd.' 12,345.6 <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> </w>",
    "x" * 5000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").translate(_ASCII_LOWER))


def prose(seed, length=120):
    """Generate sentences of synthetic words and English stopwords, three sentences per line."""
    rng = random.Random(seed)

    def make_word(position):
        word = (
            rng.choice(_STOPWORDS)
            if position % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        return word + (
            ".\n" if position % 30 == 29 else ". " if position % 10 == 9 else " "
        )

    return "".join(map(make_word, range(length))).strip()


def replace_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words with synthetic ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = "".join(rng.choices(_SYLLABLES, k=5))
    return " ".join(words)


def documents(texts, first_id=0, **columns):
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": text and len(text) or 0,
        }
        | columns
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_documents():
    """Build typical, edge-case and very long documents, plus a duplicate row, a duplicate id and nulls in every column."""
    rows = documents(
        [
            *(prose(seed, 20 + 15 * seed) for seed in range(20)),
            *EDGE_CASE_TEXTS,
            prose("long", 30_000),
        ]
    )
    return [
        *rows,
        rows[3],
        rows[4] | {"text": prose("other")},
        dict.fromkeys(rows[0]) | {"text": prose("no id")},
    ]


def store(data_dir, **tables):
    """Write each table, given as a list of dicts, to Parquet and return the data directory."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS[table_name]),
            Path(data_dir) / f"{table_name}.parquet",
        )
    return str(data_dir)


def load(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def create_df(spark, table_name, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table_name]))


def tokenizer_path(file_name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return str(Path(os.environ["TOKENIZER_DIR"]) / file_name)
