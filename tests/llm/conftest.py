import pytest

from tests.llm.corpora import FIRST_SAMPLE_ID, load, make_edge_case_documents, store


@pytest.fixture(scope="session")
def corpus(sample_dir):
    """Return the edge-case documents combined with the sample corpus."""
    sample = load(sample_dir, "documents")
    return make_edge_case_documents() + [
        row | {"doc_id": row["doc_id"] + FIRST_SAMPLE_ID} for row in sample
    ]


@pytest.fixture(scope="session")
def corpus_dir(corpus, tmp_path_factory):
    return store(tmp_path_factory.mktemp("corpus"), documents=corpus)


@pytest.fixture(scope="session")
def no_rows_dir(tmp_path_factory):
    return store(
        tmp_path_factory.mktemp("no_rows"), documents=[], pages=[], embeddings=[]
    )
