import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return a mapping from ``doc_id`` to text for every document in the dataset."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
