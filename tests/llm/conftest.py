"""Fixtures for the training-data operator tests."""

import pytest
from tokenizers import Tokenizer

from fleetlens.llm.tokens import default_tokenizer_file
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    """Edge cases: nulls, blanks, duplicate rows and ids, special characters, a very long text, conflicting columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [], "doc_id BIGINT, text STRING, lang STRING")


@pytest.fixture
def sample_table(spark, sample_fleet):
    return lambda name: spark.read.parquet(f"{sample_fleet}/{name}.parquet")


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that calls the tokenizer library directly."""
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
