from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from propensity.llm.jobs import TOKENIZER
from propensity.llm.vocabulary import resolve_tokenizer_path
from propensity.runtime import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, SCHEMA, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents: nulls, empty and very long texts, duplicate rows and IDs, and clashing columns."""
    return with_clashing_columns(create_local_df(spark, EDGE_CASE_ROWS, SCHEMA))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """A reference encoder that returns the tokenizers library's token IDs for a whole text."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
