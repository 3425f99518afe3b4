"""Shared fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from epitally.llm.tokenizing import read_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())
