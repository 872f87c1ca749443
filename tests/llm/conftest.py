"""Fixtures for the corpus tests."""

import pytest

from fairlot.llm import queries


@pytest.fixture(scope="session")
def byte_vocabulary():
    return queries.vocabulary(queries.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def word_vocabulary():
    return queries.vocabulary(queries.WORD_TOKENIZER)
