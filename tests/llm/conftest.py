"""Fixtures that provide the tokenizer file paths."""

import pytest

from scoreloom.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer():
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def piece_model():
    return tokenizer_path(PIECE_MODEL)
