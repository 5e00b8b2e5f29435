"""Tokenizer fixtures. Set TOKENIZER_DIR to the directory containing the vocabulary files."""

import os

import pytest

from waveloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from waveloom.llm.tokens import Vocabulary


def _load_vocabulary(name: str) -> Vocabulary:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Vocabulary.named(name)


@pytest.fixture(scope="session")
def byte_vocabulary() -> Vocabulary:
    return _load_vocabulary(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary() -> Vocabulary:
    return _load_vocabulary(WORD_VOCABULARY)
