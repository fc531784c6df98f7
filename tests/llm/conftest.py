"""Shared tokenizer fixtures: a ``TokenizerFile`` for the operators and a reference encoder from ``tokenizers``."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tillwise.llm.queries import DEFAULT_TOKENIZER
from tillwise.llm.tokenizer import TokenizerFile


@pytest.fixture(scope="session")
def tokenizer() -> TokenizerFile:
    return TokenizerFile.read(DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids():
    """A function that encodes a full text to token ids using the ``tokenizers`` library directly."""
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
