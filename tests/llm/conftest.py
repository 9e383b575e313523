"""Fixtures for the public tokenizers used as reference implementations."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def byte_tokenizer(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def word_tokenizer(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
