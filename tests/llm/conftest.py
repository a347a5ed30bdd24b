"""Shared tokenizer fixtures."""

import os

import pytest
from tokenizers import Tokenizer

from streakline.llm.tokenizer import Encoder, load_encoder


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    """Load the encoder for the default vocabulary."""
    return load_encoder()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the default vocabulary directly with the ``tokenizers`` library, as a reference."""
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
