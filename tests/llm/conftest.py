"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from masthead.llm import frames
from masthead.llm.tables import (
    EOS_TOKEN_ID,
    WORD_TOKENIZER_FILE,
    get_tokenizer_path,
    load_word_encoder,
)


@pytest.fixture(scope="session")
def encoder(spark):
    return load_word_encoder(spark)


@pytest.fixture(scope="session")
def token_ids():
    """Return a function that encodes a whole text with the tokenizers library and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.fixture
def never_broadcast(monkeypatch):
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
