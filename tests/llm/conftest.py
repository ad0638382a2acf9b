"""Reference tokenizer fixture for the token operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from riskframe.llm.pieces import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
