import os
from pathlib import Path

import pytest
import tokenizers
from hypothesis import settings

from studwork.llm.tokenization import DEFAULT_TOKENIZER, Tokenizer, load_tokenizer

settings.register_profile("corpus", deadline=None, derandomize=True, database=None)
settings.load_profile("corpus")


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return load_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
