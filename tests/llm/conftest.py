from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from runrate.llm.tokenizer import read_tokenizer


@pytest.fixture(scope="session")
def encode() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets a full text's token IDs directly from ``tokenizers``."""
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
