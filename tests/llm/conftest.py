import os

import pytest
from tokenizers import Tokenizer

from landfall.llm.tokenizing import DEFAULT_FILE, ByteTokenizer


@pytest.fixture(scope="session")
def tokenizer(spark) -> ByteTokenizer:
    return ByteTokenizer(spark)


@pytest.fixture(scope="session")
def library_ids():
    """Provide a function that encodes text to reference token IDs using the `tokenizers` library directly."""
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
