import pytest
from tokenizers import Tokenizer

from outskirts.llm.queries import TRAINING_VOCABULARY
from outskirts.llm.tokenizing import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_vocabulary(spark, TRAINING_VOCABULARY)


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that calls the tokenizer directly on the full text."""
    tokenizer = Tokenizer.from_str(vocabulary.shipped.value["definition"])
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
