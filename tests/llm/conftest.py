import base64

import pytest
import tiktoken

from fitrank.llm import queries
from fitrank.llm.byte_bpe import PRE_TOKEN_PATTERN


@pytest.fixture(scope="session")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="session")
def true_ids():
    """Return a function that encodes text to reference token ids using tiktoken."""
    lines = (
        queries.get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test",
        pat_str=PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")
