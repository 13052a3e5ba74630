import os

import pytest
from tokenizers import Tokenizer

from orderlake.llm.corpus import read_corpus
from orderlake.llm.tokens import DEFAULT_VOCABULARY, Encoder
from tests.llm.texts import EDGE_CASE_DOCUMENTS, with_conflicting_columns


@pytest.fixture
def documents(rows):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda *texts: rows("doc_id bigint, text string", *enumerate(texts))


@pytest.fixture
def odd_documents(rows):
    return with_conflicting_columns(
        rows("doc_id bigint, text string", *EDGE_CASE_DOCUMENTS)
    ).repartition(3)


@pytest.fixture
def corpus(spark, medium_dir):
    """Return a function that reads a table from the medium dataset by name."""
    return lambda name: read_corpus(spark, medium_dir, name)


@pytest.fixture(scope="session")
def encoder():
    return Encoder()


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference encoding function that calls the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
