import os

import pytest

from buycast.llm.queries import VOCABULARY_FILE
from buycast.llm.tokens import Tokenizer
from buycast.session import session_settings
from tests.llm import corpus


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def odd_docs(spark):
    return corpus.with_clashing_columns(corpus.table(spark, corpus.EDGE_CASE_TEXTS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus.table(spark, [])


@pytest.fixture(scope="session")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the vocabularies")
    return Tokenizer.load(VOCABULARY_FILE)
