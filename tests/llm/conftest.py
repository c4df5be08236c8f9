import pytest

from swipewatch.llm.queries import TOKENIZER
from swipewatch.llm.vocabulary import tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows())).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_file():
    return tokenizer_path(TOKENIZER)
