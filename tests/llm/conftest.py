import pytest

from larder.operators.reshape import create_small_df
from tests.llm.brute_force import DOCS_SCHEMA


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows, with a (doc_id, text) schema by default."""
    return lambda rows, schema=DOCS_SCHEMA: create_small_df(spark, schema, rows)
