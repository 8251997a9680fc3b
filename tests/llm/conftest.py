import pytest


@pytest.fixture
def table(spark):
    """Builds a table with the columns of documents from (doc_id, text) rows."""
    def build(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)
    return build
