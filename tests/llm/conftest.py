import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) pairs."""

    def build(rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    return build
