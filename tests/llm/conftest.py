import pytest


@pytest.fixture
def documents(spark):
    """Makes a documents table from texts (ids from 0), with an extra column whose name clashes with inner ones."""

    def make(texts):
        rows = [(i, t, "x", None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, digest string, component_id long")

    return make
