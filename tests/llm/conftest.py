import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Make a table (doc_id, text) with columns whose names clash with the operators' own."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x", 1.0) for i, t in rows], "doc_id bigint, text string, set_key string, score double")

    return make
