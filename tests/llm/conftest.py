import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from a list of texts, ids from 0, with columns that operators use for themselves."""

    def make(texts, schema="doc_id long, text string, score double, kept boolean, component_id string, language string"):
        return spark.createDataFrame([(i, t, 0.5, None, "x", None) for i, t in enumerate(texts)], schema)

    return make
