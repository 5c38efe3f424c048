import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts; ids count up, and a column's name clashes with names that operators use."""

    def build(texts, sources=None):
        sources = sources or ["a"] * len(texts)
        rows = [(i, t, s, "x", None) for i, (t, s) in enumerate(zip(texts, sources))]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, words string, n long")

    return build
