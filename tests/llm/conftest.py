import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from texts, or from (doc_id, text) pairs, beside columns whose names the operators use."""
    def build(*texts):
        rows = [(i, t) if not isinstance(t, tuple) else t for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, "s", "kept", 7, 8) for i, t in rows],
            "doc_id long, text string, source string, kept string, n_words int, version int")
    return build
