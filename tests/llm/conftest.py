import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Builds a documents table from texts; ids count from 0."""

    def build(*texts):
        rows = [(i, text, "en", "made up", len(text or "")) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
