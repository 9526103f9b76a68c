"""Small document tables with odd rows."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, n_words string"


@pytest.fixture(scope="session")
def documents(spark):
    def make(texts):
        """Documents with ids from 0, and two more columns whose names operators use too."""
        rows = [(i, text, "en", "s", len(text or ""), "x", None) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd(spark):
    """NULLs everywhere, empty and blank texts, a repeated row and a long text."""
    rows = [
        (None, "no id here", None, None, None, None, None), (None, None, None, None, None, None, None),
        (1, None, "en", "s", 0, "x", "y"), (2, "", "en", None, 0, "x", "y"), (3, " \n\t ", None, "s", 3, "x", "y"),
        (4, "twice the same row", "en", "s", 18, "x", "y"), (4, "twice the same row", "en", "s", 18, "x", "y"),
        (5, "long text " * 20_000, "en", "s", 200_000, "x", "y"), (6, "Ünïcode 中文 \U0001f600 text", "en", "s", 20, "x", "y"),
    ]
    return spark.createDataFrame(rows, SCHEMA)
