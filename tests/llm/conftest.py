"""Small tables for the tests of the corpus operators."""

import pytest

#: Texts are made up for the tests.
WORDS = "one two three four five six seven eight nine ten eleven twelve".split()


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from ``(doc_id, text)`` rows, with an extra
    column whose name operators may use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, "x") for i, t in rows],
                                     "doc_id long, text string, n long, token string")
    return make
