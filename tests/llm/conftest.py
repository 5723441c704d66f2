import pytest


@pytest.fixture()
def texts(spark):
    """A table of documents from (id, text) pairs, in several partitions."""

    def make(rows):
        full = [(i, text, "en", "web", len(text or "")) for i, text in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)

    return make
