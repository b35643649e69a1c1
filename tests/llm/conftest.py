"""Small documents made up for the tests, odd rows included."""

import pytest
from pyspark.sql import functions as F

CLASHING = ("size", "score", "label", "n", "start", "words", "document", "fingerprint", "terms", "line", "pos", "key")


@pytest.fixture
def make_documents(spark):
    """Builds ``documents`` from (doc_id, text, source) rows, with columns named like results and steps."""

    def make(rows):
        df = spark.createDataFrame(rows, "doc_id long, text string, source string")
        df = df.withColumn("n_chars", F.length("text").cast("long"))
        return df.withColumns({name: F.lit("mine") for name in CLASHING})

    return make


@pytest.fixture
def odd_texts():
    """Null, empty, blank and very long texts, and one with characters beyond 16 bits."""
    return [None, "", " \n\t ", "word " * 30_000, "\U0001f600 smile \U0001f600 école ÉCOLE"]
