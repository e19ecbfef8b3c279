"""Tables that several tests use."""

from __future__ import annotations

import pytest

from made_documents import SCHEMA, make_documents, prose


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, very long, repeated and marked-up texts; a null and a repeated doc_id."""
    texts = [None, "", " \n\t", "word", prose(1, 30_000), prose(2, 300), prose(2, 300), "x" * 50_000,
             "A▁b c <|endoftext|> \x00\x1c\U0001F600", "same line here\n" * 300, prose(3, 80), prose(3, 80)]
    return make_documents(spark, texts, [0, 1, 2, 3, 4, 5, 6, 7, 8, None, 10, 10]).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
