"""Helpers for the corpus tests."""

import os

import pytest

# Texts in these tests are made up for them.
ODD_TEXTS = [None, "", " ", "\n\n", "One", "Two words", "  two   spaced  words \n x", "Tab\tand\x1codd   spaces",
             "Ünïcode ÇA VA", "<|endoftext|> inside", "nul \0 inside", "long " * 30000, "1½ it's we'll 'tis ... !? __a__"]


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from cabflow.llm.encoding import read_vocabulary

    return read_vocabulary()


@pytest.fixture
def odd_documents(spark):
    """Null and repeated keys, odd texts, repeated rows, and columns named as operators name theirs."""
    rows = [(i, t, "xx") for i, t in enumerate(ODD_TEXTS)] + [(None, "no name", "xx"), (3, "\n\n", "xx"), (4, "other", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, score string")
