import os

import pytest

#: Texts with odd shapes: null, empty, blank, one word, very long, repeated lines, symbols, other scripts.
ODD_TEXTS = [None, "", " \n\t ", "word", "a b c d", "x " * 30_000, "one two three\n" * 40, "### $$$ <|>",
             "Ünï cödé “quotes” 漢字かな nbsp", "line one\n\nline three\r\nline four", "a\x0bb\x0cc\x1fd"]


@pytest.fixture()
def odd_docs(spark):
    """Odd texts, a null id, repeated rows, and columns whose names could clash with an operator's own."""
    rows = [(i, t, "s" if i % 2 else None, 1, "x", 2) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id " * 60, "s", 1, "x", 2), rows[6], rows[6]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept int, class_id string, size int")


@pytest.fixture()
def documents(spark):
    """Documents of the smallest data folder."""
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
