"""Odd documents that every corpus operator must take."""

import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls in every column, empty, blank and very long texts, and repeated rows."""
    rows = [(1, "Same text here\nand a line", "en", "a", 26), (1, "Same text here\nand a line", "en", "a", 26),
            (2, None, "en", "a", None), (3, "", None, None, 0), (None, " \n\t\n ", "en", "b", 5),
            (None, None, None, None, None), (6, "word " * 30_000, "en", "c", 150_000), (7, "x" * 120_000, "en", "c", 1),
            (8, "ünï çode 漢字 \U0001f600\n\n\x00 end", "de", "b", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
