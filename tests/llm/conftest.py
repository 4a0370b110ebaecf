"""Rows for the text operators' tests: small tables with odd rows."""

from __future__ import annotations

import pytest

# Made up for the tests.
PROSE = "the quick brown fox jumps over the lazy dog while seven small birds watch from an old stone wall near the river bank "


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with nulls, repeats, a very long text and columns whose names the operators use themselves."""
    rows = [
        (1, PROSE * 3, "a", 1), (2, PROSE * 3, "a", 2), (3, PROSE * 3 + "indeed", "b", 3), (4, None, None, 4), (5, "", "b", 5), (6, "two words", "b", 6),
        (7, "two words", None, 7), (7, "two words", None, 7), (8, "x" * 50_000 + " " + "y z " * 40_000, "a", None), (None, PROSE, "a", 9),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, unit long")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
