"""Shared fixtures of the text-operator tests."""

from __future__ import annotations

import pytest

DOC = "doc_id long, text string, source string, id long, part int, n long"


@pytest.fixture
def documents(spark):
    """Builds documents from (identifier, text) pairs, with extra columns whose
    names also occur inside the operators."""
    def build(rows):
        return spark.createDataFrame([(i, t, None, 5, 3, 1) for i, t in rows], DOC)
    return build
