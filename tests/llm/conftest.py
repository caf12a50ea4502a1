"""Small made-up documents shared by the tests."""

from __future__ import annotations

import pytest

DOCS = "doc_id bigint, text string, lang string, score double, hash string"


@pytest.fixture()
def make_docs(spark):
    """Documents from texts, with extra columns whose names operators use inside."""
    def make(*texts, start=0):
        return spark.createDataFrame([(start + i, t, None, None, "x") for i, t in enumerate(texts)], DOCS)
    return make


@pytest.fixture()
def labelled(spark):
    """Documents and labels of the smallest data set."""
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
