import os

import pytest


def make_docs(spark, texts, sources=None):
    """Documents 0, 1, 2, ... with made-up texts."""
    rows = [(i, t, None, (sources or ["a"] * len(texts))[i], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")


@pytest.fixture
def docs_of(spark):
    return lambda texts, sources=None: make_docs(spark, texts, sources)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
