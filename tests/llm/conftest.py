import os

import pytest

@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents numbered from 0 with the given texts."""

    def make(texts, extra=""):
        rows = [(i, t) for i, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return docs.selectExpr("*", *(f"'own' as `{name}`" for name in extra.split())) if extra else docs

    return make
