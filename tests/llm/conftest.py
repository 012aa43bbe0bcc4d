from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents (doc_id, text) from a list of texts or of pairs."""

    def build(rows):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame(pairs, "doc_id long, text string")

    return build


@pytest.fixture(scope="session")
def ranks_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
