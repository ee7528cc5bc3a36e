import os

import pyarrow as pa
import pytest

from retainwise.llm import frames

# Texts made up for the tests: empty, blank, one word, repeated, very long, non-ASCII.
ODD_TEXTS = [None, "", " \n ", "one", "one", "word " * 30_000, "Ünïcode ▁ 日本語 😀\x00 tab\t", "a-b.c\n\nA-B.C"]
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def corpus(spark):
    frames.ready(spark)

    def make(texts, sources=None):
        rows = [(i, t, "en", sources[i] if sources else "s", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)
    return make


@pytest.fixture
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture
def odd_texts():
    return pa.array(ODD_TEXTS)
