"""Small corpora made up for the tests."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, source string, hash int, row string"


def docs_of(spark, texts, sources=None):
    """Documents numbered from 1, with extra columns whose names operators may use themselves."""
    rows = [(i + 1, t, sources[i] if sources else "a", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def empty(spark, schema=DOCS):
    return spark.createDataFrame([], schema)
