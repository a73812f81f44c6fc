"""Rows with what real tables also hold: nulls, empty and repeated texts, clashing column names."""

from __future__ import annotations

import pytest

#: Made up for these tests.
ODD_ROWS = [
    (1, "The cat sat on the mat and looked at the dog.", "en", "a", 0.5),
    (1, "The cat sat on the mat and looked at the dog.", "en", "a", 0.5),
    (2, None, "en", "a", None),
    (3, "", None, None, 1.0),
    (None, "A text without an id, but with words of its own.", "en", "b", 2.0),
    (4, " \t\n ", "de", "b", 3.0),
    (5, "1234 ... !!! ½²", "de", None, 4.0),
    (6, "THE CAT SAT ON THE MAT AND LOOKED AT THE DOG.", "en", "c", 5.0),
    (7, "wort " * 60_000, "de", "c", 6.0),
    (8, "x" * 300_000, "fr", "c", 7.0),
    (9, "naïve \U0001f600 Ünïcödé 中文字符 <|endoftext|> end", "fr", "", 8.0),
]
SCHEMA = "doc_id long, text string, lang string, source string, score double"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def docs(spark, mid_dir):
    return spark.read.parquet(f"{mid_dir}/documents.parquet")
