"""Small corpora that several tests share."""

from __future__ import annotations

import pytest

#: Made-up texts with what real corpora have: copies, repeated lines, symbols, odd white space, nothing at all.
SENTENCE = "the old harbour keeps its boats behind a low wall of grey stone and the tide comes in twice a day "
ODD_TEXTS = [
    (1, SENTENCE * 3),
    (2, SENTENCE * 3 + "again"),
    (3, SENTENCE.upper() * 3),
    (4, None),
    (5, ""),
    (6, "   \n\t "),
    (7, "word"),
    (8, "WORD"),
    (9, "two words"),
    (10, "line one here\nline one here\n\nline two # $ %\r\nline one here"),
    (11, "café \U0001f600 naïve space <b>|&</b>  wide"),
    (12, " ".join(f"w{i}" for i in range(30_000))),
    (13, " ".join(f"w{i}" for i in range(29_990))),
    (14, "Released under the MIT License. mit  license, the Apache-License and GNU General\nPublic License"),
    (None, "a row without any number of its own but with enough words to be compared with others"),
    (None, "a row without any number of its own but with enough words to be compared with others"),
    (16, "repeated row"),
    (16, "repeated row"),
    (17, "x" * 100_000),
]


@pytest.fixture(scope="session")
def odd_texts(spark):
    return spark.createDataFrame(ODD_TEXTS, "doc_id bigint, text string")


@pytest.fixture(scope="session")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


@pytest.fixture(scope="session")
def labels(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/labels.parquet")
