from __future__ import annotations

import os
from pathlib import Path

import pytest

# Workers start in folders of their own and must find the library.
os.environ["PYTHONPATH"] = f"{Path(__file__).resolve().parents[2]}:{os.environ.get('PYTHONPATH', '')}"


@pytest.fixture(scope="session", autouse=True)
def workers_find_library(spark):
    spark.sparkContext.environment["PYTHONPATH"] = os.environ["PYTHONPATH"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty, repeated, very long, and columns named
    like those the operators use inside."""
    long_text = " ".join(f"word{i % 977} of{i}" for i in range(30_000))
    rows = [
        (1, "The cat sat on the mat today", "en", "a"), (1, "The cat sat on the mat today", "en", "a"),
        (2, "THE CAT sat on the mat today", None, None), (3, None, "en", "b"), (4, "", "de", "b"),
        (5, " \n\t ", None, "a"), (6, long_text, "en", None), (7, long_text + " more", "en", "c"),
        (8, "Ünï cödé 漢字 \U0001f600 ſtraße", "de", "c"), (None, "nobody", "en", "a"),
    ]
    wide = [(*r, 0, "x", 1, "y", 2, True) for r in rows]
    schema = "doc_id bigint, text string, lang string, source string, id int, body string, row int, size string, component int, learn boolean"
    return spark.createDataFrame(wide, schema)
