"""Rows that every operator must handle, and public tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

LONG = "word " * 30_000 + "end"
#: Made-up texts: null, empty, blank, repeated, very long, and odd white space and letters.
ODD_TEXTS = [None, "", "  \n\t ", "One two  three four", "One two  three four", "x", LONG,
             "don't 5's \x1c y\xa0 z  é.  Ä\r\n日本", " lead and trail "]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts, two rows with one id, a null source, and columns named like results."""
    rows = [(i, text, None if i == 3 else f"s{i % 2}", -1, "old", 7) for i, text in enumerate(ODD_TEXTS)]
    rows.append((8, ODD_TEXTS[8], "s0", -1, "old", 7))
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, size long, fingerprint string, copies int").repartition(3)


@pytest.fixture(scope="session")
def tokenizers_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
