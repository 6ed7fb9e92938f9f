"""Helpers to build small tables of documents."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a table of documents from texts; their ids count up from 0."""

    def make(texts, langs=None, sources=None):
        rows = [
            (i, t, (langs or ["en"] * len(texts))[i], (sources or ["a", "b"] * len(texts))[i], len(t or "")) for i, t in enumerate(texts)
        ]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def tokenizer_file():
    """Reads a tokenizer file as text."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture
def words():
    """Makes a run of random words, the same for the same seed."""
    return lambda seed, n, vocabulary=400: " ".join(f"w{random.Random(f'{seed}-{i}').randrange(vocabulary)}" for i in range(n))
