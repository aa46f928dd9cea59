"""Helpers of the text operators' tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Folder of public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]
