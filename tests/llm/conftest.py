from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made up for the tests: null, empty, blank, short, repeated, very long and mixed texts."""
    base = " ".join(f"word{i}" for i in range(60))
    return [
        None, "", " \t\n", "one", "One two  three", "one two three", base, base.upper(), base + " more",
        base.replace("word30 ", ""), "x" * 30_000, "spam " * 5_000, "Él dijo: ¡hola! ß İ <|endoftext|> don't 12.5\x1c\xa0a",
    ]
