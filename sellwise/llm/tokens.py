"""Files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path

VOCABULARY = "word_bpe_49k.json"


def tokenizer_file(path: str | None, name: str) -> Path:
    """``path``, or file ``name`` in the folder that TOKENIZER_DIR names."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], name)
