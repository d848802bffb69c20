"""Vocabularies of byte-level BPE tokenizers."""

from __future__ import annotations

import base64
import os


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a local file with a line ``base64 rank`` for each."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_vocabulary() -> str:
    """The general 50k vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
