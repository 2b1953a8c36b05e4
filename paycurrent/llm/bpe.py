"""Byte-level BPE encoding from a published rank file."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

# Split pattern and special token that belong to the 50k byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=4)
def load_encoding(ranks: str) -> tiktoken.Encoding:
    """The encoding of a rank file (lines of a base64 token and its id), loaded once per process."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks), pat_str=PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL)
