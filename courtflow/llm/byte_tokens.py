"""Byte-level byte-pair vocabularies stored as ranks of byte strings."""

from __future__ import annotations

import base64

import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPECIAL_TOKENS = {"<|endoftext|>": 50256}  # of the vocabulary of 50,257 ids, whose file of ranks leaves it out


def byte_ranks(path: str) -> dict[bytes, int]:
    """The ids of all tokens by their bytes."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_encoding(ranks: dict[bytes, int], special_tokens: dict[str, int] | None = None) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special_tokens or {})
