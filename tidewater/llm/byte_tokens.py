"""Byte-level vocabularies from their rank files: one token in base64 and its id per line."""

from __future__ import annotations

import base64

import tiktoken

# How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The one special token beside the ranks, and its id.
END_OF_TEXT = {"<|endoftext|>": 50256}


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_encoding(ranks: dict[bytes, int], special_tokens: dict[str, int] | None = None) -> tiktoken.Encoding:
    """An encoding that knows only the given special tokens; without any, their strings are plain text."""
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special_tokens or {})
