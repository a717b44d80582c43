"""Encoding of texts with a public byte-level vocabulary inside Spark tasks."""

from __future__ import annotations

import base64
import os

import tiktoken

#: How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def vocabulary_path() -> str:
    """The vocabulary's rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file, read where the job starts and sent to the tasks; under a megabyte."""
    with open(path or vocabulary_path(), "rb") as f:
        return f.read()


class Encoder:
    """Encodes texts; the end-of-text string counts as its special token, as in the vocabulary's JSON form."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})

    def ids(self, text: str | None) -> list[int]:
        if not text:
            return []
        if END_OF_TEXT in text:
            return self._encoding.encode(text, allowed_special="all")
        return self._encoding.encode_ordinary(text)
