"""Byte-pair encoding of whole texts with a byte-level vocabulary file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# How byte-level vocabularies split a text before merging. Runs are taken whole (++), so they are never tried again.
WORD_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def merge_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary's tokens as bytes; their ids are also the order in which pairs merge.

    Such files write bytes that are not printable as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()}


@lru_cache(maxsize=1)
def byte_pair_encoder(tokenizer: str) -> Callable[[str], bytes]:
    """An encoder for a byte-level vocabulary file: text in, ids as little-endian 32-bit integers out.

    tiktoken encodes with the file's merges at twice the speed of tokenizers. It
    gives up on runs of about a million blanks before a word; tokenizers takes those texts.
    """
    import tiktoken
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
    with open(tokenizer, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = merge_ranks({t: i for t, i in content["model"]["vocab"].items() if t not in special})
    fast = tiktoken.Encoding("vocabulary file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(text: str) -> bytes:
        try:
            found = fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            found = np.array(Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids)
        return found.astype("<u4").tobytes()

    return ids
