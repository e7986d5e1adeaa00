"""The byte-level BPE vocabulary that token operators encode with.

The vocabulary is a file of ranks, one ``base64 rank`` pair a line, in a
folder that every worker can read. Each Python worker loads it once.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def default_folder() -> str:
    """Folder of vocabulary files named by ``TOKENIZER_DIR``."""
    return os.environ["TOKENIZER_DIR"]


def read_ranks(folder: str) -> dict[bytes, int]:
    with open(os.path.join(folder, RANK_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def encoding(folder: str) -> tiktoken.Encoding:
    ranks = read_ranks(folder)
    return tiktoken.Encoding(
        "byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


@cache
def token_sizes(folder: str) -> np.ndarray:
    """Bytes of every token, by id."""
    ranks = read_ranks(folder)
    sizes = np.zeros(len(ranks) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    sizes[len(ranks)] = len(END_OF_TEXT)
    return sizes


def encode(folder: str, text: str) -> np.ndarray:
    """Token ids of the whole text; the end-of-text marker in a text is its special token."""
    return encoding(folder).encode_to_numpy(text, allowed_special="all")
