"""Token ids of byte-level BPE tokenizers, read from their ``tokenizers`` JSON files.

The ids equal those of the ``tokenizers`` library; the merging itself is done
by ``tiktoken``, which needs about a sixth of the time.
"""

from __future__ import annotations

import json

import numpy as np
import tiktoken

#: How such tokenizers split text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class ByteTokenizer:
    """Encodes texts with the vocabulary of ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        alphabet = byte_alphabet()
        ranks = {
            bytes(alphabet[char] for char in token): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special
        }
        self.special = tuple(special)
        self.encoding = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; strings of special tokens in it become those tokens."""
        if any(token in text for token in self.special):
            return np.array(self.encoding.encode(text, allowed_special="all"), np.uint32)
        return self.encoding.encode_to_numpy(text, disallowed_special=())
