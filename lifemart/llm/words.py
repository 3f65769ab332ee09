"""Words and word windows of UTF-8 texts, hashed in bulk.

A word is a run of bytes other than the six ASCII white-space characters
(space and 0x09 to 0x0D), which is what ``bytes.split`` returns.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import xxhash

#: Odd multipliers, one for each place in a window, so that a window's hash depends on word order.
_PLACES = np.array([xxhash.xxh3_64_intdigest(bytes([place])) | 1 for place in range(32)], dtype=np.uint64)

#: Bytes of a text that are split into words at once.
_SLICE = 1 << 22


def word_numbers(text: bytes, numbers: Mapping[bytes, int]) -> np.ndarray:
    """What ``numbers`` gives for each word of ``text``.

    A long text is split slice by slice, since a list of its words would take ten times its size.
    """
    parts, begin = [np.empty(0, np.int64)], 0
    while begin < len(text):
        end = text.find(b" ", begin + _SLICE)
        end = end if end >= 0 else len(text)
        words = text[begin:end].split()
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        begin = end
    return np.concatenate(parts)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of ``words``, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all windows of ``width`` consecutive words; empty if there are fewer words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n] * _PLACES[0]
    for place in range(1, width):
        total += hashes[place : place + n] * _PLACES[place]
    return mix(total)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a random number (splitmix64)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
