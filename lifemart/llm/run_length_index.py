"""Run-length compressed index of a small, repetitive collection of byte strings.

The Burrows-Wheeler transform of copies is a few long runs of equal bytes.
Where a suffix does not begin a run, its longest match with the suffix sorted
before it is one byte shorter than that of the suffix starting one byte
earlier. So match lengths are worked out at the run ends only and follow from
there by counting down along the text.
"""

from __future__ import annotations

import numpy as np


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int32)


class RunLengthIndex:
    """The transform of at most 50,000 ``strings`` with a sample at the start of each run."""

    def __init__(self, strings: list[bytes]):
        joined = b"\0".join([*strings, b""])
        codes = np.frombuffer(joined, np.uint8).astype(np.int64) + len(strings)
        ends = np.cumsum([len(s) + 1 for s in strings]) - 1
        codes[ends] = np.arange(len(strings))  # each string ends with a mark of its own, so matches stop there
        self.starts = np.concatenate([[0], ends[:-1] + 1])
        size = len(codes)
        #: Numbers that are equal where stretches of 1, 2, 4, ... bytes are; from the third on they are ranks.
        self.levels = [codes]
        for step in (1, 2):
            self.levels.append(self._paired(self.levels[-1], step, (len(strings) + 257) ** step))
        self.levels[2] = _ranks(self.levels[2])
        while self.levels[-1].max() + 1 < size:
            step *= 2
            self.levels.append(_ranks(self._paired(self.levels[-1], step, size + 1)))
        self.rank = self.levels[-1]
        self.order = np.empty(size, np.int64)
        self.order[self.rank] = np.arange(size)
        before = codes[self.order - 1]
        self.run_starts = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))

    @staticmethod
    def _paired(values: np.ndarray, step: int, base: int) -> np.ndarray:
        """One number for each value and the one ``step`` places on."""
        paired = values.astype(np.int64) * base
        paired[:-step] += values[step:] + 1
        return paired

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the suffixes at ``a`` and ``b``."""
        length, size = np.zeros(len(a), np.int64), len(self.rank)
        for level in range(len(self.levels) - 1, -1, -1):
            at_a, at_b = np.minimum(a + length, size - 1), np.minimum(b + length, size - 1)
            length[self.levels[level][at_a] == self.levels[level][at_b]] += 1 << level
        return length

    def match_lengths(self) -> np.ndarray:
        """For every position of the joined strings, the longest match that starts anywhere else."""
        size = len(self.rank)
        heads = self.run_starts[self.run_starts > 0]
        sampled = self.order[heads]
        reach = np.zeros(size, np.int64)  # where a match that is known from a sample ends
        reach[sampled] = sampled + self._common(sampled, self.order[heads - 1])
        lengths = np.maximum(np.maximum.accumulate(reach) - np.arange(size), 0)
        lengths[self.order[0]] = 0
        following = np.zeros(size, np.int64)
        following[self.order[:-1]] = lengths[self.order[1:]]
        return np.maximum(lengths, following)
