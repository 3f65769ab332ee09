"""Weighted MinHash signatures by throwing darts (DartMinHash).

Every element owns a strip of the plane, weight upwards and rank to the right,
on which hashing scatters darts, one per unit of area on average. A set covers
its element's strip up to the element's weight and to a rank of ``t`` over the
set's total weight, so it meets about ``t`` darts however large it is. Each
dart names one of ``k`` coordinates; a coordinate keeps its dart of lowest
rank. Two sets agree in a coordinate with a probability equal to their
weighted Jaccard similarity.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from lifemart.llm.words import mix

#: Ranks below this lie in one cell; the following cells double in width.
FIRST_CELL = 2.0**-6
EMPTY = np.uint64(0)


@cache
def _poisson_steps(area: float) -> np.ndarray:
    """Cumulative Poisson probabilities for a cell of ``area``."""
    most = int(area + 12 * area**0.5 + 20)
    logs = np.cumsum(np.concatenate([[-area], np.log(area) - np.log(np.arange(1, most))]))
    return np.cumsum(np.exp(logs))


def _uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).astype(float) * 2.0**-53


def _darts(elements: np.ndarray, cell: int, area: float) -> tuple[np.ndarray, np.ndarray]:
    """Index of the element and hash of every dart in cell number ``cell`` of ``elements``."""
    seeds = mix(elements + np.uint64((2 * cell + 1) * 0x9E3779B97F4A7C15 % 2**64))
    counts = np.searchsorted(_poisson_steps(area), _uniform(seeds), side="right")
    owner = np.repeat(np.arange(len(elements)), counts)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return owner, mix(seeds[owner] + (turn.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))


def signatures(elements: np.ndarray, weights: np.ndarray, sets: np.ndarray, count: int, k: int) -> np.ndarray:
    """Signatures of ``count`` sets at once, one row of ``k`` dart hashes each.

    ``elements`` are evenly spread 64-bit hashes with positive ``weights``;
    ``sets`` gives the row that each belongs to. A coordinate that no dart hits,
    about one in 1300 for k = 64 and all of an empty set, is ``EMPTY``.
    """
    total = np.bincount(sets, weights, count)
    with np.errstate(divide="ignore"):
        reach = (k * (np.log(k) + 3) / total)[sets]
    owners, hashes, ranks = [], [], []
    high_weight = float(weights.max(initial=0))
    low_w, width_w, row = 0.0, 1.0, 0
    while low_w < high_weight:
        low_r, width_r, column = 0.0, FIRST_CELL, 0
        while (inside := np.flatnonzero((weights > low_w) & (reach > low_r))).size:
            owner, dart = _darts(elements[inside], 64 * row + column, width_w * width_r)
            owner = inside[owner]
            rank = low_r + width_r * _uniform(mix(dart + np.uint64(1)))
            height = low_w + width_w * _uniform(mix(dart + np.uint64(2)))
            hit = (height < weights[owner]) & (rank < reach[owner])
            owners.append(owner[hit]), hashes.append(dart[hit]), ranks.append(rank[hit])
            low_r, width_r, column = low_r + width_r, low_r + width_r, column + 1
        low_w, width_w, row = low_w + width_w, low_w + width_w, row + 1
    out = np.full(count * k, EMPTY)
    if owners:
        owner, dart = np.concatenate(owners), np.concatenate(hashes)
        last = np.argsort(-np.concatenate(ranks), kind="stable")  # the lowest rank is written last
        owner, dart = owner[last], dart[last]
        out[sets[owner] * k + (mix(dart + np.uint64(3)) % np.uint64(k)).astype(np.int64)] = dart
    return out.reshape(count, k)
