"""Order and common beginnings of the suffixes of sequences held in numpy arrays."""

from __future__ import annotations

import numpy as np

from touchline.llm.words import Stretches


def suffix_array(values: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``values`` in the order of what follows them, compared over ``depth`` values at
    least. Each turn doubles the length compared."""
    order = np.argsort(values, kind="stable")
    rank = np.empty(len(values), dtype=np.int64)
    new = values[order]
    rank[order] = np.concatenate([[0], np.cumsum(new[1:] != new[:-1])])
    known = 1
    while known < depth and len(values) and rank.max() < len(values) - 1:
        after = np.concatenate([rank[known:] + 1, np.zeros(min(known, len(rank)), dtype=np.int64)])
        new = rank * (len(rank) + 1) + after
        order = np.argsort(new, kind="stable")
        rank[order] = np.concatenate([[0], np.cumsum(new[order][1:] != new[order][:-1])])
        known *= 2
    return order


def common_length(a: Stretches, at: np.ndarray, b: Stretches, bt: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many values two suffixes have in common, ``most`` at most."""
    length = np.zeros(len(at), dtype=np.int64)
    step = 1 << int(most.max(initial=0)).bit_length()
    while step:
        longer = length + step
        fits = np.flatnonzero(longer <= most)
        same = a(at[fits], at[fits] + longer[fits]) == b(bt[fits], bt[fits] + longer[fits])
        length[fits[same]] = longer[fits[same]]
        step >>= 1
    return length
