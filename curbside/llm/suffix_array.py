"""Suffix array of a sequence of small integers by induced sorting, and its common prefixes."""

from __future__ import annotations

import numpy as np


def _induce(text: list[int], smaller: list[bool], sizes: np.ndarray, leftmost: list[int]) -> list[int]:
    """Sort all suffixes, given the leftmost-smaller ones in order.

    A suffix that is larger than its successor belongs at the front of its first symbol's bucket, in
    the order of the successors; one scan to the right places all of these. A scan to the left
    then places the smaller ones from the back of each bucket.
    """
    ends = np.cumsum(sizes)
    order = [-1] * len(text)
    tail = ends.tolist()
    for i in reversed(leftmost):
        tail[text[i]] -= 1
        order[tail[text[i]]] = i
    head = (ends - sizes).tolist()
    for i in order:
        if i > 0 and not smaller[i - 1]:
            symbol = text[i - 1]
            order[head[symbol]] = i - 1
            head[symbol] += 1
    tail = ends.tolist()
    for at in range(len(order) - 1, -1, -1):
        i = order[at]
        if i > 0 and smaller[i - 1]:
            symbol = text[i - 1]
            tail[symbol] -= 1
            order[tail[symbol]] = i - 1
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in order.

    ``text`` holds integers from 0 up to about its length; its last symbol must be 0 and occur only there.
    """
    n = len(text)
    if n < 3:
        return np.arange(n)[::-1]
    # A suffix is smaller than its successor if the next symbol that differs is larger.
    step = np.sign(np.diff(text))
    changes = np.where(step != 0, np.arange(n - 1), n - 2)
    smaller = np.append(step[np.minimum.accumulate(changes[::-1])[::-1]] > 0, True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    symbols, types, sizes = text.tolist(), smaller.tolist(), np.bincount(text)
    order = np.array(_induce(symbols, types, sizes, leftmost.tolist()))
    # Number the leftmost-smaller substrings by rank; equal substrings get equal numbers.
    place = np.full(n, -1)
    place[leftmost] = np.arange(len(leftmost))
    ranked = place[order]
    ranked = ranked[ranked >= 0].tolist()
    bounds = [*leftmost.tolist(), n]
    names, name, previous = np.zeros(len(leftmost), np.int64), -1, None
    for k in ranked:
        current = symbols[bounds[k] : bounds[k + 1] + 1]
        name += current != previous
        names[k], previous = name, current
    if name + 1 < len(leftmost):
        ranked = suffix_array(names)
    return np.array(_induce(symbols, types, sizes, leftmost[ranked].tolist()))


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """For each position, whether the ``length`` symbols from there also start elsewhere in ``text``.

    Common prefixes with the preceding suffix are computed in text order, where each is at most one
    shorter than the one before.
    """
    order = suffix_array(text)
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    symbols, common = text.tolist(), 0
    repeated = np.zeros(len(text), bool)
    for i, j in enumerate(before.tolist()):
        if j >= 0:
            while common < length and symbols[i + common] == symbols[j + common]:
                common += 1
            if common == length:
                repeated[i] = repeated[j] = True
        common = max(common - 1, 0)
    return repeated
