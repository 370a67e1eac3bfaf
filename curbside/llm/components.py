"""Groups of linked places within one task."""

from __future__ import annotations

import numpy as np


def join_groups(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked places in one task: afterwards ``parent`` names each place's root."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        parent[np.maximum(x, y)] = np.minimum(x, y)
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]
