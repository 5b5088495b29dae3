"""Connected components inside one task."""

from __future__ import annotations

import numpy as np


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge, in place, the sets of ``a[i]`` and ``b[i]``.  ``root[x]`` is the
    smallest member of the set of ``x``, before and after."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root[:] = up
