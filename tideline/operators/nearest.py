"""Nearest of many centres, in bounded memory.

All squared distances from one matrix product would be fast but inexact, and all
exact ones need rows x centres x width numbers. So the product only rules out
centres that are too far to win, whatever its rounding error, and the few that
are left are measured exactly.
"""

from __future__ import annotations

import numpy as np

# Numbers held at once by each step.
BLOCK = 1 << 20


def finder(block: int = BLOCK):
    """A function (points, centres) -> (position of the nearest centre, squared distance), ties to the first centre.

    It is defined here and not at the top, so that tasks receive it by value and need only NumPy.
    """
    def nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, (k, dims) = len(x), centres.shape
        best, least = np.zeros(n, dtype=np.int64), np.full(n, np.inf)
        norms = np.einsum("ij,ij->i", centres, centres)
        for start in range(0, n, max(1, block // max(k, dims))):
            part = x[start:start + max(1, block // max(k, dims))]
            with np.errstate(over="ignore", invalid="ignore"):
                own = np.einsum("ij,ij->i", part, part)
                rough = norms[None, :] - 2.0 * (part @ centres.T)
                error = 8.0 * (dims + 4) * np.finfo(float).eps * (own + norms.max())
                # Written so that a product that overflowed rules nothing out.
                rows, cols = np.nonzero(~(rough > (rough.min(axis=1) + error)[:, None]))
            for at in range(0, len(rows), max(1, block // dims)):
                r, c = rows[at:at + max(1, block // dims)], cols[at:at + max(1, block // dims)]
                diff = part[r] - centres[c]
                dist = (diff * diff).sum(axis=1)
                order = np.lexsort((c, dist, r))
                first = order[np.r_[True, r[order][1:] != r[order][:-1]]]
                wins = first[(dist[first] < least[start + r[first]])]
                best[start + r[wins]], least[start + r[wins]] = c[wins], dist[wins]
        return best, least

    return nearest
