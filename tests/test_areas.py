"""Division of points into many areas, and the search for the nearest centre behind it."""

from __future__ import annotations

import numpy as np
import pytest
from tideline.operators.nearest import finder


@pytest.mark.parametrize("dims,shift,scale", [(2, 0, 1), (7, -122.4, 1e-3), (64, 0, 1e3), (3, 1e9, 1), (2, 0, 1e200)])
def test_nearest_equals_all_distances(dims, shift, scale):
    rng = np.random.default_rng(dims)
    x = shift + scale * rng.integers(-9, 9, (500, dims))
    centres = shift + scale * rng.integers(-9, 9, (90, dims))
    with np.errstate(over="ignore"):
        full = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    for block in (64, 1 << 20):
        with np.errstate(over="ignore"):
            slot, dist = finder(block)(x, centres)
        assert (slot == full.argmin(axis=1)).all() and (dist == full.min(axis=1)).all()


def _spread(x, centres):
    return finder()(x, centres)[1].sum()
