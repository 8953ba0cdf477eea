"""Each job against its DuckDB reference query on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from tideline.plans import  learning, repair
from tideline.plans import reference_sql as ref


CONNECTIONS: dict = {}


def test_sequential_linear_matches_recursive_reference(spark, sf0001):
    """The one-shard SGD and PA-I pass equals a row-by-row recursive query (small tables only)."""
    assert assert_same(learning.linear_sequential(spark, sf0001), duck(sf0001), ref.SEQUENTIAL_LINEAR,
                       tol=1e-9) == 78
