"""Column expressions over fixed-length feature arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def element(features, j: int) -> Column:
    """Element j (zero-based) of an array column."""
    features = F.col(features) if isinstance(features, str) else features
    return features[j]


def double_array(cols) -> Column:
    """ARRAY<DOUBLE> of columns, keeping nulls as null elements."""
    return F.array(*[(F.col(c) if isinstance(c, str) else c).cast("double") for c in cols])


def all_finite(features) -> Column:
    """True when the array is non-null and every element is a finite number."""
    features = F.col(features) if isinstance(features, str) else features
    return features.isNotNull() & F.forall(
        features, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))


def finite(c) -> Column:
    """True when the value is non-null, not NaN and not infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
