"""Reproducible samples of a bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(*key: Column) -> Column:
    """A number in (0, 1) that depends on nothing but ``key``."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def bounded_sample(df: DataFrame, size: int, *key: Column) -> DataFrame:
    """About ``size`` rows of ``df``, or all if it has no more, spread over the whole
    table by a hash of ``key``.  Rows with equal keys stay together."""
    rows = df.count()
    return df if rows <= size else df.where(uniform(*key) < size / rows)
