"""Aggregate building blocks shared by the summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pooled_ratio(numerator: str, denominator: str) -> Column:
    """Ratio of sums (not a mean of ratios); NULL when the denominator sums to 0 or NULL."""
    return F.try_divide(F.sum(numerator).cast("double"), F.sum(denominator).cast("double"))


def totals(cols: dict[str, str]) -> list[Column]:
    """``sum`` of each input column under its output name; NULL when all are NULL."""
    return [F.sum(c).alias(name) for c, name in cols.items()]


def distinct_count(col: str) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(col)


def practice_stats(seen: str, correct: str, *, with_learners: bool = True, user: str = "user_id") -> list[Column]:
    """The usual volume and accuracy columns: practices, learners, seen, correct, accuracy."""
    cols = [F.count(F.lit(1)).alias("practices")]
    if with_learners:
        cols.append(F.count_distinct(user).alias("learners"))
    cols += [
        F.sum(seen).alias("seen"),
        F.sum(correct).alias("correct"),
        pooled_ratio(correct, seen).alias("accuracy"),
    ]
    return cols
