"""Join helpers: broadcast a dimension only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are shipped to every task instead of
# shuffling the fact table; larger ones go through a shuffle join.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; stops counting past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it passes the size check, else unchanged
    (Spark then shuffles both sides, with adaptive skew handling)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
