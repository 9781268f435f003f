"""Entry points of the learning measures rescaled over the whole table, row by row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lexitrace.jobs.common import traces
from lexitrace.operators import scaling
from lexitrace.session import checkpoint_root

ROW = ["trace_id", "user_id", "lexeme_id", "created_at"]
MEASURES = [
    "session_learning_rate",
    "history_learning_rate",
    "forgetting_rate",
    "time_effectiveness_since_last_practice",
    "lexeme_familiarity",
]


def _rescaled(rows: DataFrame, rescale: Callable[..., DataFrame], prefix: str) -> DataFrame:
    checkpoint_root(rows.sparkSession)
    # The scale is found and applied in two passes; the traces are built for the first only.
    stored = rows.select(*ROW, *MEASURES).checkpoint()
    return rescale(stored, MEASURES, prefix=prefix).drop(*MEASURES)


def zscore_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure in standard deviations from its mean."""
    return _rescaled(traces(spark, data_dir), scaling.zscore, "standardized_")


def minmax_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure between its smallest (0) and largest (1) value."""
    return _rescaled(traces(spark, data_dir), scaling.min_max, "scaled_")


def normalize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure as a z-score, then rescaled to 0 to 1."""
    return _rescaled(traces(spark, data_dir), scaling.normalize, "normalized_")
