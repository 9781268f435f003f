"""Entry points that build and store the eight marts and the tables they read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitrace.jobs.common import log_fingerprint, source, staged_log, traces
from lexitrace.operators.staging import stage_modifiers as _stage_modifiers
from lexitrace.operators.staging import stage_parts_of_speech as _stage_pos
from lexitrace.plans import marts
from lexitrace.sources.store import publish_view, write_and_read


def load_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the language dimension with its declared types."""
    return write_and_read(source(spark, data_dir, "languages"), "languages")


def load_language_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the language distances as given, one direction per pair."""
    return write_and_read(source(spark, data_dir, "language_distances"), "language_distances")


def stage_practice_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged native-English log, published as a view."""
    return publish_view(staged_log(spark, data_dir), "stg_practice_log")


def stage_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modifier lookup under analytic names, published as a view."""
    return publish_view(_stage_modifiers(source(spark, data_dir, "lexeme_modifiers")), "stg_modifiers")


def stage_parts_of_speech(spark: SparkSession, data_dir: str) -> DataFrame:
    """The part-of-speech lookup under analytic names, published as a view."""
    return publish_view(_stage_pos(source(spark, data_dir, "parts_of_speech")), "stg_parts_of_speech")


def build_learning_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the learning traces; returns the stored table."""
    return write_and_read(traces(spark, data_dir), "learning_traces", fingerprint=log_fingerprint(spark, data_dir))


def _mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return write_and_read(marts.MARTS[name](traces(spark, data_dir)), name)


def mart_session_learning_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "session_learning_rate")


def mart_historical_learning_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "historical_learning_rate")


def mart_forgetting_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "forgetting_rate")


def mart_session_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "session_effectiveness")


def mart_lexeme_familiarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "lexeme_familiarity")


def mart_daily_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "daily_analysis")


def mart_hourly_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "hourly_analysis")


def mart_session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "session_activity")
