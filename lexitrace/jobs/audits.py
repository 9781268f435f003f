"""Entry points of the data-quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitrace.jobs.common import source, staged_log
from lexitrace.operators.quality import deduplicate, failed_rows, null_counts, repeated_rows
from lexitrace.plans import audits
from lexitrace.sources.store import publish_view, write_and_read


def _checked_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = ["lexeme_modifiers", "parts_of_speech", "languages", "language_distances"]
    return {name: source(spark, data_dir, name) for name in names}


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 declared checks on the lookups and seeds; failures are reported, not raised."""
    return audits.quality_report(_checked_tables(spark, data_dir))


def failed_check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows behind every failure of the quality report, to be corrected."""
    return failed_rows(_checked_tables(spark, data_dir), audits.DEFAULT_CHECKS)


def null_counts_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column of the raw log: the not-null check applied to the fact table."""
    return null_counts(source(spark, data_dir, "practice_log"), audits.null_counts_columns())


def repeated_trace_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.repeated_trace_ids(staged_log(spark, data_dir))


def unexpected_language_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unexpected_language_codes(
        source(spark, data_dir, "practice_log"), source(spark, data_dir, "languages")
    )


def validate_practice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the quarantined rows and publish the valid ones for staging."""
    quarantined, valid = audits.validate_practice_rows(source(spark, data_dir, "practice_log"))
    publish_view(valid, "valid_practice_log")
    return write_and_read(quarantined, "practice_log_quarantine")


def lag_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.lag_consistency(source(spark, data_dir, "practice_log"))


def refresh_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.refresh_row_audit(source(spark, data_dir, "practice_log"), source(spark, data_dir, "languages"))


def calendar_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.calendar_misses(source(spark, data_dir, "practice_log"), source(spark, data_dir, "languages"))


def repeated_practice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_rows(source(spark, data_dir, "practice_log"))


def dedupe_practice_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log with exact repeated rows removed."""
    return write_and_read(deduplicate(source(spark, data_dir, "practice_log")), "practice_log_deduplicated")
