"""Entry points that load uploaded practice files and fold them into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitrace.jobs.common import source
from lexitrace.sources import uploads
from lexitrace.sources.store import write_and_read, write_table


def _loaded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = source(spark, data_dir, "log_lines")
    return uploads.load_uploads(lines)


def load_practice_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploads, store the quarantine and the typed log; returns the stored log.

    Lines are parsed once (persisted) and split into the two outputs.
    """
    parsed = uploads.parse_lines(source(spark, data_dir, "log_lines")).persist()
    try:
        write_table(uploads.quarantined(parsed), "upload_quarantine")
        return write_and_read(uploads.typed_rows(parsed), "uploaded_practice_log")
    finally:
        parsed.unpersist()


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded line the loader refuses, with the reason."""
    return _loaded(spark, data_dir)[1]
