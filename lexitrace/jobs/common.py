"""Shared inputs of the job entry points: source tables and the default traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitrace.operators.staging import stage_practice_log
from lexitrace.operators.traces import learning_traces
from lexitrace.session import read_small_pieces, use_utc
from lexitrace.sources import tables
from lexitrace.sources.calendar import DEFAULT_END, DEFAULT_START, date_dimension
from lexitrace.sources.store import input_fingerprint

DEFAULT_NATIVE = "en"


def source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    read_small_pieces(use_utc(spark))
    return tables.read_source(spark, data_dir, name)


def log_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Identifies what the default traces are built from: log, languages and parameters."""
    paths = [tables.table_file(data_dir, name) for name in ("practice_log", "languages")]
    return input_fingerprint(spark, paths, {"native": DEFAULT_NATIVE, "start": DEFAULT_START, "end": DEFAULT_END})


def staged_log(spark: SparkSession, data_dir: str, native: str | None = DEFAULT_NATIVE) -> DataFrame:
    return stage_practice_log(source(spark, data_dir, "practice_log"), native)


def traces(
    spark: SparkSession,
    data_dir: str,
    native: str | None = DEFAULT_NATIVE,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    raw: DataFrame | None = None,
) -> DataFrame:
    """The learning traces of one cohort, built from the raw log (not stored)."""
    use_utc(spark)
    log = raw if raw is not None else source(spark, data_dir, "practice_log")
    return learning_traces(
        stage_practice_log(log, native),
        source(spark, data_dir, "languages"),
        date_dimension(spark, start, end),
    )
