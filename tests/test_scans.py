"""Analyses that count the log in several ways read it once."""

from __future__ import annotations

import pytest

from lexitrace.jobs import grammar, reports
from lexitrace.jobs.common import source
from lexitrace.operators.quality import deduplicate, repeated_rows
from lexitrace.operators.staging import with_next_recall
from lexitrace.plans.learners import latest_series_state
from lexitrace.session import READ_BYTES, READ_BYTES_CONF, compute_once


@pytest.mark.parametrize("job", [grammar.lexeme_dimension, grammar.modifier_accuracy, reports.weekly_cohort_retention])
def test_the_log_is_read_once(spark, small_dir, job):
    result = job(spark, small_dir)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "learning_language" in line]
    assert len(scans) == 1


def test_tasks_read_small_pieces_unless_told_otherwise(spark, small_dir):
    session = spark.newSession()
    source(session, small_dir, "practice_log")
    assert session.conf.get(READ_BYTES_CONF) == READ_BYTES
    session.conf.set(READ_BYTES_CONF, "1m")
    source(session, small_dir, "practice_log")
    assert session.conf.get(READ_BYTES_CONF) == "1m"


def test_rows_computed_once_are_split_into_files(spark, monkeypatch):
    monkeypatch.setattr("lexitrace.session.ROWS_PER_FILE", 10)
    stored = compute_once(spark.range(25).coalesce(1))
    assert sorted(r.id for r in stored.collect()) == list(range(25))
    assert len(stored.inputFiles()) == 3


@pytest.mark.parametrize("operator", [deduplicate, repeated_rows])
def test_copies_are_not_grouped_where_the_log_is_read(spark, small_dir, operator):
    # A piece of a file can be large, and grouping it would hold all of it in memory.
    assert "Aggregate" not in _steps_before_the_first_shuffle(operator(source(spark, small_dir, "practice_log")))


def _steps_before_the_first_shuffle(df):
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


def test_latest_practices_are_not_sorted_where_the_log_is_read(spark, small_dir):
    before = _steps_before_the_first_shuffle(latest_series_state(source(spark, small_dir, "practice_log")))
    assert "Aggregate" not in before and "Sort" not in before


def test_series_are_sorted_by_number_first(spark, small_dir):
    plan = with_next_recall(source(spark, small_dir, "practice_log"))._jdf.queryExecution().executedPlan().toString()
    assert "Sort [_series_hash" in plan
