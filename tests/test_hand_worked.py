"""Small cases worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lexitrace.jobs import measures
from lexitrace.operators.series import sessionize
from lexitrace.plans import learners, progress, reports


def test_rows_of_one_second_share_their_session(spark):
    # Ties at a session's start, sorted either way by an input of many partitions.
    rows = [("a", t, i) for t in (0, 5000, 5000, 5000, 6000, 9000, 9000) for i in range(20)]
    log = spark.createDataFrame(rows, "user_id string, timestamp long, n int").repartition(7)
    for hot_rows in (10**9, 1):
        found = sessionize(log, "user_id", "timestamp", 1800, hot_rows=hot_rows, sample_fraction=1.0)
        starts = {tuple(r) for r in found.select("timestamp", "session_start").distinct().collect()}
        assert starts == {(0, 0), (5000, 5000), (6000, 5000), (9000, 9000)}


def test_first_week_holds_the_whole_cohort_without_nameless_learners(spark):
    day = dt.datetime(2013, 3, 4, 12)
    rows = [("a", day), ("a", day + dt.timedelta(days=7)), ("b", day), (None, day)]
    traces = spark.createDataFrame(rows, "user_id string, created_at timestamp")
    found = {r.week_offset: (r.active_learners, r.cohort_size) for r in reports.weekly_cohort_retention(traces).collect()}
    assert found == {0: (2, 2), 1: (1, 2)}


def test_session_lengths(spark):
    rows = [("a", 0, "de"), ("a", 119, "fr"), ("a", 9000, "de"), ("b", 5, None), (None, 5, "de")]
    log = spark.createDataFrame(rows, "user_id string, timestamp long, learning_language string")
    found = {tuple(r) for r in learners.session_length_distribution(log).collect()}
    assert found == {
        ("de", "practices", 1, 1, 0.5, 0.5),
        ("de", "practices", 2, 1, 0.5, 1.0),
        ("de", "minutes", 0, 1, 0.5, 0.5),
        ("de", "minutes", 1, 1, 0.5, 1.0),
        ("fr", "practices", 2, 1, 1.0, 1.0),
        ("fr", "minutes", 1, 1, 1.0, 1.0),
    }


def test_family_gap_by_exposure(spark):
    rows = [(0, True, False, 4, 2), (0, False, True, 4, 1), (2, True, False, 0, 0), (2, False, False, 9, 9), (None, True, False, 1, 1)]
    schema = (
        "total_times_seen_word long, learning_language_is_germanic boolean, learning_language_is_romance boolean, "
        "session_times_seen_word long, session_times_correct_word long"
    )
    found = sorted(tuple(r) for r in reports.family_gap_by_exposure(spark.createDataFrame(rows, schema)).collect())
    assert found == [(0, 1, 0.5, 1, 0.25, 0.25), (1, 1, None, 0, None, None)]


def test_two_step_normalisation_equals_min_max(spark, small_dir):
    scaled, normalized = measures.minmax_measures(spark, small_dir), measures.normalize_measures(spark, small_dir)
    assert scaled.count() == normalized.count() == measures.zscore_measures(spark, small_dir).count()
    for m in measures.MEASURES:
        a = scaled.agg(F.sum(f"scaled_{m}"), F.min(f"scaled_{m}"), F.max(f"scaled_{m}")).first()
        b = normalized.agg(F.sum(f"normalized_{m}"), F.min(f"normalized_{m}"), F.max(f"normalized_{m}")).first()
        assert all(abs(x - y) < 1e-6 for x, y in zip(a, b))


def test_exposures_until_learned(spark):
    day = 86400
    rows = [
        ("a", "w", 0, 0, 1.0), ("a", "w", 2, day, 1.0), ("a", "w", 2, day, 1.0), ("a", "w", 5, day, 1.0),  # learnt at 2
        ("b", "w", 0, day, 1.0), ("b", "w", 2, day - 1, 1.0), ("b", "w", 3, day, 0.5),  # seen up to 3, not learnt
        ("c", "w", 0, 0, None), ("c", "w", 4, 2 * day, 1.0),  # learnt at 4
        ("d", "w", 1, day, 1.0),  # its start is missing
        (None, "w", 0, day, 1.0),
    ]
    schema = "user_id string, lexeme_id string, total_times_seen_word long, lag_seconds_since_last_practice long, probability_recall_word double"
    traces = spark.createDataFrame(rows, schema).withColumns(
        {"learning_language_is_germanic": F.lit(True), "learning_language_is_romance": F.lit(False)}
    )
    found = sorted(tuple(r)[2:] for r in progress.exposures_until_learned(traces).collect())
    assert [r[:3] for r in found] == [(2, 3, 1), (3, 2, 0), (4, 1, 1)]
    assert [round(r[3], 12) for r in found] == [round(2 / 3, 12), round(2 / 3, 12), 0.0]
