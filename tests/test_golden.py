"""A ten-row practice log whose features and marts were worked out by hand.

The rows are made up for the test; each exercises one case: a successor
that is filtered out, a zero lag, a NULL lag, a row outside the calendar,
a language outside the dimension, and a language whose measure is all NULL.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lexitrace.operators.staging import stage_practice_log
from lexitrace.operators.traces import learning_traces
from lexitrace.sources.calendar import date_dimension
from lexitrace.sources.tables import PRACTICE_LOG_SCHEMA, languages

# p_recall, timestamp, delta, user, learning, ui, lexeme, h_seen, h_correct, s_seen, s_correct
ROWS = [
    (1.0, 1362132000, 7200, "u1", "de", "en", "a", 4, 3, 2, 2),
    (0.5, 1362133800, 1800, "u1", "de", "en", "a", 6, 5, 2, 1),
    (0.0, 1362220200, 86400, "u1", "de", "es", "a", 8, 6, 1, 0),
    (0.75, 1362306600, 7200, "u1", "de", "en", "a", 9, 6, 4, 3),
    (0.25, 1362182399, 0, "u2", "fr", "en", "b", 0, 0, 4, 1),
    (1.0, 1362182400, 172800, "u2", "fr", "en", "b", 4, 1, 0, 0),
    (0.5, 1362132000, None, "u2", "fr", "en", "c", 2, 1, 2, 1),
    (1.0, 1388534400, 3600, "u2", "fr", "en", "c", 4, 2, 1, 1),
    (1.0, 1362132000, 3600, "u3", "nl", "en", "d", 1, 1, 1, 1),
    (1.0, 1362132000, 3600, "u4", "it", "en", "e", 3, 3, 0, 0),
]


@pytest.fixture(scope="module")
def golden_log(spark):
    rows = [(p, t, d, u, ll, ui, lx, lx, hs, hc, ss, sc) for (p, t, d, u, ll, ui, lx, hs, hc, ss, sc) in ROWS]
    return spark.createDataFrame(rows, PRACTICE_LOG_SCHEMA)


@pytest.fixture(scope="module")
def golden_traces(spark, golden_log):
    staged = stage_practice_log(golden_log)
    return learning_traces(staged, languages(spark), date_dimension(spark)).cache()


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-6


def test_staged_features(golden_log):
    staged = stage_practice_log(golden_log).withColumn("_ts", F.unix_seconds("created_at"))
    got = {(r.user_id, r.lexeme_id, r._ts): r for r in staged.collect()}
    assert len(got) == 9
    expected = {
        ("u1", "a", 1362132000): (0.75, 1.0, 1.609438, 0.112588, 0.920044, -0.25),
        ("u1", "a", 1362133800): (0.833333, 0.5, 1.94591, 0.066701, 0.979382, -0.5),
        ("u1", "a", 1362306600): (0.666667, 0.75, 2.302585, 0.084441, 0.920044, None),
        ("u2", "b", 1362182399): (None, 0.25, 0.0, None, 1.0, 0.75),
        ("u2", "b", 1362182400): (0.25, None, 1.609438, 0.082919, 0.135335, None),
        ("u2", "c", 1362132000): (0.5, 0.5, 1.098612, None, None, None),
        ("u2", "c", 1388534400): (0.5, 1.0, 1.609438, 0.122116, 0.959189, None),
        ("u3", "d", 1362132000): (1.0, 1.0, 0.693147, 0.122116, 0.959189, None),
        ("u4", "e", 1362132000): (1.0, None, 1.386294, 0.122116, 0.959189, None),
    }
    for key, values in expected.items():
        r = got[key]
        actual = (
            r.history_learning_rate,
            r.session_learning_rate,
            r.lexeme_familiarity,
            r.time_effectiveness_since_last_practice,
            r.time_decay_factor,
            r.forgetting_rate,
        )
        assert all(_close(a, e) for a, e in zip(actual, values)), (key, actual, values)
    first = got[("u1", "a", 1362132000)]
    assert first.trace_id == "u1a7200"
    assert first.language_pair_code == "en-de"
    assert first.created_time == "10:00:00"
    assert first.created_date == dt.date(2013, 3, 1)


def test_traces_keep_expected_rows(golden_traces):
    kept = sorted((r.user_id, r.lexeme_id, r.probability_recall_word) for r in golden_traces.collect())
    assert kept == sorted(
        [("u1", "a", 1.0), ("u1", "a", 0.5), ("u1", "a", 0.75), ("u2", "b", 0.25), ("u2", "b", 1.0),
         ("u2", "c", 0.5), ("u4", "e", 1.0)]
    )
    assert len(golden_traces.columns) == 42


def _by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_calendar_edges(spark):
    cal = date_dimension(spark, "2013-01-01", "2013-12-31")
    assert cal.count() == 364
    last = cal.where(F.col("date_day") == "2013-12-30").first()
    assert last.day_of_week == 2 and last.day_of_week_name == "Monday" and last.week_of_year == 52
    with pytest.raises(ValueError):
        date_dimension(spark, "2013-02-01", "2013-01-01")
