"""Half-lives against a dense search over the whole range.  Small practice rows are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from lexitrace.jobs.common import traces
from lexitrace.plans import half_life

TRACES = """user_id string, lexeme_id string, created_at timestamp, created_date date, probability_recall_word double,
    lag_days_since_last_practice double, time_decay_factor double"""


def squared_error(rows, half_lives):
    recall, lag = (np.array(v)[:, None] for v in zip(*rows))
    return ((recall - 2 ** (-lag / np.asarray(half_lives))) ** 2).sum(axis=0)


def dense(rows):
    return squared_error(rows, np.exp(np.linspace(np.log(1 / 96), np.log(274), 40_001))).min()


def trace(user, word, recall, lag, day=1):
    at = dt.datetime(2013, 3, day, 12)
    return (user, word, at, at.date(), recall, lag, None if lag is None else float(np.exp(-lag)))


@pytest.fixture(scope="module")
def fitted(spark):
    rng = np.random.default_rng(2)
    words = {
        # Two dips: many short lags that are half forgotten, and long ones that are not.
        "dips": [(0.5, 0.02)] * 9 + [(1.0, 0.02)] * 2 + [(0.55, 30.0)] * 8,
        "exact": [(2 ** (-t / 3), t) for t in (0.5, 1.0, 7.0)],
        "always": [(1.0, 400.0)] * 3,
        "never": [(0.0, 0.001), (0.0, 5.0)],
        "at once": [(0.5, 0.0), (1.0, 0.0)],
        "busy": list(zip(rng.random(5000).tolist(), rng.exponential(3, 5000).tolist())),
        "outside": [(1.5, 2.0), (-0.5, 3.0), (0.2, 1.0)],
    }
    rows = [trace("u", w, *r) for w, practices in words.items() for r in practices]
    rows += [trace("u", "unknown", None, 1.0), trace("u", "unknown", 1.0, -1.0), trace("u", "unknown", 1.0, None), trace("u", None, 1.0, 1.0)]
    return words, spark.createDataFrame(rows, TRACES).repartition(5)


def test_fits_reach_the_least_error(fitted):
    words, df = fitted
    found = {r.word: r.half_life_days for r in half_life.fit_half_lives(df, df.lexeme_id).collect()}
    assert set(found) == set(words)
    for word, rows in words.items():
        assert 1 / 96 <= found[word] <= 274
        assert squared_error(rows, [found[word]])[0] <= dense(rows) * 1.001 + 1e-6, word


def test_reviews_are_due_one_half_life_after_the_last_practice(spark):
    rows = [trace("a", "w", 0.5, 2.0, day=3), trace("a", "w", 0.5, 2.0), trace("b", "w", 0.5, 2.0), trace("b", "x", None, 1.0), trace(None, "w", 0.5, 2.0)]
    found = {(r.user_id, r.lexeme_id): r for r in half_life.lexeme_review_schedule(spark.createDataFrame(rows, TRACES)).collect()}
    assert set(found) == {("a", "w"), ("b", "w"), ("b", "x")}
    due = found["a", "w"]
    assert due.half_life_days == pytest.approx(2, abs=0.01)
    assert abs((due.review_at - due.last_practice_at).total_seconds() - due.half_life_days * 86400) < 1
    assert found["b", "x"].half_life_days is None and found["b", "x"].review_at is None


def test_comparison_learns_nothing_from_later_practice(spark):
    train = [trace("a", "w", 0.5, 2.0), trace("a", "w", 0.25, 4.0), trace("b", "v", 0.5, 8.0)]
    test = [trace("a", "w", 0.5, 2.0, day=11), trace("a", "new", 1.0, 3.0, day=12)]
    row = half_life.recall_model_comparison(spark.createDataFrame(train + test, TRACES)).first()
    common = row.common_half_life_days
    assert squared_error([(0.5, 2.0), (0.25, 4.0), (0.5, 8.0)], [common])[0] <= dense([(0.5, 2.0), (0.25, 4.0), (0.5, 8.0)]) * 1.001 + 1e-6
    assert (row.train_rows, row.test_rows) == (3, 2)
    assert row.mean_mae == pytest.approx((0.5 - 1.25 / 3 + 1 - 1.25 / 3) / 2)
    assert row.common_half_life_mae == pytest.approx((abs(0.5 - 2 ** (-2 / common)) + 1 - 2 ** (-3 / common)) / 2)
    assert row.word_half_life_mae == pytest.approx((0 + 1 - 2 ** (-3 / common)) / 2, abs=0.002)


def test_later_practice_is_predicted_better_than_by_the_mean(spark, small_dir):
    row = half_life.recall_model_comparison(traces(spark, small_dir)).first()
    assert row.common_half_life_mae < row.mean_mae and row.word_half_life_mae < row.mean_mae


def test_no_practices_give_no_half_lives(spark):
    empty = spark.createDataFrame([], TRACES)
    assert half_life.fit_half_lives(empty, empty.lexeme_id).count() == 0
    assert half_life.lexeme_review_schedule(empty).count() == 0
    assert half_life.recall_model_comparison(empty).first().test_rows == 0
