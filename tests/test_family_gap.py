"""The adjusted family gap equals a fit over all rows in memory."""

from __future__ import annotations

import numpy as np
import pytest

from lexitrace.jobs import reports
from lexitrace.jobs.common import traces
from lexitrace.plans.family_gap import adjusted_family_gap

SCHEMA = (
    "user_id string, learning_language_is_germanic boolean, learning_language_is_romance boolean, "
    "lexeme_familiarity double, lag_seconds_since_last_practice long, probability_recall_word double"
)


def fit_in_memory(frame):
    """Gap and clustered standard error from the whole design matrix."""
    lag = np.log1p(frame.lag_seconds_since_last_practice)
    x = np.column_stack([np.ones(len(frame)), frame.learning_language_is_germanic, frame.lexeme_familiarity, lag]).astype(float)
    fit, *_ = np.linalg.lstsq(x, frame.probability_recall_word, rcond=None)
    scores = x * (frame.probability_recall_word.to_numpy() - x @ fit)[:, None]
    sums = np.stack([scores[(frame.user_id == u).to_numpy()].sum(axis=0) for u in frame.user_id.unique()])
    bread = np.linalg.inv(x.T @ x)
    return fit[1], np.sqrt((bread @ sums.T @ sums @ bread)[1, 1])


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_equals_a_fit_in_memory(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    frame = traces(spark, data_dir).select(*[c.split()[0] for c in SCHEMA.split(", ")]).toPandas()
    frame = frame[frame.learning_language_is_germanic != frame.learning_language_is_romance]
    frame = frame.dropna()
    frame = frame[frame.probability_recall_word.between(0, 1) & (frame.lag_seconds_since_last_practice >= 0)]
    gap, error = fit_in_memory(frame)
    found = reports.adjusted_family_gap(spark, data_dir).first()
    means = frame.groupby("learning_language_is_germanic").probability_recall_word.mean()
    assert (found.practices, found.learners) == (len(frame), frame.user_id.nunique())
    assert found.raw_gap == pytest.approx(means[True] - means[False], rel=1e-9)
    assert found.adjusted_gap == pytest.approx(gap, rel=1e-7)
    assert found.std_error == pytest.approx(error, rel=1e-7)


def test_without_a_unique_fit_only_the_raw_gap_is_known(spark):
    # Made-up rows whose familiarity never varies.
    rows = [("a", True, False, 1.0, 5, 1.0), ("b", False, True, 1.0, 50, 0.5), ("b", True, False, 1.0, 9, 0.0), ("c", False, True, 1.0, 1, 0.5), ("c", False, True, 1.0, 7, 0.5)]
    assert tuple(adjusted_family_gap(spark.createDataFrame(rows, SCHEMA)).first()) == (5, 3, 0.0, None, None)
    assert tuple(adjusted_family_gap(spark.createDataFrame(rows[:1], SCHEMA)).first()) == (1, 1, None, None, None)
    assert tuple(adjusted_family_gap(spark.createDataFrame([], SCHEMA)).first()) == (0, 0, None, None, None)
