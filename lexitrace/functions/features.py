"""Per-row learning features as Spark column expressions.

All return NULL when an input is NULL, and NULL instead of raising where the
arithmetic is undefined (a zero divisor, the log of a non-positive number).
They are built-in expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def trace_id(user: Column | str, lexeme: Column | str, delta: Column | str) -> Column:
    """User, lexeme and lag concatenated without separator.  Not unique: two
    practices of one word with the same lag collide, so never key on it."""
    return F.concat(_c(user), _c(lexeme), _c(delta).cast("string"))


def language_pair_code(native: Column | str, learning: Column | str) -> Column:
    """``native-learning``, e.g. ``en-de``; NULL if either code is NULL."""
    return F.concat(_c(native), F.lit("-"), _c(learning))


def lag_in(delta: Column | str, seconds_per_unit: int) -> Column:
    """Seconds converted to fractional hours (3600) or days (86400)."""
    return _c(delta) / F.lit(float(seconds_per_unit))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def history_rate(correct: Column | str, seen: Column | str) -> Column:
    """Lifetime accuracy; NULL when the word was never seen."""
    return ratio(correct, seen)


def session_rate(correct: Column | str, seen: Column | str) -> Column:
    """In-session accuracy; NULL when nothing was seen in the session."""
    return ratio(correct, seen)


def familiarity(seen: Column | str) -> Column:
    """``ln(1 + seen)``: how familiar the learner is with the word."""
    return F.log1p(_c(seen).cast("double"))


def time_effectiveness(recall: Column | str, delta: Column | str) -> Column:
    """Recall per log-lag, ``p_recall / ln(1 + delta)``; NULL when the log is 0
    or undefined."""
    return F.try_divide(_c(recall), F.log1p(_c(delta).cast("double")))


def time_decay(delta: Column | str, scale: int = SECONDS_PER_DAY) -> Column:
    """``exp(-delta / scale)``: one day is the time constant, not the half-life."""
    return F.exp(-_c(delta).cast("double") / F.lit(float(scale)))


def floored_lag_hours(delta: Column | str) -> Column:
    """Lag in hours, at least 1; NULL when the lag is NULL."""
    d = _c(delta)
    return F.when(d.isNotNull(), F.greatest(lag_in(d, SECONDS_PER_HOUR), F.lit(1.0)))


def forgetting_rate(next_recall: Column | str, recall: Column | str, delta: Column | str) -> Column:
    """Change of recall at the next practice per hour of the current row's lag.

    Positive when recall improves at the next practice.  The lag used is the
    current row's (the gap *before* this practice), as the project defines it.
    """
    return (_c(next_recall) - _c(recall)) / floored_lag_hours(delta)


def created_at(epoch_seconds: Column | str) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(_c(epoch_seconds))


def created_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp (session zone must be UTC)."""
    return F.to_date(_c(ts))


def created_time(ts: Column | str) -> Column:
    """The UTC time of day as ``HH:mm:ss`` text."""
    return F.date_format(_c(ts), "HH:mm:ss")


def rounded_hour(ts: Column | str) -> Column:
    """Truncates a timestamp to the start of its hour; never rounds up."""
    return F.date_trunc("hour", _c(ts))


def hour_of_day(ts: Column | str) -> Column:
    """The hour 0-23 of a timestamp."""
    return F.hour(_c(ts))
