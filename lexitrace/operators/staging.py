"""Staging: rename raw columns and derive the per-practice features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitrace.functions import features as fx
from lexitrace.operators.series import neighbour_values

# Practices of one learner and word are ordered by time; equal times are
# ordered by lifetime exposures, then the remaining raw columns in schema
# order.  This makes "the next practice" deterministic.
SERIES_KEYS = ["user_id", "lexeme_id"]
SERIES_ORDER = [
    "timestamp",
    "history_seen",
    "p_recall",
    "delta",
    "learning_language",
    "ui_language",
    "lexeme_string",
    "history_correct",
    "session_seen",
    "session_correct",
]

# Series are split into day-long buckets so no single task holds a huge series.
SERIES_BUCKET_SECONDS = 86400

STAGED_COLUMNS = [
    "trace_id",
    "user_id",
    "lexeme_id",
    "learning_language",
    "native_language",
    "lexeme_string",
    "language_pair_code",
    "probability_recall_word",
    "lag_seconds_since_last_practice",
    "lag_hours_since_last_practice",
    "lag_days_since_last_practice",
    "total_times_seen_word",
    "total_times_correct_word",
    "history_learning_rate",
    "session_times_seen_word",
    "session_times_correct_word",
    "session_learning_rate",
    "lexeme_familiarity",
    "time_effectiveness_since_last_practice",
    "time_decay_factor",
    "forgetting_rate",
    "created_at",
    "created_date",
    "created_time",
]


def series_bucket(ts: str = "timestamp", seconds: int = SERIES_BUCKET_SECONDS):
    return F.floor(F.col(ts) / F.lit(seconds))


def with_next_recall(raw: DataFrame) -> DataFrame:
    """Add ``next_p_recall``: recall at the same learner's next practice of the word."""
    return neighbour_values(
        raw, SERIES_KEYS, SERIES_ORDER, ["p_recall"], series_bucket(), direction="next"
    )


def staged_projection(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 24 staged columns from raw columns plus ``next_p_recall``."""
    created = fx.created_at("timestamp")
    return df.select(
        fx.trace_id("user_id", "lexeme_id", "delta").alias("trace_id"),
        "user_id",
        "lexeme_id",
        "learning_language",
        F.col("ui_language").alias("native_language"),
        "lexeme_string",
        fx.language_pair_code("ui_language", "learning_language").alias("language_pair_code"),
        F.col("p_recall").alias("probability_recall_word"),
        F.col("delta").alias("lag_seconds_since_last_practice"),
        fx.lag_in("delta", fx.SECONDS_PER_HOUR).alias("lag_hours_since_last_practice"),
        fx.lag_in("delta", fx.SECONDS_PER_DAY).alias("lag_days_since_last_practice"),
        F.col("history_seen").alias("total_times_seen_word"),
        F.col("history_correct").alias("total_times_correct_word"),
        fx.history_rate("history_correct", "history_seen").alias("history_learning_rate"),
        F.col("session_seen").alias("session_times_seen_word"),
        F.col("session_correct").alias("session_times_correct_word"),
        fx.session_rate("session_correct", "session_seen").alias("session_learning_rate"),
        fx.familiarity("history_seen").alias("lexeme_familiarity"),
        fx.time_effectiveness("p_recall", "delta").alias("time_effectiveness_since_last_practice"),
        fx.time_decay("delta").alias("time_decay_factor"),
        fx.forgetting_rate("next_p_recall", "p_recall", "delta").alias("forgetting_rate"),
        created.alias("created_at"),
        fx.created_date(created).alias("created_date"),
        fx.created_time(created).alias("created_time"),
        *keep,
    )


def filter_native_language(df: DataFrame, code: str | None = "en", column: str = "native_language") -> DataFrame:
    """Keep one native-language cohort, compared exactly; NULL codes drop out.

    ``code=None`` keeps every cohort.
    """
    if code is None:
        return df
    return df.where(F.col(column) == F.lit(code))


def stage_practice_log(raw: DataFrame, native: str | None = "en", keep: Sequence[str] = ()) -> DataFrame:
    """The staged log: renamed columns and derived features for one cohort.

    The next practice is looked up over the whole log *before* the cohort
    filter, so a practice's successor may be one of another cohort.
    ``keep`` names extra raw columns to carry along at the end.
    """
    staged = staged_projection(with_next_recall(raw), keep)
    return filter_native_language(staged, native)


def stage_modifiers(raw: DataFrame) -> DataFrame:
    """Modifier lookup under analytic names; rows kept as they are."""
    return raw.select(
        "modifier_code",
        "modifier_category",
        F.col("modifier_detail").alias("modifier_description"),
    )


def stage_parts_of_speech(raw: DataFrame) -> DataFrame:
    """Part-of-speech lookup under analytic names; rows kept as they are."""
    return raw.select(
        F.col("pos_code").alias("part_of_speech_code"),
        F.col("pos_category").alias("part_of_speech_category"),
        F.col("pos_detail").alias("part_of_speech_description"),
    )


# The staged log of all cohorts in DuckDB SQL over a ``practice_log`` view,
# used to check the Spark plan against an independent engine.
STAGED_LOG_SQL = """
SELECT
    user_id || lexeme_id || CAST(delta AS VARCHAR) AS trace_id,
    user_id,
    lexeme_id,
    learning_language,
    ui_language AS native_language,
    lexeme_string,
    ui_language || '-' || learning_language AS language_pair_code,
    p_recall AS probability_recall_word,
    delta AS lag_seconds_since_last_practice,
    delta / 3600 AS lag_hours_since_last_practice,
    delta / 86400 AS lag_days_since_last_practice,
    history_seen AS total_times_seen_word,
    history_correct AS total_times_correct_word,
    history_correct / NULLIF(history_seen, 0) AS history_learning_rate,
    session_seen AS session_times_seen_word,
    session_correct AS session_times_correct_word,
    session_correct / NULLIF(session_seen, 0) AS session_learning_rate,
    CASE WHEN history_seen > -1 THEN ln(1 + history_seen) END AS lexeme_familiarity,
    p_recall / NULLIF(CASE WHEN delta > -1 THEN ln(1 + delta) END, 0)
        AS time_effectiveness_since_last_practice,
    exp(-delta / 86400) AS time_decay_factor,
    (LEAD(p_recall) OVER (
        PARTITION BY user_id, lexeme_id
        ORDER BY "timestamp" NULLS FIRST, history_seen NULLS FIRST, p_recall NULLS FIRST,
                 delta NULLS FIRST, learning_language NULLS FIRST, ui_language NULLS FIRST,
                 lexeme_string NULLS FIRST, history_correct NULLS FIRST,
                 session_seen NULLS FIRST, session_correct NULLS FIRST)
     - p_recall) / CASE WHEN delta IS NOT NULL THEN greatest(delta / 3600, 1) END AS forgetting_rate,
    make_timestamp("timestamp" * 1000000) AS created_at,
    CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS created_date,
    strftime(make_timestamp("timestamp" * 1000000), '%H:%M:%S') AS created_time
FROM practice_log
"""


def staged_log_sql(native: str | None = "en") -> str:
    """DuckDB SQL of the staged log for one cohort (all cohorts for None)."""
    if native is None:
        return STAGED_LOG_SQL
    return f"SELECT * FROM ({STAGED_LOG_SQL}) AS s WHERE native_language = '{native}'"


STAGE_PRACTICE_LOG_SQL = staged_log_sql("en")

STAGE_MODIFIERS_SQL = """
SELECT modifier_code, modifier_category, modifier_detail AS modifier_description FROM lexeme_modifiers"""

STAGE_PARTS_OF_SPEECH_SQL = """
SELECT pos_code AS part_of_speech_code, pos_category AS part_of_speech_category,
    pos_detail AS part_of_speech_description
FROM parts_of_speech"""
