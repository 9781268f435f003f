"""The training table of recall models: every practice with what was known before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitrace.operators.running import running_totals
from lexitrace.operators.traces import learning_traces_sql
from lexitrace.session import compute_once

OWN_COLUMNS = [
    "user_id",
    "lexeme_id",
    "created_at",
    "learning_language_name",
    "probability_recall_word",
    "lag_days_since_last_practice",
    "history_learning_rate",
    "lexeme_familiarity",
    "time_decay_factor",
]


def _known_before(practices: DataFrame) -> DataFrame:
    """``role``, ``id``, ``created_at``: practices and accuracy of a learner or word before that second."""
    roles = [F.struct(F.lit(role).alias("role"), F.col(f"{role}_id").alias("id")) for role in ("user", "lexeme")]
    each = practices.select("created_at", "correct", "seen", F.explode(F.array(*roles)).alias("of")).select("*", "of.*")
    by_second = each.where("id IS NOT NULL").groupBy("role", "id", "created_at").agg(
        F.count("*").alias("practices"),
        F.count("correct").alias("answered"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("correct", "seen")],
    )
    sums = ["practices", "answered", "correct", "seen"]
    running = running_totals(by_second, ["role", "id"], ["created_at"], {f"{c}_so_far": F.col(c) for c in sums})
    before = running.select("role", "id", "created_at", *[(F.col(f"{c}_so_far") - F.col(c)).alias(c) for c in sums])
    accuracy = F.when(F.col("answered") > 0, F.try_divide("correct", "seen"))
    return before.select("role", "id", "created_at", "practices", accuracy.alias("accuracy"))


def recall_training_table(traces: DataFrame) -> DataFrame:
    """Each practice with a known recall, and the earlier practice of its learner and of its word.

    Practices of the same second do not inform each other.  Earlier practices count even
    if their own recall is unknown.  Without a learner or word id nothing is known: 0
    practices and no accuracy.
    """
    # Three steps read the traces, which are costly to build.
    practices = compute_once(
        traces.select(*OWN_COLUMNS, F.col("session_times_correct_word").alias("correct"), F.col("session_times_seen_word").alias("seen"))
    )
    known = _known_before(practices)
    result = practices.where("probability_recall_word IS NOT NULL").select(*OWN_COLUMNS)
    for role, name in (("user", "learner"), ("lexeme", "word")):
        of_role = known.where(F.col("role") == role).select(
            F.col("id").alias(f"{role}_id"),
            "created_at",
            F.col("practices").alias(f"{name}_practices"),
            F.col("accuracy").alias(f"{name}_accuracy"),
        )
        result = result.join(of_role, [f"{role}_id", "created_at"], "left")
    return result.select(
        *OWN_COLUMNS,
        F.coalesce("learner_practices", F.lit(0)).alias("learner_practices"),
        "learner_accuracy",
        F.coalesce("word_practices", F.lit(0)).alias("word_practices"),
        "word_accuracy",
    )


def _before_sql(key: str, name: str) -> str:
    window = f"OVER (PARTITION BY {key} ORDER BY created_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)"
    return f"""CASE WHEN {key} IS NULL THEN 0 ELSE count(*) {window} END AS {name}_practices,
    CASE WHEN {key} IS NOT NULL THEN sum(session_times_correct_word) {window}
        / nullif(sum(session_times_seen_word) {window}, 0) END AS {name}_accuracy"""


_DISTINCT_TRACES = learning_traces_sql().replace("FROM practice_log", "FROM (SELECT DISTINCT * FROM practice_log)")

RECALL_TRAINING_TABLE_SQL = f"""
SELECT * FROM (
    SELECT {", ".join(OWN_COLUMNS)}, {_before_sql("user_id", "learner")}, {_before_sql("lexeme_id", "word")}
    FROM ({_DISTINCT_TRACES}))
WHERE probability_recall_word IS NOT NULL"""
