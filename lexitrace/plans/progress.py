"""How learners progress over time, and how the spacing of practice affects recall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitrace.functions.features import SECONDS_PER_DAY
from lexitrace.operators.series import neighbour_values
from lexitrace.operators.staging import SERIES_KEYS, SERIES_ORDER, series_bucket
from lexitrace.operators.traces import LEARNING_TRACES_SQL

FAMILY = ["learning_language_is_germanic", "learning_language_is_romance"]


def family_progress_over_time(traces: DataFrame) -> DataFrame:
    """Learners, new words and accuracy per language family by days since each learner's first.

    Practices are added up per learner, word and date before anything is joined, so a
    learner with much practice weighs little.
    """
    learner = [*FAMILY, "user_id"]
    rate = "history_learning_rate"
    daily = traces.where("user_id IS NOT NULL").groupBy(*learner, "lexeme_id", "created_date").agg(
        F.sum("session_times_seen_word").alias("seen"),
        F.sum("session_times_correct_word").alias("correct"),
        F.sum(rate).alias("rates"),
        F.count(rate).alias("rated"),
    )
    starts = daily.groupBy(*learner).agg(F.min("created_date").alias("start"))
    day = F.datediff("created_date", "start").alias("day")
    by_learner = daily.join(starts, learner).groupBy(*learner, day).agg(*[F.sum(c).alias(c) for c in ("seen", "correct", "rates", "rated")])
    totals = by_learner.groupBy(*FAMILY, "day").agg(
        F.count("*").alias("learners"), *[F.sum(c).alias(c) for c in ("seen", "correct", "rates", "rated")]
    )
    first = daily.where("lexeme_id IS NOT NULL").groupBy(*learner, "lexeme_id").agg(F.min("created_date").alias("created_date"))
    new_words = first.join(starts, learner).groupBy(*FAMILY, day).agg(F.count("*").alias("new_words"))
    return totals.join(new_words, [*FAMILY, "day"], "left").select(
        *FAMILY,
        "day",
        "learners",
        F.coalesce("new_words", F.lit(0)).alias("new_words"),
        "seen",
        "correct",
        F.try_divide("correct", "seen").alias("accuracy"),
        F.try_divide("rates", "rated").alias("mean_history_rate"),
    )


def day_bucket(seconds: Column) -> Column:
    """0 under one day; then 1 from one day, 2 from two, 3 from four and so on: the bit length of whole days."""
    days = F.floor(seconds / SECONDS_PER_DAY)
    return F.when(days > 0, F.length(F.bin(days))).otherwise(0).cast("int")


def spacing_effect(log: DataFrame) -> DataFrame:
    """Mean recall by the time before the last practice of a word and the time since.

    ``log`` holds each record once.  Practices without a lag or recall keep their place
    between others but are not counted.
    """
    keyed = log.where("user_id IS NOT NULL AND lexeme_id IS NOT NULL AND timestamp IS NOT NULL")
    pairs = neighbour_values(keyed, SERIES_KEYS, SERIES_ORDER, ["delta", "p_recall"], series_bucket(), direction="next")
    counted = pairs.where("delta >= 0 AND next_delta >= 0 AND next_p_recall IS NOT NULL")
    return counted.groupBy(day_bucket(F.col("delta")).alias("spacing_bucket"), day_bucket(F.col("next_delta")).alias("wait_bucket")).agg(
        F.count("*").alias("pairs"), F.avg("next_p_recall").alias("mean_recall")
    )


def exposures_until_learned(traces: DataFrame) -> DataFrame:
    """Share of new words not yet learnt after so many exposures, per language family.

    A word is learnt when a learner recalls it in full a day or more after the last
    practice.  Words that a learner has not learnt so far count for as long as they were
    observed (a Kaplan-Meier estimate), so short records do not make a language look hard.
    """
    seen = F.col("total_times_seen_word")
    sticks = (seen > 0) & (F.col("lag_seconds_since_last_practice") >= SECONDS_PER_DAY) & (F.col("probability_recall_word") == 1)
    words = traces.where("user_id IS NOT NULL AND lexeme_id IS NOT NULL AND total_times_seen_word IS NOT NULL").groupBy(
        *FAMILY, "user_id", "lexeme_id"
    ).agg(F.min(seen).alias("first"), F.max(seen).alias("last"), F.min(F.when(sticks, seen)).alias("learnt_at"))
    ends = words.where("first = 0").groupBy(*FAMILY, F.coalesce("learnt_at", "last").alias("exposures")).agg(
        F.count("*").alias("ending"), F.count("learnt_at").alias("learned")
    )
    # One row for each number of exposures is left, so a family fits in a task.
    family = Window.partitionBy(*FAMILY)
    at_risk = ends.withColumn("at_risk", F.sum("ending").over(family.orderBy(F.desc("exposures"))))
    unlearned = F.product(1 - F.col("learned") / F.col("at_risk")).over(family.orderBy("exposures"))
    return at_risk.select(*FAMILY, "exposures", "at_risk", "learned", unlearned.alias("share_unlearned"))


FAMILY_PROGRESS_OVER_TIME_SQL = f"""
WITH t AS (
    SELECT *, created_date - min(created_date) OVER (
        PARTITION BY learning_language_is_germanic, learning_language_is_romance, user_id) AS day,
        lexeme_id IS NOT NULL AND row_number() OVER (
        PARTITION BY learning_language_is_germanic, learning_language_is_romance, user_id, lexeme_id
        ORDER BY created_date) = 1 AS is_new
    FROM ({LEARNING_TRACES_SQL}) WHERE user_id IS NOT NULL)
SELECT learning_language_is_germanic, learning_language_is_romance, CAST(day AS INTEGER) AS day,
    count(DISTINCT user_id) AS learners, count(*) FILTER (WHERE is_new) AS new_words,
    sum(session_times_seen_word) AS seen, sum(session_times_correct_word) AS correct,
    sum(session_times_correct_word) / nullif(sum(session_times_seen_word), 0) AS accuracy,
    avg(history_learning_rate) AS mean_history_rate
FROM t GROUP BY 1, 2, 3"""

SPACING_EFFECT_SQL = """
WITH r AS (
    SELECT delta, lead(delta) OVER w AS wait, lead(p_recall) OVER w AS recall
    FROM (SELECT DISTINCT * FROM practice_log)
    WHERE user_id IS NOT NULL AND lexeme_id IS NOT NULL AND "timestamp" IS NOT NULL
    WINDOW w AS (PARTITION BY user_id, lexeme_id
        ORDER BY "timestamp", history_seen NULLS FIRST, p_recall NULLS FIRST, delta NULLS FIRST,
            learning_language NULLS FIRST, ui_language NULLS FIRST, lexeme_string NULLS FIRST,
            history_correct NULLS FIRST, session_seen NULLS FIRST, session_correct NULLS FIRST))
SELECT CASE WHEN delta < 86400 THEN 0 ELSE floor(log2(delta // 86400)) + 1 END::INTEGER AS spacing_bucket,
    CASE WHEN wait < 86400 THEN 0 ELSE floor(log2(wait // 86400)) + 1 END::INTEGER AS wait_bucket,
    count(*) AS pairs, avg(recall) AS mean_recall
FROM r WHERE delta >= 0 AND wait >= 0 AND recall IS NOT NULL GROUP BY 1, 2"""

EXPOSURES_UNTIL_LEARNED_SQL = f"""
WITH s AS (
    SELECT learning_language_is_germanic AS g, learning_language_is_romance AS r,
        max(total_times_seen_word) AS last,
        min(total_times_seen_word) FILTER (WHERE total_times_seen_word > 0
            AND lag_seconds_since_last_practice >= 86400 AND probability_recall_word = 1) AS learnt
    FROM ({LEARNING_TRACES_SQL})
    WHERE user_id IS NOT NULL AND lexeme_id IS NOT NULL AND total_times_seen_word IS NOT NULL
    GROUP BY g, r, user_id, lexeme_id HAVING min(total_times_seen_word) = 0),
e AS (SELECT DISTINCT g, r, coalesce(learnt, last) AS exposures FROM s),
c AS (
    SELECT e.*, count(*) AS at_risk, count(*) FILTER (WHERE learnt = exposures) AS learned
    FROM e JOIN s ON e.g = s.g AND e.r = s.r AND coalesce(learnt, last) >= exposures GROUP BY ALL)
SELECT g AS learning_language_is_germanic, r AS learning_language_is_romance, exposures, at_risk, learned,
    product(1 - learned / at_risk) OVER (PARTITION BY g, r ORDER BY exposures) AS share_unlearned
FROM c"""
