"""Learner-level views of the raw practice log: sessions, streaks, series state, profiles.

These read the raw log of all cohorts, with codes taken as written.  Per-learner
ordered work goes through the skew-safe series operators, because one shared
account can hold a large share of all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitrace.functions import features as fx
from lexitrace.operators.aggregates import pooled_ratio
from lexitrace.operators.joins import small_side
from lexitrace.operators.ranking import top_k
from lexitrace.operators.series import sessionize
from lexitrace.operators.staging import SERIES_ORDER

SESSION_GAP_SECONDS = 1800


def _seen_correct(seen: str = "session_seen", correct: str = "session_correct"):
    return [
        F.sum(seen).alias("seen"),
        F.sum(correct).alias("correct"),
    ]


def practice_sessions(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Study sessions: a learner's practices until a gap of more than ``gap_seconds``."""
    rows = log.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "user_id", "timestamp", "lexeme_id", "session_seen", "session_correct"
    )
    tagged = sessionize(rows, "user_id", "timestamp", gap_seconds)
    sessions = tagged.groupBy("user_id", "session_start").agg(
        F.max("timestamp").alias("_end"),
        F.count(F.lit(1)).alias("practices"),
        F.count_distinct("lexeme_id").alias("lexemes"),
        *_seen_correct(),
    )
    return sessions.select(
        "user_id",
        fx.created_at("session_start").alias("session_start"),
        fx.created_at("_end").alias("session_end"),
        "practices",
        "lexemes",
        "seen",
        "correct",
    )


def learner_streaks(log: DataFrame) -> DataFrame:
    """Active days and the longest run of consecutive active UTC dates per learner.

    Works on distinct (learner, date) pairs, bounded per learner by the days
    the data spans.
    """
    days = log.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "user_id", fx.created_date(fx.created_at("timestamp")).alias("day")
    ).distinct()
    # Consecutive dates share ``day - position``: the classic gaps-and-islands key.
    w = Window.partitionBy("user_id").orderBy("day")
    islands = days.withColumn("_island", F.date_sub("day", F.row_number().over(w)))
    runs = islands.groupBy("user_id", "_island").agg(
        F.count(F.lit(1)).alias("length"), F.min("day").alias("start"), F.max("day").alias("end")
    )
    # Longest run first; among equally long runs the earliest.
    best = runs.groupBy("user_id").agg(
        F.max(F.struct(F.col("length"), F.datediff(F.lit(dt.date(9999, 12, 31)), F.col("start")).alias("_late"),
                       F.col("start"), F.col("end"))).alias("_best"),
        F.sum("length").alias("active_days"),
        F.max("end").alias("last_active_date"),
    )
    return best.select(
        "user_id",
        F.col("active_days").cast("long").alias("active_days"),
        F.col("_best.length").cast("long").alias("longest_streak"),
        F.col("_best.start").alias("streak_start"),
        F.col("_best.end").alias("streak_end"),
        "last_active_date",
    )


def latest_series_state(log: DataFrame) -> DataFrame:
    """Each learner's latest practice of each word, with first time and practice count.

    "Latest" follows the series order used for staging (time, then lifetime
    exposures, then the other raw columns, NULLs first), taking the last.  A
    ``max`` over a struct in that order is an ordinary partial aggregate.  It sorts
    its rows, so they are dealt out by time first: neither a huge series nor a large
    piece of a file is then sorted in one task.
    """
    rows = log.where(
        F.col("user_id").isNotNull() & F.col("lexeme_id").isNotNull() & F.col("timestamp").isNotNull()
    ).repartition("user_id", "lexeme_id", "timestamp")
    last = F.max(F.struct(*[F.col(c) for c in SERIES_ORDER])).alias("_last")
    state = rows.groupBy("user_id", "lexeme_id").agg(
        last, F.min("timestamp").alias("_first"), F.count(F.lit(1)).alias("practices")
    )
    return state.select(
        "user_id",
        "lexeme_id",
        F.col("_last.learning_language").alias("learning_language"),
        fx.created_at("_first").alias("first_practice_at"),
        fx.created_at("_last.timestamp").alias("last_practice_at"),
        F.col("_last.p_recall").alias("p_recall"),
        F.col("_last.history_seen").alias("history_seen"),
        F.col("_last.history_correct").alias("history_correct"),
        "practices",
    )


def review_queue(state: DataFrame, as_of: str = "2013-03-18 00:00:00", k: int = 20, threshold: float = 0.5) -> DataFrame:
    """Per learner, the ``k`` words whose expected recall has decayed most by ``as_of``.

    Expected recall is ``exp(-elapsed / 1 day)``; a word is due below ``threshold``.
    """
    as_of_ts = F.to_timestamp(F.lit(as_of))
    elapsed = F.unix_seconds(as_of_ts) - F.unix_seconds(F.col("last_practice_at"))
    due = (
        state.where(F.col("last_practice_at") <= as_of_ts)
        .withColumn("expected_recall", fx.time_decay(elapsed))
        .where(F.col("expected_recall") < threshold)
    )
    ranked = top_k(due, ["user_id"], [F.col("expected_recall").asc(), F.col("lexeme_id").asc()], k)
    return ranked.select("user_id", "rank", "lexeme_id", "learning_language", "last_practice_at", "expected_recall")


def user_language_summary(log: DataFrame) -> DataFrame:
    """Each learner's volume, words, first and last practice and accuracy per language."""
    rows = log.where(F.col("user_id").isNotNull())
    summary = rows.groupBy("user_id", "learning_language").agg(
        F.count(F.lit(1)).alias("practices"),
        F.count_distinct("lexeme_id").alias("lexemes"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        *_seen_correct(),
        pooled_ratio("session_correct", "session_seen").alias("accuracy"),
    )
    return summary.select(
        "user_id",
        "learning_language",
        "practices",
        "lexemes",
        fx.created_at("_first").alias("first_practice_at"),
        fx.created_at("_last").alias("last_practice_at"),
        "seen",
        "correct",
        "accuracy",
    )


def language_pair_summary(log: DataFrame) -> DataFrame:
    """Volume, learners, words and accuracy per native-to-learning pair, all cohorts."""
    pairs = log.withColumn("language_pair_code", fx.language_pair_code("ui_language", "learning_language"))
    return pairs.groupBy("language_pair_code").agg(
        F.count(F.lit(1)).alias("practices"),
        F.count_distinct("user_id").alias("learners"),
        F.count_distinct("lexeme_id").alias("lexemes"),
        *_seen_correct(),
        pooled_ratio("session_correct", "session_seen").alias("accuracy"),
        F.avg("p_recall").alias("mean_recall"),
    )


def distance_vs_accuracy(log: DataFrame, distances: DataFrame) -> DataFrame:
    """Pooled accuracy of each language pair beside its lexical and phonological distance.

    Distances are stored once per unordered pair, so a pair ``a-b`` matches
    the row coded ``a-b`` or else the one coded ``b-a``.
    """
    summary = (
        log.withColumn("language_pair_code", fx.language_pair_code("ui_language", "learning_language"))
        .withColumn("_reverse", fx.language_pair_code("learning_language", "ui_language"))
        .where(F.col("language_pair_code").isNotNull())
        .groupBy("language_pair_code")
        .agg(
            F.count(F.lit(1)).alias("practices"),
            F.count_distinct("user_id").alias("learners"),
            pooled_ratio("session_correct", "session_seen").alias("accuracy"),
            F.min("_reverse").alias("_reverse"),
        )
    )
    dist = small_side(distances.select("language_pair_code", "lexical_distance", "phonological_distance"))
    direct = dist.select(
        F.col("language_pair_code").alias("_direct_code"),
        F.col("lexical_distance").alias("_lex_d"),
        F.col("phonological_distance").alias("_pho_d"),
    )
    reverse = dist.select(
        F.col("language_pair_code").alias("_reverse_code"),
        F.col("lexical_distance").alias("_lex_r"),
        F.col("phonological_distance").alias("_pho_r"),
    )
    matched = (
        summary.join(direct, summary["language_pair_code"] == direct["_direct_code"], "left")
        .join(reverse, summary["_reverse"] == reverse["_reverse_code"], "left")
        .where(F.col("_direct_code").isNotNull() | F.col("_reverse_code").isNotNull())
    )
    use_direct = F.col("_direct_code").isNotNull()
    return matched.select(
        "language_pair_code",
        F.when(use_direct, F.col("_direct_code")).otherwise(F.col("_reverse_code")).alias("stored_pair_code"),
        F.when(use_direct, F.col("_lex_d")).otherwise(F.col("_lex_r")).alias("lexical_distance"),
        F.when(use_direct, F.col("_pho_d")).otherwise(F.col("_pho_r")).alias("phonological_distance"),
        "practices",
        "learners",
        "accuracy",
    )


def heavy_learners(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Learner ids holding at least ``min_share`` of all rows, such as shared accounts."""
    total = log.agg(F.count(F.lit(1)).alias("_total"))
    per_user = log.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("practices"), F.count_distinct("learning_language").alias("languages")
    )
    shares = per_user.crossJoin(F.broadcast(total)).withColumn("share", F.col("practices") / F.col("_total"))
    heavy = shares.where(F.col("share") >= min_share)
    # At most 1 / min_share learners qualify, so one ranking window is small.
    w = Window.orderBy(F.col("practices").desc(), F.col("user_id").asc())
    return heavy.select("user_id", "practices", "share", "languages", F.row_number().over(w).alias("rank"))


def session_length_distribution(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """How long sessions are, in practices and in whole minutes, per language practised.

    A session counts once, at its whole length, in every language practised in it.
    """
    rows = log.where("user_id IS NOT NULL AND timestamp IS NOT NULL").select("user_id", "timestamp", "learning_language")
    sessions = sessionize(rows, "user_id", "timestamp", gap_seconds).groupBy("user_id", "session_start").agg(
        F.count(F.lit(1)).alias("practices"),
        F.floor((F.max("timestamp") - F.col("session_start")) / 60).alias("minutes"),
        F.collect_set("learning_language").alias("languages"),
    )
    lengths = [F.struct(F.lit(m).alias("measure"), F.col(m).alias("length")) for m in ("practices", "minutes")]
    counted = (
        sessions.select(F.explode("languages").alias("learning_language"), "practices", "minutes")
        .select("learning_language", F.inline(F.array(*lengths)))
        .groupBy("learning_language", "measure", "length")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    # Windows run over distinct lengths, not over sessions.
    per_language = Window.partitionBy("learning_language", "measure")
    total = F.sum("sessions").over(per_language)
    return counted.select(
        "*",
        (F.col("sessions") / total).alias("share"),
        (F.sum("sessions").over(per_language.orderBy("length")) / total).alias("cumulative_share"),
    )


# DuckDB SQL of the learner views over a ``practice_log`` view, used to check them.
_TS = 'make_timestamp("timestamp" * 1000000)'

PRACTICE_SESSIONS_SQL = f"""
WITH r AS (SELECT * FROM practice_log WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") <= 1800
                     THEN 0 ELSE 1 END AS s FROM r),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY "timestamp"
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_id, make_timestamp(min("timestamp") * 1000000) AS session_start,
    make_timestamp(max("timestamp") * 1000000) AS session_end, count(*) AS practices,
    count(DISTINCT lexeme_id) AS lexemes, CAST(sum(session_seen) AS BIGINT) AS seen,
    CAST(sum(session_correct) AS BIGINT) AS correct
FROM g GROUP BY user_id, sid"""

LEARNER_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, CAST({_TS} AS DATE) AS day FROM practice_log
           WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS island FROM d),
r AS (SELECT user_id, count(*) AS len, min(day) AS s, max(day) AS e FROM i GROUP BY user_id, island),
b AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, s) AS k,
             sum(len) OVER (PARTITION BY user_id) AS active_days,
             max(e) OVER (PARTITION BY user_id) AS last_active_date FROM r)
SELECT user_id, CAST(active_days AS BIGINT) AS active_days, CAST(len AS BIGINT) AS longest_streak,
    s AS streak_start, e AS streak_end, last_active_date FROM b WHERE k = 1"""

_LATEST_SERIES_STATE = f"""
WITH r AS (SELECT *,
    row_number() OVER (PARTITION BY user_id, lexeme_id ORDER BY
        "timestamp" DESC NULLS LAST, history_seen DESC NULLS LAST, p_recall DESC NULLS LAST,
        delta DESC NULLS LAST, learning_language DESC NULLS LAST, ui_language DESC NULLS LAST,
        lexeme_string DESC NULLS LAST, history_correct DESC NULLS LAST,
        session_seen DESC NULLS LAST, session_correct DESC NULLS LAST) AS k,
    min("timestamp") OVER (PARTITION BY user_id, lexeme_id) AS first_ts,
    count(*) OVER (PARTITION BY user_id, lexeme_id) AS practices
  FROM practice_log WHERE user_id IS NOT NULL AND lexeme_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT user_id, lexeme_id, learning_language, make_timestamp(first_ts * 1000000) AS first_practice_at,
    {_TS} AS last_practice_at, p_recall, history_seen, history_correct, practices
FROM r WHERE k = 1"""

LATEST_SERIES_STATE_SQL = _LATEST_SERIES_STATE

REVIEW_QUEUE_SQL = f"""
WITH s AS ({_LATEST_SERIES_STATE}),
d AS (SELECT *, exp(-(1363564800 - epoch(last_practice_at)) / 86400) AS expected_recall
      FROM s WHERE epoch(last_practice_at) <= 1363564800),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY expected_recall, lexeme_id) AS INTEGER) AS rank
      FROM d WHERE expected_recall < 0.5)
SELECT user_id, rank, lexeme_id, learning_language, last_practice_at, expected_recall FROM r WHERE rank <= 20"""

USER_LANGUAGE_SUMMARY_SQL = """
SELECT user_id, learning_language, count(*) AS practices, count(DISTINCT lexeme_id) AS lexemes,
    make_timestamp(min("timestamp") * 1000000) AS first_practice_at,
    make_timestamp(max("timestamp") * 1000000) AS last_practice_at,
    CAST(sum(session_seen) AS BIGINT) AS seen, CAST(sum(session_correct) AS BIGINT) AS correct,
    sum(session_correct) / NULLIF(sum(session_seen), 0) AS accuracy
FROM practice_log WHERE user_id IS NOT NULL GROUP BY 1, 2"""

_PAIR_SUMMARY = """
SELECT ui_language || '-' || learning_language AS language_pair_code, count(*) AS practices,
    count(DISTINCT user_id) AS learners, count(DISTINCT lexeme_id) AS lexemes,
    CAST(sum(session_seen) AS BIGINT) AS seen, CAST(sum(session_correct) AS BIGINT) AS correct,
    sum(session_correct) / NULLIF(sum(session_seen), 0) AS accuracy, avg(p_recall) AS mean_recall
FROM practice_log GROUP BY 1"""

LANGUAGE_PAIR_SUMMARY_SQL = _PAIR_SUMMARY

DISTANCE_VS_ACCURACY_SQL = f"""
WITH s AS ({_PAIR_SUMMARY}),
p AS (SELECT DISTINCT ui_language || '-' || learning_language AS code,
             learning_language || '-' || ui_language AS rev FROM practice_log),
m AS (SELECT s.*, coalesce(d1.language_pair_code, d2.language_pair_code) AS stored_pair_code,
             coalesce(d1.lexical_distance, d2.lexical_distance) AS lexical_distance,
             coalesce(d1.phonological_distance, d2.phonological_distance) AS phonological_distance
      FROM s JOIN p ON s.language_pair_code = p.code
      LEFT JOIN language_distances d1 ON d1.language_pair_code = s.language_pair_code
      LEFT JOIN language_distances d2 ON d2.language_pair_code = p.rev)
SELECT language_pair_code, stored_pair_code, lexical_distance, phonological_distance,
    practices, learners, accuracy FROM m WHERE stored_pair_code IS NOT NULL"""

HEAVY_LEARNERS_SQL = """
WITH t AS (SELECT count(*) AS total FROM practice_log),
u AS (SELECT user_id, count(*) AS practices, count(DISTINCT learning_language) AS languages
      FROM practice_log WHERE user_id IS NOT NULL GROUP BY 1)
SELECT user_id, practices, practices / total AS share, languages,
    CAST(row_number() OVER (ORDER BY practices DESC, user_id) AS INTEGER) AS rank
FROM u, t WHERE practices / total >= 0.01"""
