"""Unscaled summaries of the learning traces: when, what and how well the cohort practises.

Each function takes the traces (or the raw log where noted) and returns one
aggregate.  Counts include repeated rows; sums skip NULLs and are NULL when
every value is NULL; accuracies are ratios of sums, NULL for a zero or NULL
denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitrace.functions import features as fx
from lexitrace.operators.aggregates import pooled_ratio, practice_stats
from lexitrace.operators.ranking import percent_rank_by_counts, top_k
from lexitrace.operators.traces import LEARNING_TRACES_SQL, learning_traces_sql

LANGUAGE = "learning_language_name"
SEEN = "session_times_seen_word"
CORRECT = "session_times_correct_word"


def daily_language_activity(traces: DataFrame) -> DataFrame:
    """Daily active learners, volume and accuracy per learning language."""
    stats = practice_stats(SEEN, CORRECT)
    return traces.groupBy("created_date", LANGUAGE).agg(
        stats[0], stats[1], F.count_distinct("lexeme_id").alias("lexemes"), *stats[2:]
    )


def weekday_hour_activity(traces: DataFrame) -> DataFrame:
    """Volume, learners and accuracy by weekday and UTC hour."""
    return traces.groupBy("day_of_week_name", fx.hour_of_day("created_at").alias("hour_of_day")).agg(
        *practice_stats(SEEN, CORRECT)
    )


def hourly_language_series(traces: DataFrame) -> DataFrame:
    """Hourly series of volume and accuracy per learning language."""
    return traces.groupBy(LANGUAGE, fx.rounded_hour("created_at").alias("rounded_hour")).agg(
        *practice_stats(SEEN, CORRECT)
    )


def family_activity_summary(traces: DataFrame) -> DataFrame:
    """The project question without scaling: volume, accuracy and recall per family."""
    stats = practice_stats(SEEN, CORRECT)
    return traces.groupBy("learning_language_is_germanic", "learning_language_is_romance").agg(
        stats[0],
        stats[1],
        F.count_distinct(LANGUAGE).alias("languages"),
        *stats[2:],
        F.avg("history_learning_rate").alias("mean_history_rate"),
        F.avg("probability_recall_word").alias("mean_recall"),
    )


def lexeme_difficulty(traces: DataFrame) -> DataFrame:
    """Volume, learners, recall and accuracy of each practised word."""
    return traces.groupBy(LANGUAGE, "lexeme_id").agg(
        F.count(F.lit(1)).alias("practices"),
        F.count_distinct("user_id").alias("learners"),
        F.avg("probability_recall_word").alias("mean_recall"),
        F.sum(SEEN).alias("seen"),
        F.sum(CORRECT).alias("correct"),
        pooled_ratio(CORRECT, SEEN).alias("accuracy"),
        F.avg("lexeme_familiarity").alias("mean_familiarity"),
    )


def hardest_lexemes_top_k(difficulty: DataFrame, k: int = 10, min_seen: int = 20) -> DataFrame:
    """The ``k`` words of lowest accuracy per language among those seen ``min_seen`` times."""
    eligible = difficulty.where(F.col("lexeme_id").isNotNull() & (F.col("seen") >= min_seen))
    ranked = top_k(eligible, [LANGUAGE], [F.col("accuracy").asc(), F.col("lexeme_id").asc()], k)
    return ranked.select(LANGUAGE, "rank", "lexeme_id", "seen", "correct", "accuracy", "learners")


def forgetting_curve(traces: DataFrame, max_day: int = 30) -> DataFrame:
    """Mean recall and decay by whole days of lag (``max_day`` means that many or more)."""
    lag = F.col("lag_seconds_since_last_practice")
    rows = traces.where(lag.isNotNull() & (lag >= 0) & F.col("probability_recall_word").isNotNull())
    lag_day = F.least(F.floor(lag / F.lit(86400)), F.lit(max_day)).cast("int")
    return rows.groupBy(LANGUAGE, lag_day.alias("lag_day")).agg(
        F.count(F.lit(1)).alias("practices"),
        F.avg("probability_recall_word").alias("mean_recall"),
        F.avg("time_decay_factor").alias("mean_decay"),
    )


def exposure_bucket(seen: str) -> F.Column:
    """``floor(log2(seen + 1))`` computed exactly: the bit length of ``seen + 1``, minus one."""
    return (F.length(F.bin(F.col(seen) + 1)) - 1).cast("int")


def recall_by_exposure(traces: DataFrame) -> DataFrame:
    """Mean recall and lifetime accuracy by doubling buckets of earlier exposures."""
    seen = F.col("total_times_seen_word")
    rows = traces.where(seen.isNotNull() & (seen >= 0) & F.col("probability_recall_word").isNotNull())
    return rows.groupBy(LANGUAGE, exposure_bucket("total_times_seen_word").alias("exposure_bucket")).agg(
        F.count(F.lit(1)).alias("practices"),
        F.avg("probability_recall_word").alias("mean_recall"),
        F.avg("history_learning_rate").alias("mean_history_rate"),
    )


def family_gap_by_exposure(traces: DataFrame) -> DataFrame:
    """Germanic and Romance accuracy, and their gap, by doubling buckets of earlier exposures."""
    families = {"germanic": F.col("learning_language_is_germanic"), "romance": F.col("learning_language_is_romance")}
    seen, correct = F.col("session_times_seen_word"), F.col("session_times_correct_word")
    totals = []
    for family, member in families.items():
        total = F.sum(F.when(member, seen))
        totals.append(F.count_if(member).alias(f"{family}_practices"))
        totals.append(F.try_divide(F.sum(F.when(member, correct)), total).alias(f"{family}_accuracy"))
    rows = traces.where((F.col("total_times_seen_word") >= 0) & (families["germanic"] | families["romance"]))
    gaps = rows.groupBy(exposure_bucket("total_times_seen_word").alias("exposure_bucket")).agg(*totals)
    return gaps.withColumn("accuracy_gap", F.col("germanic_accuracy") - F.col("romance_accuracy"))


def session_accuracy_histogram(traces: DataFrame, bins: int = 10) -> DataFrame:
    """Distribution of in-session accuracy per language in ``bins`` equal bins of [0, 1)."""
    rate = F.col("session_learning_rate")
    b = F.least(F.greatest(F.floor(rate * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = traces.where(rate.isNotNull()).groupBy(LANGUAGE, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("practices")
    )
    # At most ``bins`` rows per language: a per-language window over them is tiny.
    total = F.sum("practices").over(Window.partitionBy(LANGUAGE))
    return counts.withColumn("share", F.col("practices") / total)


def learner_language_stats(traces: DataFrame) -> DataFrame:
    """Per (language, learner): practices, seen, correct and pooled accuracy."""
    return traces.groupBy(LANGUAGE, "user_id").agg(
        F.count(F.lit(1)).alias("practices"),
        F.sum(SEEN).alias("seen"),
        F.sum(CORRECT).alias("correct"),
        pooled_ratio(CORRECT, SEEN).alias("accuracy"),
    )


def top_learners_by_language(traces: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active learners per language, with their accuracy."""
    ranked = top_k(
        learner_language_stats(traces), [LANGUAGE], [F.col("practices").desc(), F.col("user_id").asc()], k
    )
    return ranked.select(LANGUAGE, "rank", "user_id", "practices", "accuracy")


def learner_accuracy_percentiles(traces: DataFrame) -> DataFrame:
    """Each learner's percentile rank of pooled accuracy within the language."""
    stats = learner_language_stats(traces).where(F.col("accuracy").isNotNull())
    ranked = percent_rank_by_counts(stats, [LANGUAGE], "accuracy")
    return ranked.select(LANGUAGE, "user_id", "seen", "correct", "accuracy", "percent_rank")


def cross_family_learners(traces: DataFrame) -> DataFrame:
    """Accuracy in Germanic versus Romance languages for learners who study both."""
    g = F.col("learning_language_is_germanic")
    r = F.col("learning_language_is_romance")

    def family(flag, name):
        seen = F.sum(F.when(flag, F.col(SEEN)))
        correct = F.sum(F.when(flag, F.col(CORRECT)))
        return [
            seen.alias(f"{name}_seen"),
            correct.alias(f"{name}_correct"),
            F.try_divide(correct.cast("double"), seen.cast("double")).alias(f"{name}_accuracy"),
        ]

    per_user = traces.groupBy("user_id").agg(
        F.count_if(g).alias("_g"), F.count_if(r).alias("_r"), *family(g, "germanic"), *family(r, "romance")
    )
    both = per_user.where((F.col("_g") > 0) & (F.col("_r") > 0))
    return both.select(
        "user_id",
        "germanic_seen",
        "germanic_correct",
        "germanic_accuracy",
        "romance_seen",
        "romance_correct",
        "romance_accuracy",
        (F.col("germanic_accuracy") - F.col("romance_accuracy")).alias("accuracy_gap"),
    )


def weekly_cohort_retention(traces: DataFrame) -> DataFrame:
    """Active learners per week after the week of their first practice, by start cohort.

    Practices without a learner belong to no cohort.  A learner is reduced to the set of
    active weeks, which the weeks that the data spans bound, however active the learner is.
    """
    week = F.to_date(F.date_trunc("week", "created_at"))
    learners = traces.where("user_id IS NOT NULL").groupBy("user_id").agg(F.min(week).alias("cohort_week"), F.collect_set(week).alias("weeks"))
    active = learners.select("cohort_week", F.explode("weeks").alias("week"))
    offset = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    counts = active.groupBy("cohort_week", offset).agg(F.count(F.lit(1)).alias("active_learners"))
    # All of a cohort are active in its first week.
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_learners"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "week_offset", "active_learners", size.alias("cohort_size"))


def family_scaled_history_rate(traces: DataFrame, cohort: str = "native_language") -> DataFrame:
    """Scaled lifetime accuracy per family, scaled within each ``cohort`` value.

    Same measure as the historical-learning-rate mart, with the minimum and
    maximum taken per cohort rather than over all rows.
    """
    keys = [cohort, "learning_language_is_germanic", "learning_language_is_romance"]
    x = "history_learning_rate"
    grouped = traces.groupBy(*keys).agg(
        F.avg(x).alias("_avg"), F.min(x).alias("_min"), F.max(x).alias("_max"), F.count(F.lit(1)).alias("traces")
    )
    extremes = grouped.groupBy(cohort).agg(F.min("_min").alias("_lo"), F.max("_max").alias("_hi"))
    out = grouped.join(extremes, cohort)
    scaled = F.try_divide(F.col("_avg") - F.col("_lo"), F.when(F.col("_hi") != F.col("_lo"), F.col("_hi") - F.col("_lo")))
    return out.select(*keys, scaled.alias("avg_history_learning_rate"), "traces")


# DuckDB SQL of the reports over the learning traces, used to check them.
_T = f"WITH traces AS ({LEARNING_TRACES_SQL})"
_STATS = """count(*) AS practices, count(DISTINCT user_id) AS learners,
    CAST(sum(session_times_seen_word) AS BIGINT) AS seen,
    CAST(sum(session_times_correct_word) AS BIGINT) AS correct,
    sum(session_times_correct_word) / NULLIF(sum(session_times_seen_word), 0) AS accuracy"""

DAILY_LANGUAGE_ACTIVITY_SQL = f"""{_T}
SELECT created_date, learning_language_name, count(*) AS practices,
    count(DISTINCT user_id) AS learners, count(DISTINCT lexeme_id) AS lexemes,
    CAST(sum(session_times_seen_word) AS BIGINT) AS seen,
    CAST(sum(session_times_correct_word) AS BIGINT) AS correct,
    sum(session_times_correct_word) / NULLIF(sum(session_times_seen_word), 0) AS accuracy
FROM traces GROUP BY 1, 2"""

WEEKDAY_HOUR_ACTIVITY_SQL = f"""{_T}
SELECT day_of_week_name, CAST(hour(created_at) AS INTEGER) AS hour_of_day, {_STATS}
FROM traces GROUP BY 1, 2"""

HOURLY_LANGUAGE_SERIES_SQL = f"""{_T}
SELECT learning_language_name, date_trunc('hour', created_at) AS rounded_hour, {_STATS}
FROM traces GROUP BY 1, 2"""

FAMILY_ACTIVITY_SUMMARY_SQL = f"""{_T}
SELECT learning_language_is_germanic, learning_language_is_romance, count(*) AS practices,
    count(DISTINCT user_id) AS learners, count(DISTINCT learning_language_name) AS languages,
    CAST(sum(session_times_seen_word) AS BIGINT) AS seen,
    CAST(sum(session_times_correct_word) AS BIGINT) AS correct,
    sum(session_times_correct_word) / NULLIF(sum(session_times_seen_word), 0) AS accuracy,
    avg(history_learning_rate) AS mean_history_rate, avg(probability_recall_word) AS mean_recall
FROM traces GROUP BY 1, 2"""

_DIFFICULTY = """SELECT learning_language_name, lexeme_id, count(*) AS practices,
    count(DISTINCT user_id) AS learners, avg(probability_recall_word) AS mean_recall,
    CAST(sum(session_times_seen_word) AS BIGINT) AS seen,
    CAST(sum(session_times_correct_word) AS BIGINT) AS correct,
    sum(session_times_correct_word) / NULLIF(sum(session_times_seen_word), 0) AS accuracy,
    avg(lexeme_familiarity) AS mean_familiarity
FROM traces GROUP BY 1, 2"""

LEXEME_DIFFICULTY_SQL = f"{_T}\n{_DIFFICULTY}"

HARDEST_LEXEMES_TOP_K_SQL = f"""{_T}, d AS ({_DIFFICULTY}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY learning_language_name
                                        ORDER BY accuracy, lexeme_id) AS INTEGER) AS rank
      FROM d WHERE lexeme_id IS NOT NULL AND seen >= 20)
SELECT learning_language_name, rank, lexeme_id, seen, correct, accuracy, learners FROM r WHERE rank <= 10"""

FORGETTING_CURVE_SQL = f"""{_T}
SELECT learning_language_name,
    CAST(least(floor(lag_seconds_since_last_practice / 86400), 30) AS INTEGER) AS lag_day,
    count(*) AS practices, avg(probability_recall_word) AS mean_recall, avg(time_decay_factor) AS mean_decay
FROM traces
WHERE lag_seconds_since_last_practice >= 0 AND probability_recall_word IS NOT NULL
GROUP BY 1, 2"""

RECALL_BY_EXPOSURE_SQL = f"""{_T}
SELECT learning_language_name, CAST(floor(log2(total_times_seen_word + 1)) AS INTEGER) AS exposure_bucket,
    count(*) AS practices, avg(probability_recall_word) AS mean_recall,
    avg(history_learning_rate) AS mean_history_rate
FROM traces
WHERE total_times_seen_word >= 0 AND probability_recall_word IS NOT NULL
GROUP BY 1, 2"""

SESSION_ACCURACY_HISTOGRAM_SQL = f"""{_T},
b AS (SELECT learning_language_name,
             CAST(least(greatest(floor(session_learning_rate * 10), 0), 9) AS INTEGER) AS bin, count(*) AS practices
      FROM traces WHERE session_learning_rate IS NOT NULL GROUP BY 1, 2)
SELECT *, practices / sum(practices) OVER (PARTITION BY learning_language_name) AS share FROM b"""

_LEARNER_STATS = """SELECT learning_language_name, user_id, count(*) AS practices,
    CAST(sum(session_times_seen_word) AS BIGINT) AS seen,
    CAST(sum(session_times_correct_word) AS BIGINT) AS correct,
    sum(session_times_correct_word) / NULLIF(sum(session_times_seen_word), 0) AS accuracy
FROM traces GROUP BY 1, 2"""

TOP_LEARNERS_BY_LANGUAGE_SQL = f"""{_T}, s AS ({_LEARNER_STATS}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY learning_language_name
                                        ORDER BY practices DESC, user_id) AS INTEGER) AS rank FROM s)
SELECT learning_language_name, rank, user_id, practices, accuracy FROM r WHERE rank <= 10"""

LEARNER_ACCURACY_PERCENTILES_SQL = f"""{_T}, s AS ({_LEARNER_STATS})
SELECT learning_language_name, user_id, seen, correct, accuracy,
    percent_rank() OVER (PARTITION BY learning_language_name ORDER BY accuracy) AS percent_rank
FROM s WHERE accuracy IS NOT NULL"""

CROSS_FAMILY_LEARNERS_SQL = f"""{_T},
u AS (SELECT user_id,
    CAST(sum(CASE WHEN learning_language_is_germanic THEN session_times_seen_word END) AS BIGINT) AS germanic_seen,
    CAST(sum(CASE WHEN learning_language_is_germanic THEN session_times_correct_word END) AS BIGINT) AS germanic_correct,
    CAST(sum(CASE WHEN learning_language_is_romance THEN session_times_seen_word END) AS BIGINT) AS romance_seen,
    CAST(sum(CASE WHEN learning_language_is_romance THEN session_times_correct_word END) AS BIGINT) AS romance_correct,
    count(*) FILTER (WHERE learning_language_is_germanic) AS g,
    count(*) FILTER (WHERE learning_language_is_romance) AS r
  FROM traces GROUP BY 1)
SELECT user_id, germanic_seen, germanic_correct, germanic_correct / NULLIF(germanic_seen, 0) AS germanic_accuracy,
    romance_seen, romance_correct, romance_correct / NULLIF(romance_seen, 0) AS romance_accuracy,
    germanic_correct / NULLIF(germanic_seen, 0) - romance_correct / NULLIF(romance_seen, 0) AS accuracy_gap
FROM u WHERE g > 0 AND r > 0"""

WEEKLY_COHORT_RETENTION_SQL = f"""{_T},
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', created_at) AS DATE) AS week FROM traces WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY 1),
z AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
    count(DISTINCT a.user_id) AS active_learners, any_value(z.cohort_size) AS cohort_size
FROM a JOIN c USING (user_id) JOIN z USING (cohort_week) GROUP BY 1, 2"""

FAMILY_GAP_BY_NATIVE_LANGUAGE_SQL = f"""WITH traces AS ({learning_traces_sql(native=None)}),
x AS (SELECT *, min(history_learning_rate) OVER (PARTITION BY native_language) AS lo,
              max(history_learning_rate) OVER (PARTITION BY native_language) AS hi FROM traces)
SELECT native_language, learning_language_is_germanic, learning_language_is_romance,
    avg((history_learning_rate - lo) / NULLIF(hi - lo, 0)) AS avg_history_learning_rate, count(*) AS traces
FROM x GROUP BY 1, 2, 3"""
