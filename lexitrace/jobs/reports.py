"""Entry points of the unscaled reports and learner views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitrace.jobs.common import source, traces
from lexitrace.operators.quality import deduplicate
from lexitrace.operators.staging import stage_practice_log
from lexitrace.operators.traces import learning_traces
from lexitrace.plans import family_gap, learners, progress, reports
from lexitrace.sources.calendar import date_dimension


def daily_language_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_language_activity(traces(spark, data_dir))


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_hour_activity(traces(spark, data_dir))


def hourly_language_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_language_series(traces(spark, data_dir))


def family_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.family_activity_summary(traces(spark, data_dir))


def lexeme_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lexeme_difficulty(traces(spark, data_dir))


def hardest_lexemes_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hardest_lexemes_top_k(reports.lexeme_difficulty(traces(spark, data_dir)))


def forgetting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.forgetting_curve(traces(spark, data_dir))


def recall_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recall_by_exposure(traces(spark, data_dir))


def family_gap_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.family_gap_by_exposure(traces(spark, data_dir))


def session_accuracy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.session_accuracy_histogram(traces(spark, data_dir))


def top_learners_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_learners_by_language(traces(spark, data_dir))


def learner_accuracy_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.learner_accuracy_percentiles(traces(spark, data_dir))


def cross_family_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cross_family_learners(traces(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_cohort_retention(traces(spark, data_dir))


def family_gap_by_native_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The family comparison for every native cohort, each scaled within itself.

    Staging is shared: the next-practice window runs once over the whole log,
    and the native-language join keeps exactly the cohorts with a known code.
    """
    all_cohorts = learning_traces(
        stage_practice_log(source(spark, data_dir, "practice_log"), native=None),
        source(spark, data_dir, "languages"),
        date_dimension(spark),
    )
    return reports.family_scaled_history_rate(all_cohorts, cohort="native_language")


def practice_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.practice_sessions(source(spark, data_dir, "practice_log"))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.session_length_distribution(source(spark, data_dir, "practice_log"))


def learner_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.learner_streaks(source(spark, data_dir, "practice_log"))


def latest_series_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.latest_series_state(source(spark, data_dir, "practice_log"))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.review_queue(learners.latest_series_state(source(spark, data_dir, "practice_log")))


def user_language_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.user_language_summary(source(spark, data_dir, "practice_log"))


def language_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.language_pair_summary(source(spark, data_dir, "practice_log"))


def distance_vs_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.distance_vs_accuracy(
        source(spark, data_dir, "practice_log"), source(spark, data_dir, "language_distances")
    )


def heavy_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.heavy_learners(source(spark, data_dir, "practice_log"))


def family_progress_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.family_progress_over_time(traces(spark, data_dir))


def spacing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.spacing_effect(deduplicate(source(spark, data_dir, "practice_log")))


def exposures_until_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.exposures_until_learned(traces(spark, data_dir))


def adjusted_family_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_gap.adjusted_family_gap(traces(spark, data_dir))
