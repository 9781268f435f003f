"""Memory half-lives that fit observed recall best, and what follows from them.

Expected recall after ``t`` days is ``2 ** (-t / h)``.  Its squared error as a function
of the half-life ``h`` can have several dips, so a local search may stop in the wrong
one.  The fit here covers the whole range with intervals.  From the error, its slope
and a bound on its curvature at the middle of an interval follows the least error that
the interval can hold; only intervals that could still beat the best one found are
divided further.  What remains is within ``TOLERANCE`` of the least error there is.

Practices of one word and lag are added up first.  The rest is dealt by ranges of word
and lag, so a word that makes up much of the log is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitrace.session import checkpoint_root

SHORTEST, LONGEST = 1 / 96, 274.0  # days
FIRST_INTERVALS, PARTS = 128, 8
# Allowed excess of a fit's squared error: a share of it, and a constant.
TOLERANCE = (5e-4, 5e-7)
SPLIT_DATE = "2013-03-11"


def _errors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For some rows of each word: the error at the middle of each interval, its slope, and
    a bound on its curvature.  Intervals lie on the logarithm of the half-life."""
    for frame in frames:
        out = []
        for word, part in frame.groupby("word", sort=False):
            middles, width = np.asarray(part["middles"].iloc[0]), part["width"].iloc[0]
            n, recall, squares, size = (part[c].to_numpy(float)[:, None] for c in ("n", "recall", "squares", "size"))
            # Decay is e to the minus ``steep``, which grows as the half-life falls.
            steep = np.log(2) * part["lag"].to_numpy(float)[:, None] / np.exp(middles)
            left = np.exp(-steep)
            error = (squares - 2 * left * recall + n * left**2).sum(axis=0)
            slope = (2 * (n * left - recall) * steep * left).sum(axis=0)
            steepest, most = steep * np.exp(width), np.exp(-steep * np.exp(-width))
            curve = (2 * n * (steepest * most) ** 2 + 2 * (n + size) * steepest * (steepest + 1) * most).sum(axis=0)
            out.append((word, width, middles, error, slope, curve, part["best"].iloc[0], part["best_error"].iloc[0]))
        yield pd.DataFrame(out, columns=["word", "width", "middles", "error", "slope", "curve", "best", "best_error"])


def _narrowed(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
    """The best half-life of a word so far, and the intervals that may hold a better one."""
    width, middles = parts["width"].iloc[0], np.asarray(parts["middles"].iloc[0])
    error, slope, curve = (np.sum(np.stack(parts[c].to_list()), axis=0) for c in ("error", "slope", "curve"))
    at = int(error.argmin())
    best, best_error = min((float(error[at]), float(middles[at])), (parts["best_error"].iloc[0], parts["best"].iloc[0]))[::-1]
    least = np.maximum(error - np.abs(slope) * width - curve * width**2 / 2, 0)
    open_middles = middles[least < best_error * (1 - TOLERANCE[0]) - TOLERANCE[1]]
    inner = (np.arange(PARTS) * 2 + 1 - PARTS) / PARTS * width
    return pd.DataFrame([(key[0], width / PARTS, (open_middles[:, None] + inner).ravel(), best, best_error)], columns=["word", "width", "middles", "best", "best_error"])


def fit_half_lives(traces: DataFrame, word: Column) -> DataFrame:
    """``word`` and ``half_life_days`` of every word with practices to fit.

    ``word`` is a string column over ``traces``; a constant gives one half-life for all.
    Practices without recall or lag, with a negative lag, or without a word are left out.
    """
    checkpoint_root(traces.sparkSession)
    lag, recall = F.col("lag_days_since_last_practice"), F.col("probability_recall_word")
    lags = (
        traces.where(recall.isNotNull() & (lag >= 0) & word.isNotNull())
        .groupBy(word.alias("word"), lag.alias("lag"))
        .agg(F.count("*").alias("n"), F.sum(recall).alias("recall"), F.sum(recall**2).alias("squares"), F.sum(F.abs(recall)).alias("size"))
        .repartitionByRange("word", "lag")
        .sortWithinPartitions("word")
        .checkpoint()
    )
    low, high = np.log(SHORTEST), np.log(LONGEST)
    width = (high - low) / FIRST_INTERVALS / 2
    middles = F.transform(F.sequence(F.lit(0), F.lit(FIRST_INTERVALS - 1)), lambda i: F.lit(low) + (2 * i + 1) * width)
    unsolved = lags.withColumns({"middles": middles, "width": F.lit(width), "best": F.lit(low), "best_error": F.lit(float("inf"))})
    numbers = "width double, middles array<double>"
    found = []
    while True:
        errors = unsolved.mapInPandas(
            _errors, f"word string, {numbers}, error array<double>, slope array<double>, curve array<double>, best double, best_error double"
        )
        state = errors.groupBy("word").applyInPandas(_narrowed, f"word string, {numbers}, best double, best_error double").checkpoint()
        found.append(state.where(F.size("middles") == 0).select("word", F.exp("best").alias("half_life_days")))
        rest = state.where(F.size("middles") > 0)
        if rest.isEmpty():
            break
        unsolved = lags.join(rest, "word")
    solved = found[0]
    for more in found[1:]:
        solved = solved.unionByName(more)
    return solved


def lexeme_review_schedule(traces: DataFrame) -> DataFrame:
    """When to review: the time at which each learner's expected recall of a word falls to one half.

    A word's half-life is shared by its learners; words without a practice to fit have none.
    """
    last = traces.where("user_id IS NOT NULL AND lexeme_id IS NOT NULL").groupBy("user_id", "lexeme_id").agg(
        F.max("created_at").alias("last_practice_at")
    )
    half_lives = fit_half_lives(traces, F.col("lexeme_id")).withColumnRenamed("word", "lexeme_id")
    microseconds = F.unix_micros("last_practice_at") + F.round(F.col("half_life_days") * 86_400_000_000).cast("long")
    return last.join(half_lives, "lexeme_id", "left").select(
        "user_id", "lexeme_id", "last_practice_at", "half_life_days", F.timestamp_micros(microseconds).alias("review_at")
    )


def recall_model_comparison(traces: DataFrame, split_date: str = SPLIT_DATE) -> DataFrame:
    """How far four predictions of recall are off on practices from ``split_date`` on.

    They are mean recall, the fixed decay of the traces, one half-life for all words and
    one for each word (the common one for words not practised before); all are fitted on
    practices before ``split_date``.
    """
    checkpoint_root(traces.sparkSession)
    recall, lag = F.col("probability_recall_word"), F.col("lag_days_since_last_practice")
    usable = (
        traces.where(recall.isNotNull() & (lag >= 0))
        .select("lexeme_id", "created_date", "probability_recall_word", "lag_days_since_last_practice", "time_decay_factor")
        .checkpoint()
    )
    train = usable.where(F.col("created_date") < F.lit(split_date).cast("date"))
    test = usable.where(F.col("created_date") >= F.lit(split_date).cast("date"))
    train_rows, mean = train.agg(F.count("*"), F.avg(recall)).first()
    common = fit_half_lives(train, F.lit("")).first()
    common_half_life = F.lit(common.half_life_days if common else None).cast("double")
    half_lives = fit_half_lives(train, F.col("lexeme_id")).withColumnRenamed("word", "lexeme_id")

    def error(prediction: Column) -> Column:
        return F.avg(F.abs(recall - prediction))

    def decay(half_life: Column) -> Column:
        return F.pow(F.lit(2.0), -lag / half_life)

    return test.join(half_lives, "lexeme_id", "left").agg(
        F.lit(train_rows).alias("train_rows"),
        F.count("*").alias("test_rows"),
        common_half_life.alias("common_half_life_days"),
        error(F.lit(mean).cast("double")).alias("mean_mae"),
        error(F.col("time_decay_factor")).alias("decay_mae"),
        error(decay(common_half_life)).alias("common_half_life_mae"),
        error(decay(F.coalesce("half_life_days", common_half_life))).alias("word_half_life_mae"),
    )
