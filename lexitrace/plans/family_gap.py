"""The recall gap between Germanic and Romance languages at equal familiarity and equal waits.

A plain difference of means mixes the languages with who practises them and when: words
of one family may be better known or practised sooner.  A least-squares fit holds both
equal, and its error allows for answers of one learner being alike.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitrace.session import checkpoint_root

RESULT = "practices long, learners long, raw_gap double, adjusted_gap double, std_error double"

# Below this share of the largest, an eigenvalue of the scaled moments counts as zero.
SINGULAR = 1e-12


def _inverse(moments: np.ndarray) -> np.ndarray | None:
    """The inverse of a matrix of moments, or None if some column follows from the others."""
    scale = np.sqrt(np.diag(moments))
    if not scale.all():
        return None
    scaled = moments / np.outer(scale, scale)
    values = np.linalg.eigvalsh(scaled)
    if values[0] < SINGULAR * values[-1]:
        return None
    return np.linalg.inv(scaled) / np.outer(scale, scale)


def adjusted_family_gap(traces: DataFrame) -> DataFrame:
    """One row: the raw gap in recall, the gap at equal familiarity and lag, and its standard error.

    The log is read once, into the moments of each learner.  The fit follows from their
    sums, and so do each learner's residuals, which the clustered standard error needs.
    """
    spark = traces.sparkSession
    checkpoint_root(spark)
    germanic = F.col("learning_language_is_germanic")
    lag = F.col("lag_seconds_since_last_practice")
    rows = traces.where(
        (germanic != F.col("learning_language_is_romance"))
        & F.col("user_id").isNotNull()
        & F.col("lexeme_familiarity").isNotNull()
        & F.col("probability_recall_word").between(0, 1)
        & (lag >= 0)
    ).select(
        "user_id",
        F.lit(1.0).alias("x0"),
        germanic.cast("double").alias("x1"),
        F.col("lexeme_familiarity").alias("x2"),
        F.log1p(lag.cast("double")).alias("x3"),
        F.col("probability_recall_word").alias("y"),
    )
    terms = ["x0", "x1", "x2", "x3"]
    products = [(a, b) for i, a in enumerate(terms) for b in [*terms[i:], "y"]]
    by_learner = rows.groupBy("user_id").agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}{b}") for a, b in products]).checkpoint()
    total = by_learner.agg(F.count("*").alias("learners"), *[F.sum(a + b).alias(a + b) for a, b in products]).first()

    if total.learners == 0:
        return spark.createDataFrame([(0, 0, None, None, None)], RESULT)
    practices, in_germanic = total.x0x0, total.x0x1
    raw_gap = adjusted_gap = std_error = None
    if 0 < in_germanic < practices:
        raw_gap = total.x1y / in_germanic - (total.x0y - total.x1y) / (practices - in_germanic)
    inverse = _inverse(np.array([[total[min(a, b) + max(a, b)] for b in terms] for a in terms]))
    if inverse is not None:
        fit = inverse @ np.array([total[f"{a}y"] for a in terms])
        adjusted_gap = float(fit[1])
        # How far the learner's residuals move the gap.
        pull = F.lit(0.0)
        for a, weight in zip(terms, inverse[1]):
            expected = sum((F.col(min(a, b) + max(a, b)) * float(c) for b, c in zip(terms, fit)), F.lit(0.0))
            pull += (F.col(f"{a}y") - expected) * float(weight)
        std_error = by_learner.agg(F.sqrt(F.sum(pull * pull))).first()[0]
    return spark.createDataFrame([(int(practices), total.learners, raw_gap, adjusted_gap, std_error)], RESULT)
