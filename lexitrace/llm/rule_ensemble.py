"""Quality classifier: a sparse ensemble of conjunctive rules over text statistics.

Boosted shallow trees propose rules: every path from a root to a node is a
conjunction of comparisons.  A lasso logistic regression gives most rules weight
zero, and what remains is compiled to one Spark column expression, so scoring
runs without Python.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitrace.llm.components import materialise
from lexitrace.llm.sampling import bounded_sample
from lexitrace.llm.text_measures import duplicate_lines, matching_chars, words

# Labelled documents the ensemble is fitted on, about.
TRAINING_DOCUMENTS = 20_000
TREES = 12
DEPTH = 3
LASSO = 0.002
THRESHOLD = 0.3

Condition = tuple[str, str, float]
BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def text_statistics() -> dict[str, Column]:
    """Statistics of ``text`` that the rules compare; all zero for an empty text."""
    text = F.coalesce("text", F.lit(""))
    n_words = F.size("word_list")
    chars = F.greatest(F.length(text), F.lit(1))
    per_char = {
        "upper_share": r"\p{Lu}",
        "letter_share": r"\p{L}",
        "digit_share": r"0-9",
        "symbol_share": r"#*$%&|<>@^~=_+{}\\\[\]",
        "exclamation_share": "!?",
        "stop_share": ".,;:",
    }
    return {
        "n_words": n_words.cast("double"),
        "word_length": F.length(F.array_join("word_list", "")) / F.greatest(n_words, F.lit(1)),
        "distinct_share": F.size(F.array_distinct("word_list")) / F.greatest(n_words, F.lit(1)),
        "line_chars": chars / (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1),
        "duplicate_lines": duplicate_lines(text).cast("double"),
        **{name: matching_chars(text, letters) / chars for name, letters in per_char.items()},
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text statistics of every row of ``docs``."""
    split = docs.select("doc_id", "text", words(F.col("text")).alias("word_list"))
    return split.select("doc_id", *[value.alias(name) for name, value in text_statistics().items()])


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctions; ``score`` is the logistic of their sum."""

    intercept: float
    rules: Mapping[tuple[Condition, ...], float]

    def score(self) -> Column:
        """Probability of label 1 as an expression over the statistics columns."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules.items():
            total = total + F.when(holds(conditions), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(conditions: tuple[Condition, ...]) -> Column:
    """Column expression of a conjunction of comparisons."""
    parts = [F.col(name) <= bound if sign == "<=" else F.col(name) > bound for name, sign, bound in conditions]
    return reduce(lambda a, b: a & b, parts)


def tree_paths(description: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """Every root-to-node path in Spark's text form of a tree ensemble, once."""
    paths: dict[tuple[Condition, ...], None] = {}
    open_branches: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        if found := BRANCH.match(line):
            depth = len(found[1])
            open_branches = [b for b in open_branches if b[0] < depth]
            open_branches.append((depth, (names[int(found[2])], found[3], float(found[4]))))
            paths[tuple(condition for _, condition in open_branches)] = None
        elif "Tree" in line:
            open_branches = []
    return list(paths)


def train(statistics: DataFrame, label: str, max_documents: int = TRAINING_DOCUMENTS) -> RuleEnsemble:
    """Fit an ensemble to ``label`` (0 or 1) over the other columns but doc_id.

    Uses about ``max_documents`` rows, chosen by hash of doc_id.  With labels of
    one kind only, the ensemble is that label's constant probability.
    """
    names = [c for c in statistics.columns if c not in ("doc_id", label)]
    known = bounded_sample(statistics.where(F.col(label).isNotNull()), max_documents, F.col("doc_id"))
    rows = known.select(F.col(label).cast("double").alias("label"), *names, array_to_vector(F.array(*names)).alias("features")).cache()
    try:
        n, ones = rows.agg(F.count("*"), F.sum("label")).first()
        if not n or ones in (0, n):
            return RuleEnsemble(20.0 if ones else -20.0, {})
        trees = GBTClassifier(maxDepth=DEPTH, maxIter=TREES, seed=5, subsamplingRate=0.7).fit(rows)
        paths = tree_paths(trees.toDebugString, names)
        held = rows.select("label", array_to_vector(F.array(*[holds(p).cast("double") for p in paths])).alias("features")).cache()
        lasso = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, standardization=False, maxIter=200).fit(held)
        held.unpersist()
    finally:
        rows.unpersist()
    weights = {p: float(w) for p, w in zip(paths, lasso.coefficients.toArray()) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


def score_documents(docs: DataFrame, labels: DataFrame, label: str, threshold: float = THRESHOLD) -> DataFrame:
    """Train on the documents that ``labels`` (``doc_id``, the label) covers, score all of ``docs``.

    Returns ``doc_id``, ``score`` and ``predicted``.  The texts are read once.
    Repeated rows are scored alike; a null or empty text has statistics of zero.
    """
    statistics = materialise(with_statistics(docs))
    model = train(statistics.join(labels.select("doc_id", label), "doc_id"), label)
    return statistics.select("doc_id", model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
