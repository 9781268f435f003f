"""Document quality rules, run as a short-circuit cascade.

A document is kept if it passes every rule.  The order of the rules changes only
the work: each rule's cost and the share it rejects are measured on a sample, and
the rule with the most rejections per cost runs first.  A later rule is computed
only for documents that passed the earlier ones.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitrace.llm.sampling import bounded_sample
from lexitrace.llm.text_measures import SYMBOLS, duplicate_lines, matching_chars, repeated_line_chars, with_word_measures, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 2000
# Times that the sample is read to measure a rule's cost.
COST_REPEATS = 10


def standard_rules() -> dict[str, Column]:
    """True where a document fails, over ``text`` and the base measures."""
    text, n = F.col("text"), F.col("n_words")
    letters = matching_chars(text, r"\p{L}")
    return {
        "symbols": F.col("n_symbols") > 0.1 * n,
        "word_length": ~F.col("word_chars").between(2.5 * n, 15 * n),
        # By characters: a short line that returns says little about a long text.
        "repeated_lines": (F.col("n_dup_lines") > 0) & (repeated_line_chars(text) > 0.3 * F.length(text)),
        "shouting": matching_chars(text, r"\p{Lu}") > 0.3 * letters,
        "exclamations": matching_chars(text, "!") > 0.2 * n,
        "few_letters": letters < 0.7 * F.col("word_chars"),
        # The vocabulary of any long text grows about as the square root of its length.
        "few_distinct_words": F.size(F.array_distinct(words(text))) < F.least(0.1 * n, 10 * F.sqrt(n)),
    }


def base_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    A null or empty text has zero of everything and fails.
    """
    measured = with_word_measures(docs).withColumns(
        {"n_symbols": matching_chars(F.col("text"), SYMBOLS), "n_dup_lines": duplicate_lines(F.col("text"))}
    )
    repeats = F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT
    judged = measured.select("*", ((F.col("n_words") < MIN_WORDS) | repeats).alias("base_failed"))
    # A filter on a measure would be pushed below it and compute it again for every
    # use; no filter passes an explode.
    return judged.select(F.explode_outer(F.array(F.struct(*judged.columns))).alias("row")).select("row.*")


def order_rules(docs: DataFrame, rules: Mapping[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules`` by falling rejections per second on a sample of ``docs`` (``text``).

    Only documents that pass the base check count, as the rules see no others.  A rule's
    cost is what it adds to reading the sample, which is read several times over.  Rules
    that reject nothing keep their order and come last.
    """
    passed = base_measures(bounded_sample(docs.select("text"), sample_rows, F.col("text"))).where("NOT base_failed").cache()
    repeated = passed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(COST_REPEATS))))

    def seconds(rule: Column) -> float:
        began = time.perf_counter()
        repeated.agg(F.count_if(rule)).first()
        return time.perf_counter() - began

    try:
        shares = passed.agg(*[F.avg(F.coalesce(rule, F.lit(False)).cast("int")).alias(name) for name, rule in rules.items()]).first()
        rejecting = [name for name in rules if shares[name]]
        # The shorter of two times leaves out the compilation of the rule.
        costs = {name: min(seconds(rules[name]) for _ in range(2)) for name in rejecting}
        nothing = min(seconds(F.col("base_failed")) for _ in range(2)) if len(rejecting) > 1 else 0.0
    finally:
        passed.unpersist()
    value = {name: shares[name] / max(costs[name] - nothing, 1e-3) for name in rejecting}
    return sorted(rules, key=lambda name: -value.get(name, 0.0))


def cascade(rules: Mapping[str, Column], order: list[str]) -> Column:
    """True where no rule fails; evaluation stops at the first that does."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(F.coalesce(rules[name], F.lit(False)), F.lit(False)).otherwise(verdict)
    return verdict


def judge_documents(docs: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Base measures and verdict of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the measures, ``base_failed`` and ``kept``.  Rules that
    cannot be decided (null) do not reject.  Repeated rows are judged alike.
    """
    rules = rules or standard_rules()
    texts = docs.select("doc_id", "text")
    order = order_rules(docs, rules)
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(cascade(rules, order))
    return base_measures(texts).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept")
    )


def keep_good_documents(docs: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are."""
    rules = rules or standard_rules()
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("text"))
    order = order_rules(docs, rules)
    return base_measures(rows).where(~F.col("base_failed") & cascade(rules, order)).select("doc.*")
