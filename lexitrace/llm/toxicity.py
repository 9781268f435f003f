"""Toxicity of documents and their sentences, learned from document labels only.

Multiple-instance learning: a document is a bag of sentences, and is toxic if at
least one of them is.  A sentence's probability is ``1 - exp(-sum of its words'
rates)``, and noisy-or combines the sentences with a rate that every document
has, which takes up wrong labels.  The rates are fitted by expectation
maximisation, which needs no step size: each toxic document's evidence is shared
out among the words that explain it.  Words count by their beginnings, so that
inflected and compound forms of an insult support each other, and only beginnings
that are significantly more frequent in toxic documents take part: the model is a
short list.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitrace.llm.sampling import bounded_sample

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"[^\W\d_]+")
# A word is described by its first 4 to 8 letters; a shorter word by itself.
STEMS = range(4, 9)
# Labelled documents the model is fitted on, about.
TRAINING_DOCUMENTS = 8_000
# Chance that any stem without a meaning enters the model.
SIGNIFICANCE = 0.05
# Sentences without toxicity that each stem is taken to have been seen in besides.
PRIOR_SENTENCES = 0.5
THRESHOLD = 0.3

SCORED = "score double, sentences array<struct<start: int, stop: int, score: double>>"


def stems(words: Iterable[str]) -> set[str]:
    """Beginnings of ``words``, each once."""
    return {word[:n] for word in set(words) for n in STEMS}


@dataclass(frozen=True)
class ToxicityModel:
    """``base``: rate of any document; ``rates``: rate of each stem per sentence that holds it."""

    base: float
    rates: dict[str, float]

    @cached_property
    def starts(self) -> frozenset[str]:
        return frozenset(stem[: STEMS[0]] for stem in self.rates)

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability that ``text`` is toxic, and the sentences that hold evidence:
        their bounds in code points and their own probability."""
        total, sentences = self.base, []
        for found in SENTENCE.finditer(text or ""):
            if telling := [w for w in WORD.findall(found[0].lower()) if w[: STEMS[0]] in self.starts]:
                rate = sum(self.rates.get(stem, 0.0) for stem in stems(telling))
                if rate:
                    total += rate
                    sentences.append((found.start(), found.end(), 1 - math.exp(-rate)))
        return 1 - math.exp(-total), sentences


def telling_stems(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Stems whose share of toxic documents is above the overall share by more than
    chance explains, by the Chernoff bound over all stems together."""
    held, held_toxic = Counter(), Counter()
    for text, label in zip(texts, toxic):
        found = stems(WORD.findall(text))
        held.update(found)
        if label:
            held_toxic.update(found)
    overall, needed = float(toxic.mean()), math.log(max(1, len(held)) / SIGNIFICANCE)

    def surprise(stem: str, k: int) -> float:
        n = held[stem]
        clean = (n - k) * math.log((n - k) / n / (1 - overall)) if k < n else 0.0
        return k * math.log(k / n / overall) + clean

    return [stem for stem, k in held_toxic.items() if k > held[stem] * overall and surprise(stem, k) > needed]


def fit(texts: list[str | None], toxic: list[int], rounds: int = 500, tolerance: float = 1e-4) -> ToxicityModel:
    """Fit a model to labelled documents; stops when no rate moves by more than ``tolerance``."""
    y = np.array(toxic, dtype=bool)
    if not y.any():
        return ToxicityModel(0.0, {})
    texts = [(text or "").lower() for text in texts]
    vocabulary = {stem: i for i, stem in enumerate(telling_stems(texts, y))}
    starts = {stem[: STEMS[0]] for stem in vocabulary}
    entries = []
    for d, text in enumerate(texts):
        bag = Counter()
        for sentence in SENTENCE.findall(text):
            bag.update(stems(w for w in WORD.findall(sentence) if w[: STEMS[0]] in starts) & vocabulary.keys())
        entries += [(d, vocabulary[stem], n) for stem, n in bag.items()]
    doc, stem, count = np.array(entries, dtype=np.int64).reshape(-1, 3).T
    seen = np.bincount(stem, count, len(vocabulary)) + PRIOR_SENTENCES
    base, rates = float(y.mean()) / 2, np.full(len(vocabulary), 0.01)
    for _ in range(rounds):
        total = base + np.bincount(doc, rates[stem] * count, len(y))
        share = np.where(y, 1 / -np.expm1(-total), 0.0)
        new = rates * np.bincount(stem, share[doc] * count, len(vocabulary)) / seen
        moved = np.abs(new - rates).max(initial=0)
        base, rates = float(base * share.sum() / len(y)), new
        if moved < tolerance:
            break
    return ToxicityModel(base, {stem: float(rates[i]) for stem, i in vocabulary.items() if rates[i] > 1e-3})


def train(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on about ``max_documents`` rows of ``labelled`` (``text``, ``toxic``), chosen by text hash."""
    rows = labelled.where("toxic IS NOT NULL").select("text", "toxic")
    sample = bounded_sample(rows, max_documents, F.col("text")).toPandas()
    return fit(sample["text"].tolist(), sample["toxic"].tolist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` and the offending ``sentences`` of a string column."""

    @F.pandas_udf(SCORED)
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.score(text) for text in texts], columns=["score", "sentences"])

    return scored(text)


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` and offending ``sentences`` of every row.

    A null or empty text has no sentence and gets the model's base probability.
    """
    scored = docs.select("doc_id", toxicity(F.col("text"), model).alias("t"))
    return scored.select("doc_id", "t.score", (F.col("t.score") >= threshold).cast("int").alias("predicted"), "t.sentences")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their columns as they are."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    return rows.where(toxicity(F.col("doc.text"), model)["score"] < threshold).select("doc.*")
