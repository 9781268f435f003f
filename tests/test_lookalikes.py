"""English lookalikes against a plain comparison of all words."""

from __future__ import annotations

import random
import unicodedata

import pytest

from lexitrace.jobs import grammar
from lexitrace.jobs.common import source
from lexitrace.plans import lookalikes


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(word: str, english: list[str]) -> tuple[float, str]:
    unlike, best = min((distance(word, e) / max(len(word), len(e)), e) for e in english)
    return best, pytest.approx(1 - unlike)


def test_blocks_find_the_closest_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(lookalikes, "BLOCK_WORDS", 40)
    rng = random.Random(4)
    words, english = ({"".join(rng.choices("abcdeé𝒳", k=rng.randint(1, 9))) for _ in range(150)} for _ in range(2))
    words |= {"", "a" * 500, next(iter(english))}
    frames = [spark.createDataFrame([(w,) for w in part], "word string") for part in (words, english)]
    found = {r.word: (r.english_lemma, r.likeness) for r in lookalikes.closest_words(*frames).collect()}
    assert found == {w: closest(w, list(english)) for w in words}
    assert lookalikes.closest_words(frames[0], frames[1].limit(0)).count() == 0


def test_every_learnt_word_keeps_its_accuracy(spark, small_dir):
    found = grammar.english_lookalikes(spark, small_dir).collect()
    lemmas = {(r.learning_language_name, r.lemma): r for r in grammar.lemma_accuracy(spark, small_dir).collect()}
    learnt = {k for k in lemmas if k[1] is not None and k[0] != "English"}
    assert {(r.learning_language_name, r.lemma) for r in found} == learnt and len(found) == len(learnt)
    strings = source(spark, small_dir, "practice_log").where("learning_language = 'en' AND lexeme_string LIKE '%/%'").select("lexeme_string").distinct()
    english = {unicodedata.normalize("NFC", r[0].split("/", 1)[1].split("<")[0].lower()) for r in strings.collect()} - {""}
    for r in found[::25]:
        of = lemmas[r.learning_language_name, r.lemma]
        assert (r.practices, r.accuracy) == (of.practices, of.accuracy)
        assert (r.english_lemma, r.likeness) == closest(unicodedata.normalize("NFC", r.lemma.lower()), list(english))
