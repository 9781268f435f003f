"""For every word that is learnt, the English word that is spelled most like it.

Both vocabularies are cut into blocks, and each pair of blocks is compared in one task,
so neither has to fit anywhere as a whole.  Letters that two words share limit how alike
they can be; only pairs that may still win are compared letter by letter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitrace.functions import lexeme as lx

BLOCK_WORDS = 1000
# Letters are counted by code point modulo this; letters that meet only loosen the limit.
LETTER_KINDS = 64
# The most promising words, compared first to find out what the others have to beat.
FIRST_COMPARED = 16


def _letters(words: pd.Series) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Lengths, letter counts and code points of ``words``."""
    codes = [np.array([ord(c) for c in word], dtype=np.int32) for word in words]
    counts = np.stack([np.bincount(c % LETTER_KINDS, minlength=LETTER_KINDS) for c in codes]).astype(np.int32)
    return np.array([len(c) for c in codes]), counts, codes


def edit_distances(word: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Insertions, deletions and substitutions between the code points of ``word`` and of each other."""
    lengths = np.array([len(o) for o in others])
    padded = np.full((len(others), lengths.max()), -1)
    for row, other in zip(padded, others):
        row[: len(other)] = other
    columns = np.arange(padded.shape[1] + 1)
    row = np.tile(columns, (len(others), 1))
    for letter in word:
        changed = row[:, :-1] + (padded != letter)
        row += 1
        np.minimum(row[:, 1:], changed, out=row[:, 1:])
        row = np.minimum.accumulate(row - columns, axis=1) + columns  # letters inserted one after the other
    return row[np.arange(len(others)), lengths]


def most_alike(words: pd.Series, english: pd.Series) -> pd.DataFrame:
    """``word``, ``english_lemma``, ``likeness``: the closest of the non-empty ``english`` words, first by code point."""
    found = []
    if words.empty or english.empty:
        return pd.DataFrame(found, columns=["word", "english_lemma", "likeness"])
    english = english.sort_values(ignore_index=True)
    lengths, counts, codes = _letters(words)
    english_lengths, english_counts, english_codes = _letters(english)
    for word, length, count, code in zip(words, lengths, counts, codes):
        longer = np.maximum(length, english_lengths)
        limit = 1 - (longer - np.minimum(count, english_counts).sum(axis=1)) / longer

        def likeness(at: np.ndarray) -> np.ndarray:
            return 1 - edit_distances(code, [english_codes[i] for i in at]) / longer[at]

        first = np.argsort(-limit, kind="stable")[:FIRST_COMPARED]
        rivals = np.nonzero(limit >= likeness(first).max())[0]
        alike = likeness(rivals)
        found.append((word, english[rivals[alike.argmax()]], alike.max()))
    return pd.DataFrame(found, columns=["word", "english_lemma", "likeness"]).astype({"word": object, "english_lemma": object})


def closest_words(words: DataFrame, english: DataFrame) -> DataFrame:
    """The most alike ``english`` word for each of ``words`` (both distinct, in a column ``word``)."""
    blocks, english_blocks = (max(1, -(-df.count() // BLOCK_WORDS)) for df in (words, english))
    # Words are few bytes but much work: without a number, Spark would put them all into one task.
    tasks = 4 * words.sparkSession.sparkContext.defaultParallelism

    def placed(df: DataFrame, own: str, parts: int, other: str, other_parts: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other)
        tiles = df.select("word", F.pmod(F.xxhash64("word"), F.lit(parts)).cast("int").alias(own), every)
        return tiles.repartition(tasks, "block", "english_block").groupBy("block", "english_block")

    pairs = placed(words, "block", blocks, "english_block", english_blocks).cogroup(
        placed(english, "english_block", english_blocks, "block", blocks)
    )
    found = pairs.applyInPandas(lambda left, right: most_alike(left["word"], right["word"]), "word string, english_lemma string, likeness double")
    best = found.groupBy("word").agg(F.min(F.struct((-F.col("likeness")).alias("unlike"), "english_lemma")).alias("best"))
    return best.select("word", "best.english_lemma", (-F.col("best.unlike")).alias("likeness"))


def english_lookalikes(lemmas: DataFrame, log: DataFrame, languages: DataFrame) -> DataFrame:
    """Each learnt word of ``lemmas`` with its accuracy and the English word most like it.

    Likeness is one minus the share of letters to change; case and Unicode form do not
    matter.  Ties go to the first English word by code point.
    """
    names = languages.where("language_code = 'en'").select(F.col("language_name").alias("learning_language_name"))
    learnt = lemmas.where("lemma IS NOT NULL").join(names, "learning_language_name", "left_anti")
    learnt = learnt.select("learning_language_name", "lemma", "practices", "accuracy", lx.nfc(F.lower("lemma")).alias("word"))
    english = log.where("learning_language = 'en'").select(lx.lemma("lexeme_string").alias("lemma")).distinct()
    english = english.select(lx.nfc(F.lower("lemma")).alias("word")).where("word <> ''").distinct()
    closest = closest_words(learnt.select("word").distinct(), english)
    return learnt.join(closest, "word", "left").drop("word")
