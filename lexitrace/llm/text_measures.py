"""Measures of whole texts as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def words(text: Column) -> Column:
    """Runs of other characters than ASCII white space; empty for null."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, WORD_GAP)).otherwise(F.array().cast("array<string>"))


def matching_chars(text: Column, character_class: str) -> Column:
    """Characters of ``text`` in a regular expression's class like ``A-Z``; 0 for null."""
    return F.coalesce(F.length(F.regexp_replace(text, f"[^{character_class}]+", "")), F.lit(0)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    repeated = F.transform(F.array(lines), lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))[0]
    return F.coalesce(repeated, F.lit(0)).cast("long")


def repeated_line_chars(text: Column) -> Column:
    """Characters in lines that equal an earlier line."""
    lines = F.split(text, "\n")
    return F.length(F.array_join(lines, "")) - F.length(F.array_join(F.array_distinct(lines), ""))


def _covered_words(ordered: Column) -> Column:
    """Words covered by repeated windows.

    ``ordered`` holds the ``hash`` and position (``at``) of each window, sorted, so
    equal windows are neighbours.
    """

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["hash"] == b["hash"], F.lit(False))

    def repeated(entry: Column, i: Column) -> Column:
        return same(entry, F.get(ordered, i - 1)) | same(entry, F.get(ordered, i + 1))

    starts = F.sort_array(F.transform(F.filter(ordered, repeated), lambda entry: entry["at"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, at: F.struct((acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last")),
        lambda acc: acc["n"].cast("long"),
    )


def with_word_measures(texts: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars`` and ``n_repeat_words`` to rows with ``text``.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text, the first occurrence included.  Windows are compared
    by hash, within the row, so no text is exploded or shuffled.
    """
    split = texts.select("*", words(F.col("text")).alias("_words"))
    sized = split.select("*", F.size("_words").cast("long").alias("n_words"))

    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("hash"), i.alias("at"))

    windows = F.when(F.col("n_words") > 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.size("_words") - 3), window)))
    measured = sized.select(
        *texts.columns,
        "n_words",
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        windows.alias("_windows"),
    )
    covered = F.coalesce(_covered_words(F.col("_windows")), F.lit(0).cast("long"))
    return measured.select(*texts.columns, "n_words", "word_chars", covered.alias("n_repeat_words"))
