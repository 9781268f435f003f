"""Entry points of the grammar views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitrace.jobs.common import source, traces
from lexitrace.plans import grammar, lookalikes
from lexitrace.sources.store import write_and_read


def parse_lexeme_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return grammar.parse_lexeme_strings(source(spark, data_dir, "practice_log"))


def lexeme_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the lexeme dimension."""
    dim = grammar.lexeme_dimension(source(spark, data_dir, "practice_log"), source(spark, data_dir, "parts_of_speech"))
    return write_and_read(dim, "lexeme_dimension")


def part_of_speech_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return grammar.part_of_speech_accuracy(traces(spark, data_dir), source(spark, data_dir, "parts_of_speech"))


def modifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return grammar.modifier_accuracy(traces(spark, data_dir), source(spark, data_dir, "lexeme_modifiers"))


def lemma_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return grammar.lemma_accuracy(traces(spark, data_dir))


def unknown_lexeme_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return grammar.unknown_lexeme_tags(
        source(spark, data_dir, "practice_log"),
        source(spark, data_dir, "parts_of_speech"),
        source(spark, data_dir, "lexeme_modifiers"),
    )


def unicode_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return grammar.unicode_spelling_variants(source(spark, data_dir, "practice_log"))


def english_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookalikes.english_lookalikes(
        lemma_accuracy(spark, data_dir), source(spark, data_dir, "practice_log"), source(spark, data_dir, "languages")
    )
